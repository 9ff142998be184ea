"""One entry point per report: ``job(spark, tables_dir) -> DataFrame``.

Each function reads the tables it needs from ``tables_dir`` (one
``<table>.parquet`` per table) and returns the report as a lazy DataFrame; the
caller decides whether to show, collect or write it.

Jobs that produce warehouse tables (the calendar, classified trips, passenger
summary, repeat-trip distribution, scorecard, current trips and the landing
upsert) write them, and any quarantine, to ``out_dir`` and return the written
table read back. Without ``out_dir`` they write to a new folder under the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripwise.models import fares, forecast, propensity
from tripwise.plans import (
    approx,
    calendar as calendar_plan,
    cube,
    demand,
    drivers,
    ingest,
    kpis,
    passengers,
    quality,
    ratings,
    report_text,
    retention,
    revenue,
    segments,
    targets,
)
from tripwise.sources.scratch import shared_folder
from tripwise.sources.tables import TripTables, table_path
from tripwise.streaming import landing
from tripwise.warehouse import history, refresh


# Table sets shared by every job run inside ``one_snapshot``.
_SNAPSHOTS: dict[tuple[int, str], TripTables] = {}


@contextmanager
def one_snapshot(spark: SparkSession, tables_dir: str) -> Iterator[TripTables]:
    """Make every job run inside the block read the same DataFrames of the tables.

    A DataFrame lists its files once, when it is created, so jobs that share
    it see one snapshot of each table even while new files land.
    """
    key = (id(spark), tables_dir)
    _SNAPSHOTS[key] = TripTables(spark, tables_dir)
    try:
        yield _SNAPSHOTS[key]
    finally:
        _SNAPSHOTS.pop(key, None)


def _t(spark: SparkSession, tables_dir: str) -> TripTables:
    return _SNAPSHOTS.get((id(spark), tables_dir)) or TripTables(spark, tables_dir)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else shared_folder(spark, name)


def _read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The table written at ``path``, with the schema and column order of ``df``."""
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return _read_back(spark, df, path)


# Headline metrics


def total_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.total_trips(_t(spark, tables_dir).trips)


def total_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.total_fare(_t(spark, tables_dir).trips)


def total_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.total_distance(_t(spark, tables_dir).trips)


def average_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.average_ratings(_t(spark, tables_dir).trips)


def average_fare_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.average_fare_per_trip(_t(spark, tables_dir).trips)


def average_fare_per_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.average_fare_per_km(_t(spark, tables_dir).trips)


def average_trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.average_trip_distance(_t(spark, tables_dir).trips)


def trip_distance_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.trip_distance_range(_t(spark, tables_dir).trips)


def trips_by_passenger_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.trips_by_passenger_type(_t(spark, tables_dir).trips)


def trip_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.trip_type_share(_t(spark, tables_dir).trips)


def key_averages_integer_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.key_averages_integer_division(_t(spark, tables_dir).trips)


def total_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.total_passengers(_t(spark, tables_dir).passenger_summary)


def new_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.new_passengers(_t(spark, tables_dir).passenger_summary)


def repeat_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.repeat_passengers(_t(spark, tables_dir).passenger_summary)


def repeat_passenger_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.repeat_passenger_rate(_t(spark, tables_dir).passenger_summary)


def key_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return kpis.key_metrics(t.trips, t.passenger_summary)


# Revenue


def city_fare_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.city_fare_trip_summary(t.trips, t.city)


def city_fare_and_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.city_fare_and_distance(t.trips, t.city)


def revenue_by_passenger_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.revenue_by_passenger_type(t.trips, t.city)


def demand_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return demand.demand_by_weekday(t.trips, t.city)


def fare_per_km_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.fare_per_km_by_day_type(t.trips, t.city)


def driver_rating_gap_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.driver_rating_gap_by_city_month(_t(spark, tables_dir).trips)


def first_trip_value_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.first_trip_value_by_city_month(_t(spark, tables_dir).trips)


def peak_revenue_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.peak_revenue_month(t.trips, t.city)


def revenue_change_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_change_breakdown(_t(spark, tables_dir).trips)


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue_growth(_t(spark, tables_dir).trips)


def daily_city_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_city_trips(_t(spark, tables_dir).trips)


def year_over_year_city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.year_over_year_city_revenue(_t(spark, tables_dir).trips)


# Demand


def top_bottom_cities_by_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return demand.top_bottom_cities_by_trips(t.trips, t.city)


def peak_low_demand_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return demand.peak_low_demand_months(t.trips, t.city)


def weekday_weekend_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return demand.weekday_weekend_demand(t.trips, t.city)


def rolling_7day_city_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.rolling_7day_city_trips(_t(spark, tables_dir).trips)


def distance_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.distance_band_histogram(_t(spark, tables_dir).trips)


def city_month_trip_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.city_month_trip_growth(_t(spark, tables_dir).trips)


# Ratings


def rating_extremes_by_passenger_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ratings.rating_extremes_by_passenger_type(t.trips, t.city)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rating_distribution(_t(spark, tables_dir).trips)


# Repeat passengers, from the reported summary and buckets


def repeat_frequency_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.repeat_frequency_pivot(t.repeat_distribution, t.city)


def repeat_frequency_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.repeat_frequency_share(t.repeat_distribution, t.city)


def repeat_rate_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.repeat_rate_by_city_month(t.passenger_summary, t.city)


def top_bottom_cities_by_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.top_bottom_cities_by_repeat_rate(t.passenger_summary, t.city)


# Default window of the trailing repeat-rate ranking: six months ending December 2025.
TRAILING_MONTHS = 6
TRAILING_AS_OF = dt.date(2025, 12, 31)


def top_bottom_cities_by_repeat_rate_trailing(
    spark: SparkSession,
    tables_dir: str,
    months: int = TRAILING_MONTHS,
    as_of: dt.date = TRAILING_AS_OF,
) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.top_bottom_cities_by_repeat_rate(
        t.passenger_summary, t.city, trailing_months=months, as_of=as_of
    )


def repeat_rate_extreme_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.repeat_rate_extreme_months(t.passenger_summary, t.city)


def repeat_rate_extreme_months_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.repeat_rate_extreme_months(t.passenger_summary, t.city, pooled=True)


def top_bottom_cities_by_new_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.top_bottom_cities_by_new_passengers(t.passenger_summary, t.city)


def top_bottom_cities_by_new_passengers_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.top_bottom_cities_by_new_passengers(
        t.passenger_summary, t.city, with_rank=True
    )


# Targets


def clean_trip_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return targets.clean_trip_targets(_t(spark, tables_dir).trip_targets)


def trip_target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.trip_target_attainment(t.trips, t.trip_targets)


def new_passenger_target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.new_passenger_target_attainment(t.trips, t.new_passenger_targets)


def rating_target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.rating_target_attainment(t.trips, t.rating_targets)


def rating_target_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.rating_target_status(t.trips, t.rating_targets)


def city_month_target_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.city_month_target_performance(t.trips, t.city, t.trip_targets)


def monthly_trip_target_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.monthly_trip_target_status(t.trips, t.trip_targets)


def monthly_trip_target_status_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.monthly_trip_target_status(t.trips, t.trip_targets, three_way=True)


def monthly_new_passenger_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.monthly_new_passenger_status(t.trips, t.repeat_distribution)


def monthly_new_passenger_status_vs_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.monthly_new_passenger_status_vs_targets(t.trips, t.new_passenger_targets)


def month_to_date_target_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.month_to_date_target_pace(t.trips, t.trip_targets)


def target_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return targets.target_coverage_gaps(t.trips, t.trip_targets)


def city_month_scorecard(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the scorecard, one folder per month, and return it."""
    t = _t(spark, tables_dir)
    card = targets.city_month_scorecard(t.trips, t.trip_targets)
    path = _out(spark, out_dir, "city_month_scorecard")
    targets.write_city_month_scorecard(card, path)
    return _read_back(spark, card, path)


# Derived tables and passenger history


def calendar(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the calendar table and return it."""
    cal = calendar_plan.calendar(_t(spark, tables_dir).trips)
    return _written(spark, cal, _out(spark, out_dir, "calendar"))


def classify_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trips labelled from passenger history and return them."""
    classified = passengers.classify_trips(_t(spark, tables_dir).trips)
    return _written(spark, classified, _out(spark, out_dir, "classify_trips"))


def passenger_summary(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, since_month=None
) -> DataFrame:
    """Write the derived passenger summary, one folder per month, and return it.

    A run continues with the first month that ``out_dir`` lacks, whether an earlier run
    stopped there or the month is new. After late trips for a month, name it as
    ``since_month`` to write it and the later ones again.
    """
    summary = passengers.passenger_summary(_t(spark, tables_dir).trips)
    path = _out(spark, out_dir, "passenger_summary")
    passengers.write_passenger_summary(summary, path, since_month)
    return _read_back(spark, summary, path)


def repeat_trip_distribution(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the repeat-trip distribution table and return it."""
    dist = passengers.repeat_trip_distribution(_t(spark, tables_dir).trips)
    return _written(spark, dist, _out(spark, out_dir, "repeat_trip_distribution"))


def passenger_type_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.passenger_type_label_audit(_t(spark, tables_dir).trips)


def passenger_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.passenger_cohort_retention(_t(spark, tables_dir).trips)


def passenger_lifetime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.passenger_lifetime_stats(_t(spark, tables_dir).trips)


def heaviest_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.heaviest_riders(_t(spark, tables_dir).trips)


def passenger_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.passenger_segments(_t(spark, tables_dir).trips)


def inactive_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.inactive_passengers(_t(spark, tables_dir).trips)


def trips_per_passenger_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passengers.trips_per_passenger_histogram(_t(spark, tables_dir).trips)


def passenger_summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return passengers.passenger_summary_reconciliation(t.trips, t.passenger_summary)


# Models


def monthly_trip_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return forecast.monthly_trip_forecast(t.trips, t.trip_targets)


def fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_estimate_model(_t(spark, tables_dir).trips)


def repeat_passenger_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return propensity.repeat_passenger_propensity(_t(spark, tables_dir).trips)


# Display text


def formatted_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return report_text.formatted_report_text(t.trips, t.city, t.passenger_summary)


def target_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return report_text.target_report_text(
        t.trips, t.city, t.trip_targets, t.new_passenger_targets, t.rating_targets, t.repeat_distribution
    )


# Drivers


def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.driver_shifts(_t(spark, tables_dir).driver_log)


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.peak_trips_under_way(_t(spark, tables_dir).driver_log)


def hourly_city_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.hourly_city_demand(_t(spark, tables_dir).driver_log)


def driver_month_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return drivers.driver_month_scorecard(t.driver_log, t.trips)


def trip_log_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return drivers.trip_log_mismatches(t.trips, t.driver_log)


def trip_totals_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cube.trip_totals_cube(_t(spark, tables_dir).trips)


# Late trip files


def landing_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ingest.landing_file_reconciliation(t.trips, t.landing)


def ingest_trip_landing(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the landing files that arrived since the last run into the stored trips.

    Returns the trips table after the merge. ``landing.quarantine`` reads the invalid
    lines; a repeated run on the same ``out_dir`` takes only new files.
    """
    out = _out(spark, out_dir, "ingest_trip_landing")
    # A pattern, since a stream reads a folder or a pattern but not a single file.
    lines = landing.landing_stream(spark, table_path(tables_dir, "trip_landing")[:-1] + "[t]")
    trips = _t(spark, tables_dir).trips
    landing.start_landing_upsert(lines, trips, out, available_now=True).awaitTermination()
    return landing.current_trips(spark, out, trips)


def trip_change_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run: int = 1
) -> DataFrame:
    """Add all deliveries of the tables to the stored history of trip versions and return it."""
    t = _t(spark, tables_dir)
    out = _out(spark, out_dir, "trip_change_history")
    history.add(out, history.deliveries(t.trips, t.landing), run)
    return history.current(spark, out)


def warehouse_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run: int = 1
) -> DataFrame:
    """Merge the landing lines and rebuild the derived tables; one row per month and city."""
    t = _t(spark, tables_dir)
    out = _out(spark, out_dir, "warehouse_refresh")
    refresh.refresh(t.trips, t.landing, out, run)
    return refresh.read(spark, out, "city_months")


# Data quality


def dedupe_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current trips to ``current`` and rows without a trip id to ``quarantine``.

    Returns the current trips table.
    """
    trips = _t(spark, tables_dir).trips
    out = _out(spark, out_dir, "dedupe_trips")
    quality.write_current_trips(trips, f"{out}/current", f"{out}/quarantine")
    return _read_back(spark, quality.dedupe_trips(trips), f"{out}/current")


def audit_passenger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_passenger_summary(_t(spark, tables_dir).passenger_summary)


def unknown_city_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.unknown_city_trips(t.trips, t.city)


def cities_without_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.cities_without_trips(t.trips, t.city)


def fare_outlier_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fare_outlier_trips(_t(spark, tables_dir).trips)


def late_trip_restatement(
    spark: SparkSession, tables_dir: str, cutoff: str = quality.RESTATEMENT_CUTOFF
) -> DataFrame:
    return quality.late_trip_restatement(_t(spark, tables_dir).trips, cutoff)


# Approximate aggregates


def approx_distinct_passengers_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_passengers_city_month(_t(spark, tables_dir).trips)


def approx_fare_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles_by_city(_t(spark, tables_dir).trips)


# Every report over the warehouse tables, by name, for runs of the whole set.
# Jobs that write their own table into ``out_dir``, with the sub-folder holding
# the table they return (empty when it is ``out_dir`` itself).
TABLE_JOBS: dict[str, str] = {
    "calendar": "",
    "classify_trips": "",
    "passenger_summary": "",
    "repeat_trip_distribution": "",
    "city_month_scorecard": "",
    "dedupe_trips": "current",
}

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "total_trips": total_trips,
    "total_fare": total_fare,
    "total_distance": total_distance,
    "average_ratings": average_ratings,
    "average_fare_per_trip": average_fare_per_trip,
    "average_fare_per_km": average_fare_per_km,
    "average_trip_distance": average_trip_distance,
    "trip_distance_range": trip_distance_range,
    "trips_by_passenger_type": trips_by_passenger_type,
    "trip_type_share": trip_type_share,
    "key_averages_integer_division": key_averages_integer_division,
    "total_passengers": total_passengers,
    "new_passengers": new_passengers,
    "repeat_passengers": repeat_passengers,
    "repeat_passenger_rate": repeat_passenger_rate,
    "key_metrics": key_metrics,
    "city_fare_trip_summary": city_fare_trip_summary,
    "city_fare_and_distance": city_fare_and_distance,
    "fare_per_km_by_day_type": fare_per_km_by_day_type,
    "revenue_by_passenger_type": revenue_by_passenger_type,
    "demand_by_weekday": demand_by_weekday,
    "driver_rating_gap_by_city_month": driver_rating_gap_by_city_month,
    "first_trip_value_by_city_month": first_trip_value_by_city_month,
    "peak_revenue_month": peak_revenue_month,
    "monthly_revenue_growth": monthly_revenue_growth,
    "revenue_change_breakdown": revenue_change_breakdown,
    "daily_city_trips": daily_city_trips,
    "year_over_year_city_revenue": year_over_year_city_revenue,
    "top_bottom_cities_by_trips": top_bottom_cities_by_trips,
    "peak_low_demand_months": peak_low_demand_months,
    "weekday_weekend_demand": weekday_weekend_demand,
    "rolling_7day_city_trips": rolling_7day_city_trips,
    "distance_band_histogram": distance_band_histogram,
    "city_month_trip_growth": city_month_trip_growth,
    "rating_extremes_by_passenger_type": rating_extremes_by_passenger_type,
    "rating_distribution": rating_distribution,
    "repeat_frequency_pivot": repeat_frequency_pivot,
    "repeat_frequency_share": repeat_frequency_share,
    "repeat_rate_by_city_month": repeat_rate_by_city_month,
    "top_bottom_cities_by_repeat_rate": top_bottom_cities_by_repeat_rate,
    "top_bottom_cities_by_repeat_rate_trailing": top_bottom_cities_by_repeat_rate_trailing,
    "repeat_rate_extreme_months": repeat_rate_extreme_months,
    "repeat_rate_extreme_months_pooled": repeat_rate_extreme_months_pooled,
    "top_bottom_cities_by_new_passengers": top_bottom_cities_by_new_passengers,
    "top_bottom_cities_by_new_passengers_ranked": top_bottom_cities_by_new_passengers_ranked,
    "clean_trip_targets": clean_trip_targets,
    "trip_target_attainment": trip_target_attainment,
    "new_passenger_target_attainment": new_passenger_target_attainment,
    "rating_target_attainment": rating_target_attainment,
    "rating_target_status": rating_target_status,
    "city_month_target_performance": city_month_target_performance,
    "monthly_trip_target_status": monthly_trip_target_status,
    "monthly_trip_target_status_three_way": monthly_trip_target_status_three_way,
    "monthly_new_passenger_status": monthly_new_passenger_status,
    "monthly_new_passenger_status_vs_targets": monthly_new_passenger_status_vs_targets,
    "target_coverage_gaps": target_coverage_gaps,
    "city_month_scorecard": city_month_scorecard,
    "calendar": calendar,
    "classify_trips": classify_trips,
    "passenger_summary": passenger_summary,
    "repeat_trip_distribution": repeat_trip_distribution,
    "passenger_type_label_audit": passenger_type_label_audit,
    "passenger_cohort_retention": passenger_cohort_retention,
    "passenger_lifetime_stats": passenger_lifetime_stats,
    "heaviest_riders": heaviest_riders,
    "passenger_segments": passenger_segments,
    "inactive_passengers": inactive_passengers,
    "trips_per_passenger_histogram": trips_per_passenger_histogram,
    "passenger_summary_reconciliation": passenger_summary_reconciliation,
    "formatted_report_text": formatted_report_text,
    "dedupe_trips": dedupe_trips,
    "audit_passenger_summary": audit_passenger_summary,
    "unknown_city_trips": unknown_city_trips,
    "cities_without_trips": cities_without_trips,
    "fare_outlier_trips": fare_outlier_trips,
    "late_trip_restatement": late_trip_restatement,
    "approx_distinct_passengers_city_month": approx_distinct_passengers_city_month,
    "approx_fare_quantiles_by_city": approx_fare_quantiles_by_city,
    "month_to_date_target_pace": month_to_date_target_pace,
    "target_report_text": target_report_text,
    "driver_shifts": driver_shifts,
    "peak_trips_under_way": peak_trips_under_way,
    "hourly_city_demand": hourly_city_demand,
    "driver_month_scorecard": driver_month_scorecard,
    "trip_log_mismatches": trip_log_mismatches,
    "trip_totals_cube": trip_totals_cube,
    "landing_file_reconciliation": landing_file_reconciliation,
    "monthly_trip_forecast": monthly_trip_forecast,
    "fare_estimate_model": fare_estimate_model,
    "repeat_passenger_propensity": repeat_passenger_propensity,
}
