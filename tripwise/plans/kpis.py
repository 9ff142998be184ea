"""Headline metrics: one-row totals and averages over trips and the passenger summary.

Every metric is a global aggregate, which Spark runs as a partial aggregate in
each task plus one tiny final merge, reading only the columns it needs. The trip
metrics share one definition (``trip_totals``); column pruning drops whatever a
given report does not select, and ``key_metrics`` returns them all in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.columns import (
    fare_cents,
    pct_rounded,
    ratio_rounded,
    trip_type,
    truncated_quotient,
)
from tripwise.plans import sqltext as q


def trip_totals(trips: DataFrame) -> DataFrame:
    """One row of the exact sums and counts behind every trip metric."""
    t = trip_type()
    return trips.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("trip_id").alias("ids"),
        F.sum("fare_amount").alias("fare"),
        F.sum("distance_travelled_km").alias("km"),
        F.sum("passenger_rating").alias("pr_sum"),
        F.count("passenger_rating").alias("pr_n"),
        F.sum("driver_rating").alias("dr_sum"),
        F.count("driver_rating").alias("dr_n"),
        F.max("distance_travelled_km").alias("km_max"),
        F.min("distance_travelled_km").alias("km_min"),
        F.count_if(t == "repeated").alias("repeated"),
        F.count_if(t == "new").alias("new"),
        F.count("passenger_type").alias("typed"),
    )


def total_trips(trips: DataFrame) -> DataFrame:
    """Number of trip rows, including null ids and repeated rows."""
    return trip_totals(trips).select(F.col("rows").alias("total_trips"))


def total_fare(trips: DataFrame) -> DataFrame:
    """Revenue: the sum of non-null fares over all rows."""
    return trip_totals(trips).select(F.col("fare").alias("total_fare"))


def total_distance(trips: DataFrame) -> DataFrame:
    """Distance travelled: the sum of non-null distances over all rows."""
    return trip_totals(trips).select(F.col("km").alias("total_distance_km"))


def average_ratings(trips: DataFrame) -> DataFrame:
    """Mean passenger and driver rating, each over its non-null values, to 2 places."""
    return trip_totals(trips).select(
        ratio_rounded("pr_sum", "pr_n").alias("avg_passenger_rating"),
        ratio_rounded("dr_sum", "dr_n").alias("avg_driver_rating"),
    )


def average_fare_per_trip(trips: DataFrame) -> DataFrame:
    """Revenue over the number of rows with a trip id (not a mean of fares), to 2 places."""
    return trip_totals(trips).select(
        ratio_rounded(fare_cents("fare"), F.col("ids") * 100).alias("avg_fare_per_trip")
    )


def average_fare_per_km(trips: DataFrame) -> DataFrame:
    """Revenue per kilometre as a ratio of the two sums, to 2 places."""
    return trip_totals(trips).select(
        ratio_rounded(fare_cents("fare"), fare_cents("km")).alias("avg_fare_per_km")
    )


def average_trip_distance(trips: DataFrame) -> DataFrame:
    """Distance over the number of rows with a trip id, to 2 places."""
    return trip_totals(trips).select(
        ratio_rounded(fare_cents("km"), F.col("ids") * 100).alias("avg_trip_distance_km")
    )


def trip_distance_range(trips: DataFrame) -> DataFrame:
    """Longest and shortest non-null trip distance."""
    return trip_totals(trips).select(
        F.col("km_max").alias("max_distance_km"), F.col("km_min").alias("min_distance_km")
    )


def trips_by_passenger_type(trips: DataFrame) -> DataFrame:
    """Rows labelled repeated and rows labelled new, ignoring blanks and letter case."""
    return trip_totals(trips).select(
        F.col("repeated").alias("repeated_trips"), F.col("new").alias("new_trips")
    )


def trip_type_share(trips: DataFrame) -> DataFrame:
    """Percentage of typed rows that are new and that are repeated, to 2 places."""
    return trip_totals(trips).select(
        pct_rounded("new", "typed").alias("new_trip_pct"),
        pct_rounded("repeated", "typed").alias("repeated_trip_pct"),
    )


def key_averages_integer_division(trips: DataFrame) -> DataFrame:
    """The trip averages as whole-number division gives them, truncated toward zero."""
    return trip_totals(trips).select(
        truncated_quotient("pr_sum", "pr_n").alias("avg_passenger_rating"),
        truncated_quotient("dr_sum", "dr_n").alias("avg_driver_rating"),
        truncated_quotient("fare", "ids").alias("avg_fare_per_trip"),
        truncated_quotient("fare", "km").alias("avg_fare_per_km"),
        truncated_quotient("km", "ids").alias("avg_trip_distance_km"),
    )


def key_metrics(trips: DataFrame, summary: DataFrame) -> DataFrame:
    """Every headline metric in one row, from one scan of each table."""
    t = trip_totals(trips).select(
        F.col("rows").alias("total_trips"),
        F.col("fare").alias("total_fare"),
        F.col("km").alias("total_distance_km"),
        ratio_rounded("pr_sum", "pr_n").alias("avg_passenger_rating"),
        ratio_rounded("dr_sum", "dr_n").alias("avg_driver_rating"),
        ratio_rounded(fare_cents("fare"), F.col("ids") * 100).alias("avg_fare_per_trip"),
        ratio_rounded(fare_cents("fare"), fare_cents("km")).alias("avg_fare_per_km"),
        ratio_rounded(fare_cents("km"), F.col("ids") * 100).alias("avg_trip_distance_km"),
        F.col("km_max").alias("max_distance_km"),
        F.col("km_min").alias("min_distance_km"),
        F.col("repeated").alias("repeated_trips"),
        F.col("new").alias("new_trips"),
        pct_rounded("new", "typed").alias("new_trip_pct"),
        pct_rounded("repeated", "typed").alias("repeated_trip_pct"),
    )
    # One row each; an aggregate puts them side by side without a join of all pairs.
    both = t.select(F.struct("*").alias("t")).unionByName(
        summary_totals(summary).select(F.struct("*").alias("s")), allowMissingColumns=True
    )
    return both.agg(F.max("t").alias("t"), F.max("s").alias("s")).select("t.*", "s.*")


def summary_totals(summary: DataFrame) -> DataFrame:
    """One row: reported total, new and repeat passengers and the repeat rate."""
    return summary.agg(
        F.sum("total_passengers").alias("total_passengers"),
        F.sum("new_passengers").alias("new_passengers"),
        F.sum("repeat_passengers").alias("repeat_passengers"),
    ).withColumn("repeat_rate_pct", pct_rounded("repeat_passengers", "total_passengers"))


def total_passengers(summary: DataFrame) -> DataFrame:
    """Sum of the reported monthly totals: passenger-months, not distinct people."""
    return summary_totals(summary).select("total_passengers")


def new_passengers(summary: DataFrame) -> DataFrame:
    """Sum of the reported monthly new passengers."""
    return summary_totals(summary).select("new_passengers")


def repeat_passengers(summary: DataFrame) -> DataFrame:
    """Sum of the reported monthly repeat passengers."""
    return summary_totals(summary).select("repeat_passengers")


def repeat_passenger_rate(summary: DataFrame) -> DataFrame:
    """Reported repeat passengers as a percentage of reported total passengers."""
    return summary_totals(summary).select("repeat_rate_pct")


TOTAL_TRIPS_SQL = "SELECT count(*)::BIGINT AS total_trips FROM fact_trips"

TOTAL_FARE_SQL = "SELECT sum(fare_amount)::DECIMAL(22,2) AS total_fare FROM fact_trips"

TOTAL_DISTANCE_SQL = (
    "SELECT sum(distance_travelled_km)::DECIMAL(22,2) AS total_distance_km FROM fact_trips"
)

AVERAGE_RATINGS_SQL = f"""
SELECT {q.rounded("sum(passenger_rating)", "count(passenger_rating)")} AS avg_passenger_rating,
       {q.rounded("sum(driver_rating)", "count(driver_rating)")} AS avg_driver_rating
FROM fact_trips
"""

AVERAGE_FARE_PER_TRIP_SQL = f"""
SELECT {q.rounded(q.cents("sum(fare_amount)"), "100 * count(trip_id)")} AS avg_fare_per_trip
FROM fact_trips
"""

AVERAGE_FARE_PER_KM_SQL = f"""
SELECT {q.rounded(q.cents("sum(fare_amount)"), q.cents("sum(distance_travelled_km)"))}
       AS avg_fare_per_km
FROM fact_trips
"""

AVERAGE_TRIP_DISTANCE_SQL = f"""
SELECT {q.rounded(q.cents("sum(distance_travelled_km)"), "100 * count(trip_id)")}
       AS avg_trip_distance_km
FROM fact_trips
"""

TRIP_DISTANCE_RANGE_SQL = """
SELECT max(distance_travelled_km) AS max_distance_km, min(distance_travelled_km) AS min_distance_km
FROM fact_trips
"""

TRIPS_BY_PASSENGER_TYPE_SQL = f"""
SELECT count(*) FILTER (WHERE {q.ptype()} = 'repeated')::BIGINT AS repeated_trips,
       count(*) FILTER (WHERE {q.ptype()} = 'new')::BIGINT AS new_trips
FROM fact_trips
"""

TRIP_TYPE_SHARE_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE {q.ptype()} = 'new') AS n,
         count(*) FILTER (WHERE {q.ptype()} = 'repeated') AS r,
         count(passenger_type) AS typed
  FROM fact_trips)
SELECT {q.pct("n", "typed")} AS new_trip_pct, {q.pct("r", "typed")} AS repeated_trip_pct FROM c
"""

KEY_AVERAGES_INTEGER_DIVISION_SQL = """
WITH s AS (
  SELECT sum(passenger_rating) AS prs, count(passenger_rating) AS prn,
         sum(driver_rating) AS drs, count(driver_rating) AS drn,
         sum(fare_amount) AS fare, sum(distance_travelled_km) AS km, count(trip_id) AS ids
  FROM fact_trips)
SELECT CASE WHEN prn <> 0 THEN (prs::HUGEINT // prn)::BIGINT END AS avg_passenger_rating,
       CASE WHEN drn <> 0 THEN (drs::HUGEINT // drn)::BIGINT END AS avg_driver_rating,
       CASE WHEN ids <> 0 THEN (CAST(fare * 100 AS HUGEINT) // (100 * ids))::BIGINT END
         AS avg_fare_per_trip,
       CASE WHEN km <> 0 THEN (CAST(fare * 100 AS HUGEINT) // CAST(km * 100 AS HUGEINT))::BIGINT END
         AS avg_fare_per_km,
       CASE WHEN ids <> 0 THEN (CAST(km * 100 AS HUGEINT) // (100 * ids))::BIGINT END
         AS avg_trip_distance_km
FROM s
"""

TOTAL_PASSENGERS_SQL = (
    "SELECT sum(total_passengers)::BIGINT AS total_passengers FROM fact_passenger_summary"
)

NEW_PASSENGERS_SQL = "SELECT sum(new_passengers)::BIGINT AS new_passengers FROM fact_passenger_summary"

REPEAT_PASSENGERS_SQL = (
    "SELECT sum(repeat_passengers)::BIGINT AS repeat_passengers FROM fact_passenger_summary"
)

REPEAT_PASSENGER_RATE_SQL = f"""
SELECT {q.pct("sum(repeat_passengers)", "sum(total_passengers)")} AS repeat_rate_pct
FROM fact_passenger_summary
"""
