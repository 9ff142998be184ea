import pytest

from tests.conftest import tables_dir
from tests.oracle import assert_matches, duck
from tripwise import jobs
from tripwise.plans import kpis

CASES = [
    (jobs.total_trips, kpis.TOTAL_TRIPS_SQL),
    (jobs.total_fare, kpis.TOTAL_FARE_SQL),
    (jobs.total_distance, kpis.TOTAL_DISTANCE_SQL),
    (jobs.average_ratings, kpis.AVERAGE_RATINGS_SQL),
    (jobs.average_fare_per_trip, kpis.AVERAGE_FARE_PER_TRIP_SQL),
    (jobs.average_fare_per_km, kpis.AVERAGE_FARE_PER_KM_SQL),
    (jobs.average_trip_distance, kpis.AVERAGE_TRIP_DISTANCE_SQL),
    (jobs.trip_distance_range, kpis.TRIP_DISTANCE_RANGE_SQL),
    (jobs.trips_by_passenger_type, kpis.TRIPS_BY_PASSENGER_TYPE_SQL),
    (jobs.trip_type_share, kpis.TRIP_TYPE_SHARE_SQL),
    (jobs.key_averages_integer_division, kpis.KEY_AVERAGES_INTEGER_DIVISION_SQL),
    (jobs.total_passengers, kpis.TOTAL_PASSENGERS_SQL),
    (jobs.new_passengers, kpis.NEW_PASSENGERS_SQL),
    (jobs.repeat_passengers, kpis.REPEAT_PASSENGERS_SQL),
    (jobs.repeat_passenger_rate, kpis.REPEAT_PASSENGER_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_matches(job(spark, d), duck(d), sql)


def test_rounding_is_exact_half_away(spark):
    from pyspark.sql import functions as F

    from tripwise.functions.columns import pct_rounded, ratio_rounded

    df = spark.createDataFrame(
        [(23, 40), (-23, 40), (1, 3), (2, 3), (5, 0), (None, 4), (1, 8)], "n long, d long"
    )
    got = df.select(
        ratio_rounded("n", "d").alias("r"), pct_rounded("n", "d").alias("p")
    ).collect()
    assert [r.r for r in got] == [0.58, -0.58, 0.33, 0.67, None, None, 0.13]
    assert [r.p for r in got] == [57.5, -57.5, 33.33, 66.67, None, None, 12.5]
    assert df.select(F.lit(1)).count() == 7


def test_empty_input_gives_one_row(spark):
    from tripwise.sources.schemas import FACT_TRIPS

    empty = spark.createDataFrame([], FACT_TRIPS)
    row = kpis.key_metrics(empty, spark.createDataFrame([], "total_passengers long, "
                                                        "new_passengers long, "
                                                        "repeat_passengers long")).collect()
    assert len(row) == 1
    r = row[0]
    assert r.total_trips == 0 and r.total_fare is None and r.new_trips == 0
    assert r.avg_fare_per_trip is None and r.new_trip_pct is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_metrics_equal_the_single_reports(spark, folder):
    d = tables_dir(folder)
    all_metrics = jobs.key_metrics(spark, d)
    row, kinds, seen = all_metrics.first(), dict(all_metrics.dtypes), set()
    for job, _ in CASES:
        if job is not jobs.key_averages_integer_division and job is not jobs.trip_type_share:
            one = job(spark, d)
            for name, kind in one.dtypes:
                assert (row[name], kinds[name]) == (one.first()[name], kind), name
                seen.add(name)
    assert len(seen) >= 14
