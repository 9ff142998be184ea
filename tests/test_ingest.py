"""Landing validation, the batch upsert and the two streaming jobs."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.conftest import tables_dir
from tests.oracle import  spark_rows
from tripwise import jobs
from tripwise.sources.schemas import FACT_TRIPS
from tripwise.sources.tables import read_table
from tripwise.streaming import landing as landing_stream
from tripwise.streaming import totals

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def _line(trip_id="T1", date="2025-02-27", city=" ab01 ", ptype="New", km="3.50", fare="120",
          pr="7", dr="", pid="42", file="f1.csv", line=1, at=T0):
    return (trip_id, date, city, ptype, km, fare, pr, dr, pid, file, line, at)


# Made-up landing lines, one per rule, for the test.
LINES = [
    (_line(), None),
    (_line(trip_id="  "), "empty trip_id"),
    (_line(trip_id=None), "empty trip_id"),
    (_line(date="2025-02-30"), "bad trip_date"),
    (_line(date="31/12/2025"), "bad trip_date"),
    (_line(city=" "), "empty city_id"),
    (_line(ptype="guest"), "bad passenger_type"),
    (_line(km="12O"), "bad distance_km"),
    (_line(km="1" * 11), "bad distance_km"),
    (_line(km="1.005"), "bad distance_km"),
    (_line(fare="1,250"), "bad fare_amount"),
    (_line(fare="-150"), "bad fare_amount"),
    (_line(fare="150  "), None),
    (_line(pr="9.5"), "bad passenger_rating"),
    (_line(pr="0"), "bad passenger_rating"),
    (_line(pr="11"), "bad passenger_rating"),
    (_line(dr="ten"), "bad driver_rating"),
    (_line(pid="n/a"), "bad passenger_id"),
    (_line(pid=""), None),
]


def _trip(trip_id, date, city, fare, at, ptype="new"):
    return (trip_id, date, city, ptype, Decimal("1.00"), fare, 5, 5, 7, at)


def _write_file(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _expected_totals(rows):
    """Brute force: first on-time arrival per trip id, summed per city and month."""
    first = {}
    for r in sorted(rows, key=lambda r: r[9]):
        trip_id, date, city, fare, at = r[0], r[1], r[2], r[5], r[9]
        if trip_id is None or city is None or date is None:
            continue
        deadline = dt.datetime.combine(date + dt.timedelta(days=8), dt.time())
        if at < deadline and trip_id not in first:
            first[trip_id] = (city, date.replace(day=1), fare)
    out = {}
    for city, month, fare in first.values():
        n, s = out.get((city, month), (0, Decimal("0")))
        out[(city, month)] = (n + 1, s + (fare or Decimal("0")))
    return sorted((c, m.isoformat(), n, float(s)) for (c, m), (n, s) in out.items())


def test_streaming_totals_match_brute_force_after_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    store = os.path.join(scratch, "store")
    d1, d2 = dt.date(2025, 1, 30), dt.date(2025, 2, 3)
    h = dt.timedelta(hours=1)
    at1 = dt.datetime(2025, 2, 3, 12)
    # Made-up trips: copies, a re-send, a late row, a null fare and unkeyed rows.
    early = [
        _trip("A", d1, "AB01", Decimal("10.00"), at1),
        _trip("A", d1, "AB01", Decimal("10.00"), at1),
        _trip("B", d2, "AB01", None, at1 + h),
        _trip("C", d2, "CD02", Decimal("5.00"), at1 + 2 * h),
        _trip(None, d2, "CD02", Decimal("5.00"), at1 + 2 * h),
        _trip("D", d2, None, Decimal("5.00"), at1 + 2 * h),
    ]
    late = [
        _trip("A", d1, "AB01", Decimal("10.00"), at1 + dt.timedelta(days=2)),
        _trip("E", d1, "AB01", Decimal("7.00"), dt.datetime(2025, 2, 7, 0, 0)),
        _trip("F", d2, "CD02", Decimal("8.00"), dt.datetime(2025, 2, 10, 23, 59)),
    ]
    _write_file(spark, early, FACT_TRIPS, feed)
    q = totals.start_city_month_totals(totals.trips_stream(spark, feed), store, available_now=True)
    q.awaitTermination()
    # The job stops and restarts after more trips arrive.
    _write_file(spark, late, FACT_TRIPS, feed)
    q = totals.start_city_month_totals(totals.trips_stream(spark, feed), store, available_now=True)
    q.awaitTermination()
    got = sorted(
        (r[0], r[1], r[2], r[3]) for r in spark_rows(totals.city_month_totals(spark, store))
    )
    assert got == _expected_totals(early + late)
    assert ("AB01", "2025-01-01", 1, 10.0) in got


def test_totals_in_any_order_of_arrival(spark, scratch):
    d, at = dt.date(2025, 2, 1), dt.datetime(2025, 2, 2)
    h = dt.timedelta(hours=1)
    # Made-up trips: unlike copies in one batch, an id that returns weeks later with a new date, and late files.
    rows = [
        _trip("A", d, "AB01", Decimal("10.00"), at + 2 * h),
        _trip("A", d, "CD02", Decimal("20.00"), at + h),
        _trip("B", d, "AB01", Decimal("5.00"), at + 3 * h),
        _trip("B", dt.date(2025, 4, 1), "AB01", Decimal("6.00"), dt.datetime(2025, 4, 2)),
        _trip("C", d, "EF03", None, at + 5 * h),
        _trip("C", d, "AB01", Decimal("7.00"), at + 4 * h),
        _trip("A", d, "AB01", Decimal("1.00"), at),
    ]
    for i, order in enumerate([[rows], [[r] for r in rows], [rows[3:], rows[:4], rows]]):
        store = os.path.join(scratch, str(i))
        for run, part in enumerate(order):
            for _ in range(2):
                totals.add_trips(f"{store}/totals", spark.createDataFrame(part, FACT_TRIPS), run)
        got = sorted(spark_rows(totals.city_month_totals(spark, store)))
        assert got == _expected_totals(rows)


def test_table_jobs_write_their_tables_and_quarantines(spark, scratch):
    d = tables_dir("sf0.001")
    trips = read_table(spark, d, "fact_trips")

    current = jobs.dedupe_trips(spark, d, f"{scratch}/dedupe")
    assert current.count() == trips.filter("trip_id IS NOT NULL").select("trip_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/dedupe/current").count() == current.count()
    nulls = spark.read.parquet(f"{scratch}/dedupe/quarantine")
    assert nulls.count() == trips.filter("trip_id IS NULL").count() > 0

    upserted = jobs.ingest_trip_landing(spark, d, f"{scratch}/ingest").count()
    assert jobs.ingest_trip_landing(spark, d, f"{scratch}/ingest").count() == upserted
    bad = landing_stream.quarantine(spark, f"{scratch}/ingest")
    assert bad.count() > 0 and bad.filter("reason IS NULL").count() == 0

    summary = jobs.passenger_summary(spark, d, f"{scratch}/summary")
    months = {r["month"] for r in summary.select("month").distinct().collect()}
    written = spark.read.parquet(f"{scratch}/summary")
    assert {r["month"] for r in written.select("month").distinct().collect()} == months
