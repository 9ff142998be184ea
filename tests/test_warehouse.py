"""Stored tables give the same rows however deliveries are split, ordered, repeated or interrupted."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.conftest import tables_dir
from tests.oracle import assert_matches, duck, spark_rows
from tripwise import jobs
from tripwise.plans import passengers
from tripwise.sources.schemas import FACT_TRIPS, TRIP_LANDING
from tripwise.warehouse import history, refresh

T0 = dt.datetime(2025, 3, 1, 10)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("trip_change_history", history.TRIP_CHANGE_HISTORY_SQL), ("warehouse_refresh", refresh.WAREHOUSE_REFRESH_SQL)])
def test_matches_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    assert_matches(getattr(jobs, name)(spark, d), duck(d), sql)


@pytest.fixture()
def deliveries(spark):
    """Made-up trips, and landing lines that correct, repeat and contradict them."""
    rng = random.Random(7)

    def trip(i, day, fare, hours):
        return (i and f"T{i}", day and dt.date(2025, 1, 1) + dt.timedelta(days=day), rng.choice(["AB01", "CD02"]), "new",
                Decimal("1.00"), Decimal(fare), 5, 5, i and i % 4, T0 + dt.timedelta(hours=hours))

    trips = [trip(i, 3 * i, 10 + i % 2, 0) for i in range(1, 20)]
    trips += [trips[0], trip(3, 9, 50, 5), trip(None, 5, 1, 0), trip(7, None, 9, 1)]
    lines = [
        (f"T{rng.randrange(1, 25)}", f"2025-0{rng.randrange(1, 4)}-1{rng.randrange(10)}", rng.choice(["ab01", "cd02"]), "new", "1.00",
         rng.choice(["10", "11", "bad"]), "", "", str(rng.randrange(4)), f"f{n // 10}.csv", n % 10, T0 + dt.timedelta(hours=rng.randrange(9)))
        for n in range(60)
    ]
    return spark.createDataFrame(trips, FACT_TRIPS), lines


def _splits(lines):
    """Lines as one run, and as runs in mixed order in which some lines come again."""
    rng = random.Random(1)
    mixed = rng.sample(lines, len(lines))
    return [[lines], [mixed[:25], mixed[20:40], mixed[40:], lines[:5]]]


def rows(df):
    return sorted(spark_rows(df), key=str)


def test_history_in_any_split(spark, scratch, deliveries):
    trips, lines = deliveries
    everything = history.deliveries(trips, spark.createDataFrame(lines, TRIP_LANDING))
    expected = rows(history.versions(everything))
    assert len({r[0] for r in expected}) < len(expected)
    for i, runs in enumerate(_splits(lines)):
        store = f"{scratch}/{i}"
        parts = [history.deliveries(trips.limit(0), spark.createDataFrame(part, TRIP_LANDING)) for part in runs]
        for run, part in enumerate([*parts, history.deliveries(trips, spark.createDataFrame([], TRIP_LANDING))]):
            history.add(store, part, run)
            history.add(store, part.limit(0), run)
        assert rows(history.current(spark, store)) == expected


def test_closed_versions_are_not_written_again(spark, scratch):
    def loaded(*fares):
        rows = [("T1", dt.date(2025, 1, 1), "AB01", "new", Decimal("1.00"), Decimal(f), 5, 5, 1, T0 + dt.timedelta(hours=f)) for f in fares]
        return history.deliveries(spark.createDataFrame(rows, FACT_TRIPS), spark.createDataFrame([], TRIP_LANDING))

    history.add(scratch, loaded(1, 2, 3), 0)
    history.add(scratch, loaded(4), 1)
    written = spark.read.parquet(f"{scratch}/history/*").filter("run = 1")
    assert sorted(r["version"] for r in written.collect()) == [3, 4]


def test_refresh_resumes_after_a_stop(spark, scratch, deliveries, monkeypatch):
    trips, lines = deliveries
    first, second = (spark.createDataFrame(part, TRIP_LANDING) for part in (lines[:30], lines[25:]))
    names = ["trips", "calendar", "passenger_summary", "repeat_trip_distribution", "city_months"]
    for run, part in enumerate((first, second)):
        refresh.refresh(trips, part, f"{scratch}/whole", run)
    expected = {name: rows(refresh.read(spark, f"{scratch}/whole", name)) for name in names}
    assert expected["city_months"]

    commit, done = refresh.Ledger.commit, []

    def stopping(self, run, folders):
        """Stops the job once before each step is recorded."""
        if (run, *folders) not in done:
            done.append((run, *folders))
            raise KeyboardInterrupt
        commit(self, run, folders)

    monkeypatch.setattr(refresh.Ledger, "commit", stopping)
    for run, part in enumerate((first, second)):
        for _ in range(20):
            try:
                refresh.refresh(trips, part, f"{scratch}/stopped", run)
                break
            except KeyboardInterrupt:
                pass
        else:
            raise AssertionError("the job never finished")
    assert len(done) >= 12
    assert {name: rows(refresh.read(spark, f"{scratch}/stopped", name)) for name in names} == expected
    assert refresh.quarantine(spark, f"{scratch}/stopped").count() == len({(r[9], r[10]) for r in lines if r[5] == "bad"})


def test_labels_shuffle_whole_trips_once(spark, scratch, deliveries):
    deliveries[0].write.parquet(f"{scratch}/t")
    labelled = refresh.labelled_trips(spark.read.schema(FACT_TRIPS).parquet(f"{scratch}/t"))
    types = {r["trip_id"]: r["passenger_type"] for r in labelled.collect()}
    assert len(types) == 19 and set(types.values()) == {"new", "repeated", None}
    final = labelled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1


def test_passenger_summary_continues_with_the_first_missing_month(spark, scratch, deliveries):
    summary = passengers.passenger_summary(deliveries[0])
    months = sorted({r["month"] for r in summary.collect()})
    assert len(months) == 2

    def written():
        return rows(spark.read.schema(summary.schema).parquet(scratch + "/s").select(*summary.columns))

    passengers.write_passenger_summary(summary.filter(summary["month"] == months[0]), scratch + "/s")
    assert len({r[0] for r in written()}) == 1
    # The months already there stay, even if the summary now says otherwise.
    changed = summary.selectExpr("month", "city_id", "new_passengers + 1 as new_passengers", "repeat_passengers", "total_passengers")
    passengers.write_passenger_summary(changed, scratch + "/s")
    kept = [r for r in rows(summary) if r[0] == months[0].isoformat()]
    assert [r for r in written() if r[0] == months[0].isoformat()] == kept
    passengers.write_passenger_summary(summary, scratch + "/s", since_month=months[0])
    assert written() == rows(summary)
