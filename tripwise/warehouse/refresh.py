"""Bring the warehouse up to date after new landing files: merged trips, and all tables made from them.

The steps depend on one another and are recorded one by one. A job that stops continues
with the first step that its run has not finished, and gives the same tables. The new
lines are merged into the stored trips; the other tables are then built from the current
trips and replace the ones of the run before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.columns import month_key
from tripwise.operators.latest import latest_per_key
from tripwise.plans import passengers
from tripwise.plans.calendar import calendar
from tripwise.plans.ingest import WINNING_LINES_SQL, MERGED_TRIPS_SQL, landed_lines
from tripwise.sources.landing import check_landing, quarantined_lines
from tripwise.warehouse import trips as stored_trips
from tripwise.warehouse.ledger import Ledger

# The row of a trip id that counts: the latest, then the greatest of these.
CURRENT_ORDER = ["ingested_at", "fare_amount", "date", "city_id", "passenger_id"]

MONEY_TOTAL = "decimal(22,2)"


def labelled_trips(trips: DataFrame) -> DataFrame:
    """One current row for each trip id, typed new or repeated by the passenger's own history.

    The first trip of a passenger in a city is new. Its id finds it among the current
    trips, which Spark has already dealt out by trip id, so whole rows are shuffled once.
    """
    current = latest_per_key(trips, "trip_id", CURRENT_ORDER)
    known = F.col("passenger_id").isNotNull() & F.col("city_id").isNotNull() & F.col("date").isNotNull()
    first = current.filter(known).groupBy(*passengers.HISTORY_KEYS).agg(F.min(F.struct("date", "trip_id")).alias("first"))
    joined = current.join(first.select("first.trip_id", F.lit(True).alias("is_first")), "trip_id", "left")
    label = F.when(known, F.when(F.col("is_first"), "new").otherwise("repeated"))
    return joined.withColumn("passenger_type", label).select(*trips.columns)


def city_months(trips: DataFrame, summary: DataFrame) -> DataFrame:
    """Trips, revenue and passengers for each month and city of the labelled trips."""
    sums = trips.filter("date is not null and city_id is not null").groupBy(month_key().alias("month"), "city_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("fare_amount"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
        F.count_if(F.col("passenger_type") == "new").alias("new_trips"),
        F.count_if(F.col("passenger_type") == "repeated").alias("repeated_trips"),
    )
    people = ["new_passengers", "repeat_passengers", "total_passengers"]
    return sums.join(summary, ["month", "city_id"], "left").fillna(0, people).select(*sums.columns, *people)


def refresh(loaded: DataFrame, lines: DataFrame, store_dir: str, run: int) -> None:
    """Merge the landing ``lines`` of one run and rebuild every table that the reports read.

    The first run starts from ``loaded``, the trips as first loaded. Runs are numbered
    upward; repeat a stopped one with the same number and lines. Lines that were delivered
    before change nothing.
    """
    spark = loaded.sparkSession
    store_dir = store_dir.rstrip("/")
    ledger = Ledger(spark, store_dir)

    def table(name: str) -> DataFrame:
        return read(spark, store_dir, name)

    def step(name: str, build: Callable[[], DataFrame]) -> None:
        done, _ = ledger.read(name)
        if done is None or done < run:
            folder = ledger.new_folder(name)
            build().write.parquet(folder)
            ledger.commit(run, {name: folder})

    step(f"quarantine {run}", lambda: quarantined_lines(lines))
    stored_trips.merge(f"{store_dir}/merged", loaded, landed_lines(check_landing(lines)), run)
    step("trips", lambda: labelled_trips(stored_trips.current(spark, f"{store_dir}/merged", loaded)))
    step("calendar", lambda: calendar(table("trips")))
    step("passenger_months", lambda: passengers.passenger_months(table("trips"), one_row_per_trip=True))
    step("passenger_summary", lambda: passengers.summary_of_months(table("passenger_months")))
    step("repeat_trip_distribution", lambda: passengers.distribution_of_months(table("passenger_months")))
    step("city_months", lambda: city_months(table("trips"), table("passenger_summary")))


def read(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """A table of the last run that finished it: ``trips``, ``calendar``, ``passenger_summary``,
    ``repeat_trip_distribution`` or ``city_months``."""
    _, folders = Ledger(spark, store_dir).read(name)
    return spark.read.parquet(folders[name])


def quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """The invalid lines of all runs, each delivered line once, with the reason."""
    _, folders = Ledger(spark, store_dir).read()
    found = [folder for name, folder in folders.items() if name.startswith("quarantine")]
    return spark.read.parquet(*found).dropDuplicates(["source_file", "line_number"])


WAREHOUSE_REFRESH_SQL = f"""
WITH {WINNING_LINES_SQL},
m AS ({MERGED_TRIPS_SQL}),
c AS (
  SELECT * FROM m WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY ingested_at DESC, fare_amount DESC NULLS LAST, date DESC NULLS LAST, city_id DESC NULLS LAST,
             passenger_id DESC NULLS LAST) = 1),
f AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
         min(date) OVER p AS first_date,
         row_number() OVER (PARTITION BY city_id, passenger_id ORDER BY date, trip_id) AS nth
  FROM c WHERE date IS NOT NULL AND city_id IS NOT NULL
  WINDOW p AS (PARTITION BY city_id, passenger_id))
SELECT month, city_id, count(*)::BIGINT AS trips, coalesce(sum(fare_amount), 0)::DECIMAL(22,2) AS revenue,
       count(*) FILTER (passenger_id IS NOT NULL AND nth = 1)::BIGINT AS new_trips,
       count(*) FILTER (passenger_id IS NOT NULL AND nth > 1)::BIGINT AS repeated_trips,
       count(DISTINCT passenger_id) FILTER (date_trunc('month', first_date) = month)::BIGINT AS new_passengers,
       count(DISTINCT passenger_id) FILTER (date_trunc('month', first_date) < month)::BIGINT AS repeat_passengers,
       count(DISTINCT passenger_id)::BIGINT AS total_passengers
FROM f GROUP BY 1, 2
"""
