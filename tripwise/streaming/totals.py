"""Running trips and revenue per city and month while trips stream in.

A trip counts when its id, city and date are known and it arrives before the start of the
eighth day after its trip date (``date + 8 days`` at 00:00 UTC); later rows are too late to
change published totals. Only the first arrival of a trip id counts, by ``ingested_at``:
a row that was loaded twice or sent again changes nothing, however much later it comes.

Each micro-batch keeps its first arrivals and looks up their trip ids among those of the
batches before. What it writes to the totals is the difference that it makes: new trips,
and trips whose earlier arrival came in a later file, which move from one value to the
other. So the totals depend neither on the order of files nor on how they were split into
batches, no id is ever forgotten, and :func:`city_month_totals` adds up a few rows for
each batch. A batch is recorded once, so a replay after a failure doesn't count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwise.functions.columns import month_key
from tripwise.sources.schemas import FACT_TRIPS
from tripwise.warehouse.ledger import Ledger

# A trip is accepted up to this many days after its trip date.
ACCEPT_DAYS = 8
MICROS_PER_DAY = 86_400_000_000
MONEY_TOTAL = "decimal(22,2)"

# What is known of an arrival; the smallest is the first.
ARRIVAL = ["ingested_at", "city_id", "date", "fare_amount"]
ARRIVALS = "trip_id string, first struct<ingested_at: timestamp, city_id: string, date: date, fare_amount: decimal(12,2)>"


def trips_stream(
    spark: SparkSession, trips_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of trips rows from the Parquet files that arrive in ``trips_dir``."""
    reader = spark.readStream.schema(FACT_TRIPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(trips_dir)


def on_time(accept_days: int = ACCEPT_DAYS):
    """Whether a row arrived before its trip date plus ``accept_days`` days, in UTC."""
    deadline = (F.unix_date(F.col("date")) + accept_days) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(F.col("ingested_at")) < deadline


def first_arrivals(trips: DataFrame, accept_days: int = ACCEPT_DAYS) -> DataFrame:
    """The first on-time arrival of each trip id with a known city and date.

    Arrivals at the same time are settled by the smallest city, date and fare, nulls first.
    """
    known = trips.filter("trip_id is not null and city_id is not null and date is not null").filter(on_time(accept_days))
    return known.groupBy("trip_id").agg(F.min(F.struct(*ARRIVAL)).alias("first"))


def city_month_sums(arrivals: DataFrame, sign: str = "1") -> DataFrame:
    """Trips and revenue of ``first``, added (``sign`` 1) or taken away (-1)."""
    return arrivals.select(
        "first.city_id", month_key("first.date").alias("month"), F.expr(f"{sign}L").alias("trips"), F.expr(f"{sign} * first.fare_amount").alias("revenue")
    )


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city_id", "month").agg(
        F.sum("trips").alias("trips"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue")
    )


def _stored(spark: SparkSession, folders: dict[str, str], kind: str, schema: str) -> DataFrame:
    found = [folder for name, folder in folders.items() if name.startswith(kind)]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def add_trips(store_dir: str, trips: DataFrame, run: int, accept_days: int = ACCEPT_DAYS) -> None:
    """Add one batch of arriving trips to the totals; a batch recorded before does nothing."""
    spark = trips.sparkSession
    ledger = Ledger(spark, store_dir)
    last, folders = ledger.read()
    if last is not None and run <= last:
        return
    arrivals, changes = ledger.new_folder("arrivals"), ledger.new_folder("changes")
    first_arrivals(trips, accept_days).write.parquet(arrivals)
    new = spark.read.schema(ARRIVALS).parquet(arrivals)
    before = _stored(spark, folders, "arrivals", ARRIVALS).join(new.select("trip_id"), "trip_id", "left_semi")
    before = before.groupBy("trip_id").agg(F.min("first").alias("before"))
    earlier = new.join(before, "trip_id", "left").filter("before is null or first < before")
    moved = earlier.filter("before is not null").select(F.col("before").alias("first"))
    _summed(city_month_sums(earlier).unionByName(city_month_sums(moved, "-1"))).write.parquet(changes)
    ledger.commit(run, {f"arrivals {run}": arrivals, f"changes {run}": changes})


def start_city_month_totals(
    trips: DataFrame,
    store_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
    accept_days: int = ACCEPT_DAYS,
) -> StreamingQuery:
    """Start keeping running city-month totals of the trips stream in ``store_dir``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_trips(f"{store_dir.rstrip('/')}/totals", batch, batch_id, accept_days)

    writer = trips.writeStream.foreachBatch(add).option("checkpointLocation", f"{store_dir.rstrip('/')}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def city_month_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """The totals so far: one row per city and month with accepted trips."""
    _, folders = Ledger(spark, f"{store_dir.rstrip('/')}/totals").read()
    changes = _stored(spark, folders, "changes", f"city_id string, month date, trips long, revenue {MONEY_TOTAL}")
    return _summed(changes).filter("trips > 0")


STREAMING_CITY_MONTH_TOTALS_SQL = f"""
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at, city_id, date, fare_amount NULLS FIRST) AS rn
  FROM fact_trips
  WHERE trip_id IS NOT NULL AND city_id IS NOT NULL AND date IS NOT NULL
    AND ingested_at < CAST(date + INTERVAL {ACCEPT_DAYS} DAY AS TIMESTAMPTZ))
SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*)::BIGINT AS trips,
       coalesce(sum(fare_amount), 0)::DECIMAL(22,2) AS revenue
FROM a WHERE rn = 1 GROUP BY 1, 2
"""
