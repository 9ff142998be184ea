"""A stored trips table into which deliveries of landing lines are merged by trip id.

The table is kept by trip month. A run finds the months that hold the trip ids it
delivers, reading only ids, and rewrites those months and the ones the trips now belong
to. Each landed row keeps its place in the deliveries (time, file and line), so an older
delivery that arrives in a later run still loses, and any split of the lines into runs
gives the table of :func:`tripwise.plans.ingest.ingest_trip_landing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwise.operators.latest import latest_per_key
from tripwise.plans.ingest import LANDING_ORDER
from tripwise.sources.schemas import FACT_TRIPS
from tripwise.warehouse.ledger import Ledger

# Trips rows with the place of their delivery, null for rows of the first load.
STORED_TRIPS = StructType([*FACT_TRIPS.fields, StructField("source_file", StringType()), StructField("line_number", LongType())])



def _month_name(date_col: str = "date"):
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit("undated"))


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED_TRIPS)
    return spark.read.schema(STORED_TRIPS).parquet(*folders)


def merge(store_dir: str, loaded: DataFrame, landed: DataFrame, run: int) -> None:
    """Merge the valid landed rows of one run into the stored trips.

    The first run starts the table from ``loaded``, the trips as first loaded; later runs
    don't read it. Runs are numbered upward. A run that was recorded before does nothing,
    so a stopped job can repeat it. ``landed`` has the trips columns with ``source_file``
    and ``line_number``.
    """
    spark = landed.sparkSession
    ledger = Ledger(spark, store_dir)
    last, months = ledger.read()
    if last is not None and run <= last:
        return
    delivered = ledger.new_folder("landed")
    latest_per_key(landed.select(*STORED_TRIPS.names), "trip_id", LANDING_ORDER).write.parquet(delivered)
    winners = _read(spark, [delivered])
    ids = winners.select("trip_id")
    if last is None:
        touched: dict[str, str] = {}
        stored = loaded.select("*", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("line_number"))
    else:
        old = _read(spark, list(months.values())).join(ids, "trip_id", "left_semi")
        names = old.select("date").unionByName(winners.select("date")).select(_month_name().alias("m")).distinct()
        touched = {r["m"]: months.get(r["m"], "") for r in names.collect()}
        stored = _read(spark, [folder for folder in touched.values() if folder])
    delivered_before = stored.filter("source_file is not null").join(ids, "trip_id", "left_semi")
    latest = latest_per_key(winners.unionByName(delivered_before), "trip_id", LANDING_ORDER)
    kept = stored.filter("trip_id is not null").join(ids, "trip_id", "left_anti")
    rows = stored.filter("trip_id is null").unionByName(kept).unionByName(latest)

    folder = ledger.new_folder("trips")
    # Balanced by size: a busy month becomes several files, a quiet one a single file.
    rows.withColumn("month", _month_name()).hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    written = spark.read.schema("month string").parquet(folder).distinct().collect()
    ledger.commit(run, dict.fromkeys(touched) | {r["month"]: f"{folder}/month={r['month']}" for r in written})


def current(spark: SparkSession, store_dir: str, loaded: DataFrame) -> DataFrame:
    """The stored trips as of the last recorded run; the ``loaded`` ones before the first."""
    last, months = Ledger(spark, store_dir).read()
    return (loaded if last is None else _read(spark, list(months.values()))).select(*FACT_TRIPS.names)
