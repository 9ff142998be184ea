"""Every version of a trip's date, city, distance and fare, with the time it was valid.

A trip is delivered when it is loaded and each time a landing file holds it. A delivery
that changes one of the four values closes the open version and opens the next one.

The stored history grows by runs. A run works on the trips that it delivers alone: it
compares their versions before and after, and writes those that differ. As long as
deliveries arrive in order, that is the version that closes and the one that opens;
closed versions are never written again. A delivery that arrives out of order changes
later versions of its own trip only. All deliveries are kept, since one that changed
nothing can turn into a change when an earlier one comes in after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.plans.ingest import VALID_LINES_SQL, landed_lines
from tripwise.sources.landing import check_landing
from tripwise.warehouse.ledger import Ledger

VALUES = ["date", "city_id", "distance_travelled_km", "fare_amount"]

# Deliveries of one trip at the same instant, the greatest of which counts.
RANK = ["landed", "source_file", "line_number", "fare_amount", "date", "city_id", "distance_travelled_km"]

MONEY = "decimal(12,2)"
DELIVERIES = (
    "trip_id string, at timestamp, landed boolean, source_file string, line_number long, "
    f"fare_amount {MONEY}, date date, city_id string, distance_travelled_km {MONEY}"
)
HISTORY = (
    f"trip_id string, version int, date date, city_id string, distance_travelled_km {MONEY}, "
    f"fare_amount {MONEY}, valid_from timestamp, valid_to timestamp"
)
COLUMNS = ["trip_id", "version", *VALUES, "valid_from", "valid_to"]


def deliveries(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Loaded trips and valid landing lines as deliveries of a trip; rows without an id are left out."""
    loaded = trips.filter("trip_id is not null").withColumns(
        {"landed": F.lit(False), "source_file": F.lit(None).cast("string"), "line_number": F.lit(None).cast("long")}
    )
    landed = landed_lines(check_landing(lines)).withColumn("landed", F.lit(True))
    columns = ["trip_id", F.col("ingested_at").alias("at"), *RANK]
    return loaded.select(*columns).unionByName(landed.select(*columns))


def versions(delivered: DataFrame) -> DataFrame:
    """The history that deliveries give, whatever their order or repeats."""
    one = delivered.groupBy("trip_id", "at").agg(F.max(F.struct(*RANK)).alias("d"))
    values = F.struct(*[f"d.{c}" for c in VALUES])
    trip = Window.partitionBy("trip_id").orderBy("at")
    before = one.withColumn("before", F.lag(values).over(trip))
    changes = before.filter(F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
    return changes.select(
        "trip_id",
        F.row_number().over(trip).alias("version"),
        *[F.col(f"d.{c}").alias(c) for c in VALUES],
        F.col("at").alias("valid_from"),
        F.lead("at").over(trip).alias("valid_to"),
    )


def _read(spark: SparkSession, folders: dict[str, str], kind: str, schema: str) -> DataFrame:
    found = [folder for name, folder in folders.items() if name.startswith(kind)]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def _newest(rows: DataFrame) -> DataFrame:
    """Each version as its last run wrote it; versions that went away have no start."""
    newest = rows.groupBy("trip_id", "version").agg(F.max(F.struct("run", *VALUES, "valid_from", "valid_to")).alias("r"))
    return newest.select("trip_id", "version", *[f"r.{c}" for c in COLUMNS[2:]]).filter("valid_from is not null")


def add(store_dir: str, delivered: DataFrame, run: int) -> None:
    """Add the deliveries of one run to the stored history.

    Runs are numbered upward, and one that was recorded before does nothing. Deliveries
    that the history already has change nothing.
    """
    spark = delivered.sparkSession
    ledger = Ledger(spark, store_dir)
    last, folders = ledger.read()
    if last is not None and run <= last:
        return
    new_path, path = ledger.new_folder("deliveries"), ledger.new_folder("history")
    delivered.write.parquet(new_path)
    new = spark.read.schema(DELIVERIES).parquet(new_path)
    if last is None:
        rows = versions(new)
    else:
        ids = new.select("trip_id").distinct()
        known = _read(spark, folders, "deliveries", DELIVERIES).join(ids, "trip_id", "left_semi")
        after = versions(known.unionByName(new))
        before = _newest(_read(spark, folders, "history", f"{HISTORY}, run long").join(ids, "trip_id", "left_semi"))
        gone = before.select("trip_id", "version").join(after, ["trip_id", "version"], "left_anti")
        rows = after.subtract(before).unionByName(gone, allowMissingColumns=True)
    rows.withColumn("run", F.lit(run).cast("long")).write.parquet(path)
    ledger.commit(run, {f"deliveries {run}": new_path, f"history {run}": path})


def current(spark: SparkSession, store_dir: str) -> DataFrame:
    """The whole history as of the last recorded run."""
    _, folders = Ledger(spark, store_dir).read()
    rows = _read(spark, folders, "history", f"{HISTORY}, run long")
    return (_newest(rows) if len(folders) > 2 else rows).select(*COLUMNS)


TRIP_CHANGE_HISTORY_SQL = f"""
WITH {VALID_LINES_SQL},
d AS (
  SELECT trip_id, ingested_at AS delivered, 1 AS landed, source_file, line_number,
         date, city_id, distance_travelled_km, fare_amount FROM ok
  UNION ALL
  SELECT trip_id, ingested_at, 0, NULL, NULL, date, city_id, distance_travelled_km, fare_amount
  FROM fact_trips WHERE trip_id IS NOT NULL),
one AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (
    PARTITION BY trip_id, delivered
    ORDER BY landed DESC, source_file DESC NULLS LAST, line_number DESC NULLS LAST, fare_amount DESC NULLS LAST,
             date DESC NULLS LAST, city_id DESC NULLS LAST, distance_travelled_km DESC NULLS LAST) = 1),
c AS (
  SELECT * FROM one
  WINDOW t AS (PARTITION BY trip_id ORDER BY delivered)
  QUALIFY row_number() OVER t = 1
    OR date IS DISTINCT FROM lag(date) OVER t OR city_id IS DISTINCT FROM lag(city_id) OVER t
    OR distance_travelled_km IS DISTINCT FROM lag(distance_travelled_km) OVER t
    OR fare_amount IS DISTINCT FROM lag(fare_amount) OVER t)
SELECT trip_id, CAST(row_number() OVER t AS INTEGER) AS version, date, city_id, distance_travelled_km, fare_amount,
       delivered AS valid_from, lead(delivered) OVER t AS valid_to
FROM c WINDOW t AS (PARTITION BY trip_id ORDER BY delivered)
"""
