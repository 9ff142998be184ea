"""Apply landing files to the trips table continuously as they arrive.

The job reads a folder of landing files as a Structured Streaming source. Each
micro-batch is validated; invalid lines go to ``<store>/quarantine`` and the valid
ones are merged by trip id into the stored trips table in ``<store>/trips`` (see
:mod:`tripwise.warehouse.trips`), which rewrites only the months they touch. The
checkpoint makes a restart resume at the first batch not yet committed, and a batch
that is replayed after a failure is not merged twice. The latest delivery of a trip
wins whatever batch it came in, so the table doesn't depend on how lines were split
into batches or in which order the batches ran.

Run with ``available_now=True`` it is the incremental batch ingest: each run takes
exactly the files that arrived since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripwise.plans.ingest import landed_lines
from tripwise.sources.landing import check_landing, quarantined_lines
from tripwise.sources.schemas import TRIP_LANDING
from tripwise.warehouse import trips as stored_trips


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of landing lines from the files that arrive in ``landing_dir``."""
    reader = spark.readStream.schema(TRIP_LANDING).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def _quarantine_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/quarantine"


def _trips_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/trips"


def _apply_batch(loaded: DataFrame, store_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # Each batch has its own quarantine folder, which a replay writes again.
        quarantined_lines(batch).write.mode("overwrite").parquet(f"{_quarantine_path(store_dir)}/batch_id={batch_id}")
        stored_trips.merge(_trips_path(store_dir), loaded, landed_lines(check_landing(batch)), batch_id)

    return apply


def start_landing_upsert(
    lines: DataFrame,
    loaded: DataFrame,
    store_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start applying the stream of landing ``lines`` to the store in ``store_dir``.

    A new store starts with the ``loaded`` trips; a restart doesn't read them again.
    ``available_now`` processes what has arrived and stops; otherwise the query
    runs until stopped, triggering every ``processing_time`` (or as soon as the
    previous batch ends).
    """
    writer = (
        lines.writeStream.foreachBatch(_apply_batch(loaded, store_dir))
        .option("checkpointLocation", f"{store_dir.rstrip('/')}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """Invalid lines so far, each delivered line once, with the reason it failed."""
    rows = spark.read.parquet(_quarantine_path(store_dir)).drop("batch_id")
    return rows.dropDuplicates(["source_file", "line_number"])


def current_trips(spark: SparkSession, store_dir: str, loaded: DataFrame) -> DataFrame:
    """The ``loaded`` trips with every trip id that has landed so far upserted."""
    return stored_trips.current(spark, _trips_path(store_dir), loaded)
