"""Read the warehouse tables from a folder of Parquet files.

A folder holds one ``<table>.parquet`` file or directory per table. ``TripTables``
reads each table once with its declared schema and hands out the same DataFrame
to every report, so a run sees one listing of the files: one snapshot.
"""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tripwise.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class TableSchemaError(ValueError):
    """A table's files lack declared columns or hold them with another type."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared columns, bound by name.

    A missing column or another type raises ``TableSchemaError``: read with the declared
    schema alone, such a column would be null in every row. Other columns are left out.
    """
    path, declared = table_path(tables_dir, name), TABLE_SCHEMAS[name]
    stored = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema}
    wrong = [f.name for f in declared if stored.get(f.name.lower()) != f.dataType]
    if wrong:
        raise TableSchemaError(f"{path}: columns that are missing or have another type: {wrong}")
    return spark.read.schema(declared).parquet(path)


class TripTables:
    """Lazily read, shared DataFrames of one folder of tables, also for jobs in several threads."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._lock = Lock()
        self._tables: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = read_table(self.spark, self.tables_dir, name)
            return self._tables[name]

    @cached_property
    def trips(self) -> DataFrame:
        return self.read("fact_trips")

    @cached_property
    def landing(self) -> DataFrame:
        return self.read("trip_landing")

    @cached_property
    def driver_log(self) -> DataFrame:
        return self.read("driver_log")

    @cached_property
    def city(self) -> DataFrame:
        return self.read("dim_city")

    @cached_property
    def trip_targets(self) -> DataFrame:
        return self.read("monthly_target_trips")

    @cached_property
    def new_passenger_targets(self) -> DataFrame:
        return self.read("monthly_target_new_passengers")

    @cached_property
    def rating_targets(self) -> DataFrame:
        return self.read("city_target_passenger_rating")

    @cached_property
    def passenger_summary(self) -> DataFrame:
        return self.read("fact_passenger_summary")

    @cached_property
    def repeat_distribution(self) -> DataFrame:
        return self.read("dim_repeat_trip_distribution")
