"""A record of finished runs: which folder holds each part of a table.

A run writes its results to new folders and then records all of them at once, in one
small file. A run that stops before that has no effect and can start again; readers see
the table as of the last recorded run. Folders that a later run replaced stay until the
owner of the store deletes them, so readers that started earlier can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SCHEMA = "run long, name string, folder string"


class Ledger:
    """Parts of a table by name, such as its months or the steps of a job."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark, self.store = spark, store_dir.rstrip("/")
        spark.createDataFrame([], SCHEMA).write.mode("ignore").parquet(f"{self.store}/ledger")

    def read(self, part: str | None = None) -> tuple[int | None, dict[str, str]]:
        """The last run, if any, and the current folder of each part, or those of one part."""
        found = self.spark.read.schema(SCHEMA).parquet(f"{self.store}/ledger").collect()
        rows = sorted((r for r in found if part in (None, r["name"])), key=lambda r: r["run"])
        latest = {r["name"]: r["folder"] for r in rows}
        return rows[-1]["run"] if rows else None, {name: f"{self.store}/{f}" for name, f in latest.items() if f}

    def new_folder(self, name: str) -> str:
        """A folder of the store that nothing has been written to."""
        return f"{self.store}/{name}/{uuid.uuid4().hex}"

    def commit(self, run: int, folders: dict[str, str | None]) -> None:
        """Record the folders that ``run`` wrote; None takes a part out of the table."""
        rows = [(run, name, folder and folder.removeprefix(f"{self.store}/")) for name, folder in folders.items()]
        self.spark.createDataFrame(rows or [(run, "", None)], SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.store}/ledger")
