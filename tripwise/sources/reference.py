"""Load the small reference tables from CSV files into Parquet tables.

Reference tables (cities, calendar, targets, passenger summaries and the repeat
trip distribution) arrive as CSV files with a header row. Columns are bound by
their header name, not by position: a file that lists the same columns in
another order loads correctly. A file that lacks a declared column or has others is
rejected, and so is a folder whose files order their columns differently. Values are cast to the declared types; a non-empty value that does
not fit its type rejects the whole file, so a drifted file fails at load
instead of turning into nulls in a report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StructType

from tripwise.sources.schemas import REFERENCE_TABLES, TABLE_SCHEMAS
from tripwise.sources.tables import table_path


class ReferenceFileError(ValueError):
    """A reference CSV file does not match its declared schema."""


def _typed(text: Column, kind: DataType) -> Column:
    """``text`` as ``kind``; null where that would change the value or guess missing parts."""
    value = text.try_cast(kind)
    if isinstance(kind, DecimalType):
        return F.when(value == text.try_cast(DecimalType(38, 18)), value)
    if isinstance(kind, DateType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), value)
    return value


def read_reference_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one CSV file (or folder) with a header, binding columns by name."""
    raw = spark.read.option("header", True).option("mode", "FAILFAST").option("enforceSchema", False).csv(path)
    header = {c.strip().lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in header]
    if missing:
        raise ReferenceFileError(f"{path}: missing columns {missing}")
    extra = sorted(set(header) - {f.name.lower() for f in schema.fields})
    if extra:
        raise ReferenceFileError(f"{path}: undeclared columns {extra}")
    texts = {f.name: F.trim(F.col(f"`{header[f.name.lower()]}`")) for f in schema.fields}
    typed = raw.select(
        *[
            F.when(texts[f.name] != "", _typed(texts[f.name], f.dataType)).alias(f.name)
            for f in schema.fields
        ],
        *[
            ((texts[f.name] != "") & _typed(texts[f.name], f.dataType).isNull()).alias(
                f"__bad_{f.name}"
            )
            for f in schema.fields
        ],
    )
    bad = typed.agg(
        *[F.sum(F.col(f"__bad_{f.name}").cast("int")).alias(f.name) for f in schema.fields]
    ).first()
    broken = {k: v for k, v in bad.asDict().items() if v}
    if broken:
        raise ReferenceFileError(f"{path}: values that do not fit their type: {broken}")
    return typed.select(*[f.name for f in schema.fields])


def load_reference_tables(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    tables: Sequence[str] = REFERENCE_TABLES,
) -> DataFrame:
    """Load ``<csv_dir>/<table>.csv`` for each table and write ``<out_dir>/<table>.parquet``.

    Returns one row per table with the number of rows written, counted from the
    written tables.
    """
    counts = []
    for name in tables:
        df = read_reference_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", TABLE_SCHEMAS[name])
        df.write.mode("overwrite").parquet(table_path(out_dir, name))
        written = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(out_dir, name))
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
