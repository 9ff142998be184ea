"""Token ids as Parquet files that can be read selectively.

One row per document, in ascending key order: the key, ``offset`` (ids of the
documents before it in the same file), ``n_tokens`` and ``token_ids``. Ids are
dictionary-encoded, which packs them to the bits the vocabulary needs; the other
columns are delta-encoded. Row groups and pages are small and carry page indexes, so a
reader that wants few documents, or only the counts, touches few pages.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripwise.llm import bpe
from tripwise.llm.tables import discard, stored

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 128 << 10


def sort_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deal the rows out in ranges of ``key`` and sort each; null keys come first."""
    return df.repartitionByRange(F.col(key)).sortWithinPartitions(key)


def with_end_and_offset(df: DataFrame, number: np.dtype, end_id: int, key: str = "doc_id") -> DataFrame:
    """The columns of the files, from packed ids; each document's are followed by ``end_id``."""

    def run(batches):
        before = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part.column("token_ids")
                sizes = pc.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64) // number.itemsize
                ends = np.cumsum(sizes + 1)
                values = np.frombuffer(b"".join(ids.to_pylist()), dtype=number).astype(np.int32)
                flat = np.insert(values, np.cumsum(sizes), end_id)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat))
                columns = [part.column(key), pa.array(before + ends - sizes - 1), pa.array(sizes + 1), lists]
                yield pa.RecordBatch.from_arrays(columns, [key, "offset", "n_tokens", "token_ids"])
                before += int(ends[-1])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, "token_ids").mapInArrow(run, f"{key} {kind}, offset long, n_tokens long, token_ids array<int>")


def write(df: DataFrame, tokenizer_path: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode the texts of ``df`` and write their ids to a new folder ``path``.

    A null or empty text has the end id alone. Rows with equal keys stay together, in
    any order. Other columns of ``df`` are not written.
    """
    # Encoded once, before the ranges are drawn, so that only ids are dealt out and sorted.
    encoded = stored(bpe.encode(df.select(key, text), tokenizer_path, text, packed=True).select(key, "token_ids"))
    (
        with_end_and_offset(sort_by_key(encoded, key), bpe.id_type(tokenizer_path), end_id, key)
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option(f"parquet.enable.dictionary#{key}", "false")
        .option("parquet.enable.dictionary#offset", "false")
        .option("parquet.enable.dictionary#n_tokens", "false")
        .parquet(path)
    )
    discard(encoded)


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The rows of ``path`` with ``start``: the ids of all documents before each.

    The first id of each file comes from the counts alone, one row per file.
    """
    rows = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    files = rows.groupBy("file").agg(F.min(key).alias("first"), F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start"))
    # Sent to all tasks, so that the ids themselves are not shuffled.
    return rows.join(F.broadcast(files), "file").withColumn("start", F.col("file_start") + F.col("offset")).drop("file", "file_start", "offset")


def with_checksum(df: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """Add the CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    return df.withColumn(name, _crc32("token_ids"))


@F.arrow_udf(LongType())
def _crc32(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
    return pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in np.split(values, ends)[:-1]], pa.int64())
