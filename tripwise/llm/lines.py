"""Drop lines that many documents repeat: menus, footers, licence lines.

Lines are compared by a key: the line without blanks at its ends, A-Z in lower case.
Only hashes of the keys are shuffled, each once for a document. A line that a third of
all documents hold is then one row of counts, which ``join_back`` broadcasts, so the
documents that hold it never gather in one task.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwise.llm.tables import stored
from tripwise.operators.joins import join_back

BLANKS = " \t\n\x0b\f\r"

KEPT_TEXT = StructType([StructField("text", StringType()), StructField("n_dropped", LongType())])


def line_key(line: Column) -> Column:
    """What two lines have in common to count as one."""
    return F.translate(F.trim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def line_hashes(text: Column, min_chars: int) -> Column:
    """Two hashes of each line's key, in order; zeros for keys under ``min_chars`` code points.

    Both together tell the lines of a large corpus apart, the first alone those of one document.
    """

    def hashes(key: Column) -> Column:
        long_enough = F.length(key) >= min_chars
        return F.struct(
            F.when(long_enough, F.xxhash64(key)).otherwise(0).alias("h"),
            F.when(long_enough, F.xxhash64(F.lit(1), key)).otherwise(0).alias("g"),
        )

    return F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), line_key), hashes)


@F.pandas_udf(KEPT_TEXT)
def without_lines(text: pd.Series, hashes: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """``text`` without the lines whose hash is among ``dropped``, and their number."""

    def kept(text: str | None, hashes: np.ndarray, dropped: np.ndarray) -> tuple[str | None, int]:
        if text is None:
            return None, 0
        gone = np.isin(hashes, dropped)
        return "\n".join(line for line, out in zip(text.split("\n"), gone, strict=True) if not out), int(gone.sum())

    return pd.DataFrame([kept(*row) for row in zip(text, hashes, dropped, strict=True)], columns=["text", "n_dropped"])


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``doc_id`` and ``dropped``, the hashes of the lines that the document loses."""
    held = docs.filter("doc_id is not null").select("doc_id", F.explode(line_hashes(F.col("text"), min_chars)).alias("line"))
    held = stored(held.filter("line.h != 0").select("doc_id", "line.h", "line.g").distinct())
    counts = held.groupBy("h", "g").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("holders"))
    shared = join_back(held, counts.filter(F.col("holders") >= min_docs), ["h", "g"], "holders")
    return shared.filter("doc_id != keeper").groupBy("doc_id").agg(F.collect_set("h").alias("dropped"))


def drop_repeated(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` without lines that at least ``min_docs`` documents hold, except in the smallest ``doc_id``.

    Lines whose key has under ``min_chars`` code points stay, as do repeats within one
    document. ``n_lines`` counts a text's lines before, ``n_dropped`` those it lost; they
    replace columns of these names. A null or empty text has one empty line and stays as
    it is; one that loses all lines becomes empty. Rows with the same ``doc_id`` are one
    document, and rows without an id keep their lines and count for no other's.
    """
    dropped = repeated_lines(docs, min_chars, min_docs)
    joined = docs.filter("doc_id is not null").alias("d").join(dropped.alias("r"), F.expr("d.doc_id = r.doc_id"), "left")
    text, hit = F.col("d.text"), F.col("r.dropped").isNotNull()
    hashes = F.when(hit, F.transform(line_hashes(text, min_chars), lambda line: line.h))
    rest = without_lines(F.when(hit, text), hashes, F.col("r.dropped"))

    def counted(rows: DataFrame, text: Column, n_dropped: Column) -> DataFrame:
        others = [F.col(f"d.`{c}`") for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
        n_lines = F.size(F.split(F.coalesce(F.col("d.text"), F.lit("")), "\n", -1))
        return rows.select(*others, text.alias("text"), n_lines.cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))

    kept = counted(joined, F.when(hit, rest.text).otherwise(text), rest.n_dropped)
    unnamed = docs.filter("doc_id is null").alias("d")
    return kept.unionByName(counted(unnamed, text, F.lit(0).cast("long")))
