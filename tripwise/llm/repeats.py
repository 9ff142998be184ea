"""Passages that stand in several documents, by a sparse suffix array.

Only suffixes that begin at a minimiser are kept: the word run with the smallest hash
among its neighbours. Two copies of a passage choose the same ones, wherever they stand.
The suffixes are sorted by the words that follow, which puts copies side by side, and
neighbours are compared and extended to the left and to the right. A copy that other
texts separate from its like in that order is found by a window of words around the
suffix that is equal to one elsewhere; windows inside passages already found count as
held by others, but need no search of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.tables import discard, stored
from tripwise.llm.words import runs, slices, texts_of
from tripwise.operators.joins import join_back

# Words of the shortest passage that counts.
LEAST_WORDS = 50

# Words of the run that a suffix begins with. One begins in each passage of LEAST_WORDS.
RUN = 8


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose value is the smallest, the first of equals, of some ``window`` in a row."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def anchors(docs: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """Key, ``at`` (a word position) and ``run`` (the hash there) of each suffix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = texts_of(part, text)
                hashes = runs(texts.hashes(), RUN)
                rows, places = [], []
                for i, (a, b) in enumerate(zip(texts.first[:-1], texts.first[1:], strict=True)):
                    at = minimisers(hashes[a : max(a, b - RUN + 1)], least - RUN + 1)
                    rows.append(np.full(len(at), i))
                    places.append(at + a)
                row, at = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (rows, places))
                columns = [part.column(key).take(pa.array(row)), pa.array((at - texts.first[row]).astype(np.int32)), pa.array(hashes[at].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, [key, "at", "run"])

    return docs.mapInArrow(run, f"{key} {docs.schema[key].dataType.simpleString()}, at int, run long")


def suffixes(docs: DataFrame, wanted: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """The words after and before each wanted position, nearest first, four bytes a word."""
    places = wanted.groupBy(key).agg(F.array_sort(F.collect_set("at")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = texts_of(part, text)
                words = (texts.hashes() >> np.uint64(32)).astype(np.uint32)
                words[words == 0] = 1
                rows, at, right, left = [], [], [], []
                for i, own in enumerate(part.column("places").to_pylist()):
                    a, b = texts.first[i], texts.first[i + 1]
                    for p in own:
                        # With repeated keys, a position may lie beyond the shorter text.
                        if a + p < b:
                            rows.append(i)
                            at.append(p)
                            right.append(words[a + p : min(b, a + p + least)].tobytes())
                            left.append(words[max(a, a + p - least) : a + p][::-1].tobytes())
                columns = [part.column(key).take(pa.array(rows, pa.int64())), pa.array(at, pa.int32()), pa.array(right, pa.binary()), pa.array(left, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [key, "at", "right", "left"])

    joined = docs.join(places, key)
    return joined.mapInArrow(run, f"{key} {docs.schema[key].dataType.simpleString()}, at int, right binary, left binary")


def windows(docs: DataFrame, wanted: DataFrame, passages: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """``window`` (a hash) of each run of ``least`` words that covers a wanted position.

    Those outside the document's ``passages`` come with its key and their ``start``. Those
    inside are held by other documents too, and come without, each once for many texts.
    """
    places = wanted.groupBy(key).agg(F.collect_set("at").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = texts_of(part, text)
                hashes = runs(texts.hashes(), least)
                rows, starts, held = [], [], []
                for i, (own, known) in enumerate(zip(part.column("places"), part.column("passages").to_pylist(), strict=True)):
                    a, b = texts.first[i], texts.first[i + 1]
                    near = own.values.to_numpy()[:, None] - np.arange(least - RUN + 1)
                    at = np.unique(near[(near >= 0) & (near <= b - a - least)])
                    inside = np.zeros(len(at), dtype=bool)
                    for passage in known or []:
                        inside |= (at >= passage["start"]) & (at + least <= passage["end"])
                    held.append(hashes[a + at[inside]])
                    rows.append(np.full(int((~inside).sum()), i))
                    starts.append(at[~inside])
                row, start = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (rows, starts))
                columns = [part.column(key).take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(hashes[texts.first[row] + start].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, [key, "start", "window"])
                once = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]))
                nothing = [pa.nulls(len(once), columns[0].type), pa.nulls(len(once), pa.int32())]
                yield pa.RecordBatch.from_arrays([*nothing, pa.array(once.view(np.int64))], [key, "start", "window"])

    joined = docs.join(places, key).join(passages, key, "left")
    return joined.mapInArrow(run, f"{key} {docs.schema[key].dataType.simpleString()}, start int, window long")


def equal_windows(rows: DataFrame, key: str, least: int) -> DataFrame:
    """``start`` and ``end`` of the windows outside known passages that other documents hold."""
    held = rows.groupBy("window").agg(F.min(key).alias("x"), F.max(key).alias("y"), F.count(key).alias("n"), F.count("*").alias("all"))
    held = held.filter("n > 0 and (x < y or all > n)")
    return join_back(rows.filter("start is not null"), held.select("window", "n"), ["window"], "n").select(key, "start", (F.col("start") + least).alias("end"))


def merged_spans(spans: DataFrame, key: str) -> DataFrame:
    """The ``passages`` of each document: its spans in order, merged where they overlap."""
    merged = F.expr("""
        aggregate(array_sort(collect_set(struct(start, end))), cast(array() as array<struct<start:int,end:int>>), (done, x) ->
            if(size(done) > 0 and x.start <= done[size(done) - 1].end,
               concat(slice(done, 1, size(done) - 1),
                      array(named_struct('start', done[size(done) - 1].start, 'end', greatest(done[size(done) - 1].end, x.end)))),
               concat(done, array(x))))""")
    return spans.groupBy(key).agg(merged.alias("passages"))


def shared(a: bytes, b: bytes) -> int:
    """Words that two sides have in common from their beginning."""
    n = min(len(a), len(b)) // 4
    differ = np.flatnonzero(np.frombuffer(a, np.uint32, n) != np.frombuffer(b, np.uint32, n))
    return int(differ[0]) if len(differ) else n


def neighbours(rows: DataFrame, key: str, least: int) -> DataFrame:
    """Compare each suffix of sorted ``rows`` with the nearest one of another document before it.

    Returns the passages found, ``start`` to ``end``, in both documents. The first and
    the last suffixes of each partition come back too, with their words, to be compared
    with those of the next partition.
    """
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = other = None
        opening, open_key = [], None
        for batch in batches:
            found = []
            for row in zip(*(batch.column(c).to_pylist() for c in (key, "at", "right", "left")), strict=True):
                if not opening:
                    opening, open_key = [row], row[0]
                elif open_key is not None and row[0] != opening[0][0]:
                    opening.append(row)
                    open_key = None
                if last is not None and last[0] != row[0]:
                    other = last
                last = row
                if other is not None:
                    after, before = shared(row[2], other[2]), shared(row[3], other[3])
                    if after + before >= least:
                        found += [(x[0], x[1] - before, x[1] + after, None, None, None) for x in (row, other)]
            yield table(found)
        edges = opening + [x for x in (other, last) if x is not None]
        yield table([(k, None, None, at, right, left) for k, at, right, left in edges])

    names = [key, "start", "end", "at", "right", "left"]
    arrow = pa.schema([(key, rows.select(key).limit(0).toArrow().schema.field(0).type), ("start", pa.int32()), ("end", pa.int32()), ("at", pa.int32()), ("right", pa.binary()), ("left", pa.binary())])

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], names)

    return rows.mapInArrow(run, f"{key} {kind}, start int, end int, at int, right binary, left binary")


def find(docs: DataFrame, least: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with passages of ``least`` words or more that another document has too.

    Returns the key, ``passages`` (first word and word after the last, in order, merged
    where they overlap) and ``n_words`` in them. Words compare without the case of A to
    Z. Documents with a null key, no text or nothing shared do not come back.

    Suffixes are dealt out in sorted ranges, which cut even one passage that most
    documents hold; the ranges' edges are compared in a second, small pass.
    """
    docs = docs.select(key, text).filter(F.col(key).isNotNull() & F.col(text).isNotNull())
    found = stored(anchors(docs, key, text, least))
    # A run in one document alone can't be part of a shared passage.
    held = found.groupBy("run").agg(F.min(key).alias("x"), F.max(key).alias("y"), F.count("*").alias("n")).filter("x < y")
    wanted = join_back(found, held.select("run", "n"), ["run"], "n")
    wanted = stored(wanted.select(key, "at"))
    rows = stored(suffixes(docs, wanted, key, text, least))
    order = ["right", "left", key, "at"]
    compared = stored(neighbours(rows.repartitionByRange(*order).sortWithinPartitions(*order), key, least))
    discard(found, rows)
    edges = compared.filter("at is not null").select(key, "at", "right", "left").distinct()
    across = neighbours(edges.coalesce(1).sortWithinPartitions(*order), key, least)
    spans = compared.unionByName(across).filter("start is not null").select(key, "start", "end")
    passages = stored(merged_spans(spans, key))
    discard(compared)
    around = stored(windows(docs, wanted, passages, key, text, least))
    spans = passages.select(key, F.inline("passages")).unionByName(equal_windows(around, key, least))
    result = stored(merged_spans(spans, key).withColumn("n_words", F.expr("aggregate(passages, 0L, (n, x) -> n + x.end - x.start)")))
    discard(wanted, passages, around)
    return result
