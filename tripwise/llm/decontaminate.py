"""Benchmark items that reappear in training texts, copied, edited or paraphrased.

Each run of three words of an item is a seed, common or not, and is looked up in the
texts. Where a seed meets a text and the words around it hold enough of the item's, a
Smith-Waterman alignment of the item with them scores the passage; insertions, deletions
and changed words only lower the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.tables import stored
from tripwise.llm.words import Texts, runs, slices, texts_of

SEED_WORDS = 3

MATCH, MISMATCH, GAP = 2, -1, -1

# Share of the score of an exact copy from which a passage counts.
LEAST_SCORE = 0.5

# Words of benchmark items handled in one pass over the texts.
PASS_WORDS = 20_000_000


class Items:
    """Word hashes of the items of one pass, and their seeds by hash."""

    def __init__(self, ids: pa.Array, texts: Texts):
        self.ids = ids
        self.words = texts.hashes()
        self.first = texts.first
        at = [np.arange(a, max(a, b - SEED_WORDS + 1)) for a, b in zip(self.first[:-1], self.first[1:], strict=True)]
        places = np.concatenate([*at, np.zeros(0, np.int64)]).astype(np.int64)
        item = np.repeat(np.arange(len(ids)), [len(x) for x in at])
        seed = runs(self.words, SEED_WORDS)[places] if len(places) else np.zeros(0, np.uint64)
        order = np.argsort(seed, kind="stable")
        self.seed, self.at, self.item = seed[order], places[order], item[order]


def hits(texts: Texts, hashes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which a run of some text equals a seed, and the place of that seed."""
    found = runs(hashes, SEED_WORDS)
    if not len(found) or not len(seeds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A small table of seed bits passes over most runs before the search.
    bits = np.zeros(1 << 20, dtype=bool)
    bits[seeds >> np.uint64(44)] = True
    at = np.flatnonzero(bits[found >> np.uint64(44)])
    place = np.minimum(np.searchsorted(seeds, found[at]), len(seeds) - 1)
    row = np.searchsorted(texts.first, at, side="right")
    real = (seeds[place] == found[at]) & (at + SEED_WORDS <= texts.first[row])
    return at[real], place[real]


def align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of an item with each passage (a row; 0 pads), and where it ends."""
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    above = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    slope = np.arange(passages.shape[1] + 1, dtype=np.int32) * GAP
    for word in item:
        score = above[:, :-1] + np.where(passages == word, MATCH, MISMATCH)
        here = np.zeros_like(above)
        here[:, 1:] = np.maximum(0, np.maximum(score, above[:, 1:] + GAP))
        # A gap along the row costs the same a word, so the best start is a running maximum.
        here = np.maximum.accumulate(here - slope, axis=1) + slope
        top = here.max(axis=1)
        better = top > best
        best[better], end[better] = top[better], here[better].argmax(axis=1)
        above = here
    return best, end


def held_words(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """How many of an item's words occur in each passage: no alignment can match more."""
    words, counts = np.unique(item, return_counts=True)
    place = np.minimum(np.searchsorted(words, passages), len(words) - 1)
    row, column = np.nonzero(words[place] == passages)
    held = np.zeros((len(passages), len(words)), dtype=bool)
    held[row, place[row, column]] = True
    return held @ counts


def passages(batch: pa.RecordBatch, text: str, items: Items, least: float) -> Iterator[tuple[int, int, float, int]]:
    """Row, item, score and last word of the best passage around each seed, if it may score ``least``."""
    texts = texts_of(batch, text)
    hashes = texts.hashes()
    seeds, begin = np.unique(items.seed, return_index=True)
    at, place = hits(texts, hashes, seeds)
    if not len(at):
        return
    # A seed may stand in several items: one entry for each.
    span = np.append(begin[1:], len(items.seed))[place] - begin[place]
    entry = np.repeat(begin[place] - np.cumsum(span) + span, span) + np.arange(span.sum())
    at = np.repeat(at, span)
    row = np.searchsorted(texts.first, at, side="right") - 1
    item = items.item[entry]
    size = np.diff(items.first)[item]
    # Where the item would begin, to the nearest half item: seeds of one passage share it or the next.
    zone = (at - (items.at[entry] - items.first[item])) // np.maximum(1, size // 2)
    keys = np.unique(np.stack([item, row, zone, at - (items.at[entry] - items.first[item])]), axis=1)
    first = np.append(True, (np.diff(keys[:3], axis=1) != 0).any(axis=0))
    item, row, _, begins = keys[:, first]
    for one in np.unique(item):
        words = items.words[items.first[one] : items.first[one + 1]]
        for few in np.array_split(np.flatnonzero(item == one), 1 + int((item == one).sum()) // 2000):
            pad = max(4, len(words) // 2)
            where = begins[few][:, None] + np.arange(-pad, len(words) + 2 * pad)
            inside = (where >= texts.first[row[few]][:, None]) & (where < texts.first[row[few] + 1][:, None])
            window = np.where(inside, hashes[np.clip(where, 0, len(hashes) - 1)], np.uint64(0))
            enough = held_words(words, window) >= least * len(words)
            if not enough.any():
                continue
            few, window = few[enough], window[enough]
            score, end = align(words, window)
            for i, s, e in zip(few, score, end, strict=True):
                yield int(row[i]), int(one), float(s) / (MATCH * len(words)), int(begins[i] - pad + e - texts.first[row[i]])


def find(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", least: float = LEAST_SCORE
) -> DataFrame:
    """One row for each document and item with a passage that scores ``least`` or more.

    Returns the document's key, the item's, ``score`` (1 for an exact copy) and
    ``end_word``, the number of words up to the end of the passage. Null or empty texts
    and items of fewer than three words match nothing. The benchmark is taken in parts
    of ``PASS_WORDS``, with one pass over the texts for each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).alias("item"), F.col("text").alias("text")).filter("text is not null")
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + words // (4 * PASS_WORDS)
    kinds = f"{key} {docs.schema[key].dataType.simpleString()}, {item} {benchmark.schema[item].dataType.simpleString()}"
    narrow = docs.select(key, text)
    found = None
    for part in range(parts):
        own = items.filter(F.expr(f"pmod(xxhash64(item), {parts})") == part).toArrow().combine_chunks()
        batch = own.to_batches()[0] if own.num_rows else pa.RecordBatch.from_pylist([], own.schema)
        table = Items(batch.column("item"), texts_of(batch))
        result = scored(narrow, spark.sparkContext.broadcast(table), key, text, item, least, kinds)
        found = result if found is None else found.unionByName(result)
    return found


def scored(docs: DataFrame, shared, key: str, text: str, item: str, least: float, kinds: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for row, one, score, end in passages(part, text, shared.value, least):
                    if score >= least:
                        best[row, one] = max(best.get((row, one), (0.0, 0)), (score, end))
                if best:
                    keys = part.column(key).take(pa.array([r for r, _ in best]))
                    ids = shared.value.ids.take(pa.array([i for _, i in best]))
                    values = [pa.array(x) for x in zip(*best.values(), strict=True)]
                    yield pa.RecordBatch.from_arrays([keys, ids, *values], [key, item, "score", "end_word"])

    return docs.mapInArrow(run, f"{kinds}, score double, end_word long")


def remove(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows with a null key stay."""
    found = stored(find(docs, benchmark, key, text).select(key).distinct())
    return docs.join(found, key, "left_anti")
