"""Texts scored by prediction by partial matching, beside plain word frequencies.

The model is a trie of byte contexts: up to ``ORDER`` bytes before each byte, over the
blanks between words, back to the start of the text. A byte that its longest context
hasn't seen is an escape to the next shorter one, where the bytes already ruled out are
excluded. The number of different bytes after a context sets the chance of an escape.

Counts are dealt out by the last ``DEALT`` symbols of the context, so each part of them
holds all that its bytes need but for the few counts of shorter contexts, which all
parts share. Chances of frequent bytes in context reach the texts through a table of
bounded size, the others through a shuffled join; word frequencies do likewise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.llm.tables import stored
from tripwise.llm.words import Texts, mix, slices, texts_of, with_columns

ORDER = 6
DEALT = 3

# Symbols beyond the bytes: the edge of a word, and the end of a text.
EDGE, END = 256, 257
SYMBOLS = 258 - 6
BITS = np.uint64(9)
ONE = np.uint64(1)

# Marks entries of texts that are scored but not learnt from.
UNLEARNT = ONE << np.uint64(63)

# Words, and bytes in context, in the tables that every task holds, at most.
TABLE_WORDS = 1_000_000
TABLE_ENTRIES = 2_000_000

# Bytes of text for each part of the counts, and symbols that a task counts at once.
PART_BYTES = 16 << 20
COUNTED = 12_000_000


def distinct_words(docs: DataFrame, text: str) -> DataFrame:
    """``word_id`` (a hash) and ``n``, how often texts to learn from have it, 0 included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = texts_of(part, text)
                used = np.repeat(part.column("learn").to_numpy(zero_copy_only=False), texts.n_words)
                ids, place = np.unique(texts.hashes(), return_inverse=True)
                n = np.bincount(place, weights=used, minlength=len(ids)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(n)], ["word_id", "n"])

    return docs.select(text, "learn").mapInArrow(run, "word_id long, n long").groupBy("word_id").agg(F.sum("n").alias("n"))


def last(entries: np.ndarray, symbols: int) -> np.ndarray:
    return entries & ((ONE << (BITS * np.uint64(symbols))) - ONE)


def contexts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts, the edge after each word and the end: packed with its context, and its text."""
    lengths = texts.ends - texts.starts
    size = np.add.reduceat(np.append(lengths, 0), texts.first[:-1]) * (texts.n_words > 0) + texts.n_words + 1 + ORDER
    to = np.cumsum(size)
    # Every text begins after edges, which are left out at the end.
    packed = np.full(int(to[-1]) if len(to) else 0, EDGE, dtype=np.uint64)
    row = np.repeat(np.arange(len(texts)), texts.n_words)
    before = np.arange(len(lengths)) + row * (1 + ORDER) + ORDER
    packed[np.arange(int(lengths.sum())) + np.repeat(before, lengths)] = texts.solid()
    packed[to - 1] = END
    for back in (1, 2, 4):
        earlier = packed[:-back] << (BITS * np.uint64(back))
        packed[back:] |= earlier
    real = np.ones(len(packed), dtype=bool)
    real[((to - size)[:, None] + np.arange(ORDER)).ravel()] = False
    return last(packed[real], ORDER + 1), np.repeat(np.arange(len(texts)), size - ORDER)


def numbers(blob: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(blob.as_buffer(), dtype=kind)


def entry_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each byte follows each context of ``ORDER`` bytes in texts to learn from, 0 included.

    One row for each part, with its entries (``keys``, ascending) and their counts ``n``.
    """
    parts = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate([*held, np.zeros(0, np.uint64)])
        held.clear()
        entries.sort()
        begin = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])[: len(entries)])
        keys, n = entries[begin], np.diff(begin, append=len(entries)).astype(np.uint32)
        n[keys >= UNLEARNT] = 0
        keys &= ~UNLEARNT
        part = (mix(last(keys >> BITS, DEALT)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
        order = np.argsort(part, kind="stable")
        keys, n, part = keys[order], n[order], part[order]
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        spans = list(zip(cuts, np.append(cuts[1:], len(part)), strict=True))
        blobs = [pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (keys, n)]
        return pa.RecordBatch.from_arrays([pa.array(part[cuts].astype(np.int64)), *blobs], ["part", "keys", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for some in slices(batch, text, 1 << 20):
                entries, row = contexts(texts_of(some, text))
                learn = some.column("learn").to_numpy(zero_copy_only=False).astype(bool)
                held.append(np.where(learn[row], entries, entries | UNLEARNT))
                if sum(map(len, held)) > COUNTED:
                    yield dealt(held)
        if held:
            yield dealt(held)

    def merge(group: pa.Table) -> pa.Table:
        keys = np.concatenate([numbers(x, np.uint64) for x in group["keys"]])
        n = np.concatenate([numbers(x, np.uint32) for x in group["n"]])
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order].astype(np.int64)
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return pa.table({"keys": pa.array([keys[begin].tobytes()], pa.binary()), "n": pa.array([np.add.reduceat(n, begin).tobytes()], pa.binary())})

    found = docs.select(text, "learn").mapInArrow(run, "part long, keys binary, n binary")
    return found.groupBy("part").applyInArrow(merge, "keys binary, n binary")


def summed(counts: DataFrame, column: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values that ``column`` makes of entries and counts, ascending, with the sums of their weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch.column("keys"), batch.column("n"), strict=True):
                value, weight = column(numbers(keys, np.uint64), numbers(n, np.int64))
                value, place = np.unique(value, return_inverse=True)
                total = np.bincount(place, weights=weight, minlength=len(value)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(value.astype(np.int64)), pa.array(total)], ["value", "total"])

    rows = counts.select("keys", "n").mapInArrow(run, "value long, total long").groupBy("value").agg(F.sum("total").alias("total")).toArrow()
    value, total = rows["value"].to_numpy(), rows["total"].to_numpy()
    order = np.argsort(value)
    return value[order], total[order]


class Trie:
    """Counts of all context lengths from those of the longest, with what exclusion takes away.

    Whatever follows a context also follows its shorter ones, so the counts that an
    escape excludes there are one sum for each context. Levels of the shortest contexts
    may be given, from a trie of more texts.
    """

    def __init__(self, entries: np.ndarray, n: np.ndarray, longest: int = ORDER, shorter: list | None = None):
        self.levels = []
        for order in range(longest, len(shorter or []) - 1, -1):
            keys, place = np.unique(last(entries, order + 1), return_inverse=True)
            counts = np.bincount(place, weights=n, minlength=len(keys))
            nodes, node = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(node, weights=counts, minlength=len(nodes))
            kinds = np.bincount(node, minlength=len(nodes)).astype(float)
            self.levels.append([keys, counts, nodes, total, kinds, None])
        made = len(self.levels)
        self.levels += shorter or []
        for k, (level, lower) in enumerate(zip(self.levels[:made], self.levels[1:], strict=False)):
            keys, _, nodes = level[:3]
            if len(keys):
                mass = lower[1][np.searchsorted(lower[0], last(keys, longest - k))]
                level[5] = np.bincount(np.searchsorted(nodes, keys >> BITS), weights=mass, minlength=len(nodes))

    def log10(self, entries: np.ndarray) -> np.ndarray:
        """Log-probability of each packed byte after its context."""
        out = np.zeros(len(entries))
        open_ = np.ones(len(entries), dtype=bool)
        gone_mass, gone_kinds = np.zeros(len(entries)), np.zeros(len(entries))
        for order, (keys, counts, nodes, total, kinds, mass) in zip(range(len(self.levels) - 1, -1, -1), self.levels, strict=True):
            if not len(keys):
                continue
            entry = last(entries, order + 1)
            at, known = found(nodes, entry >> BITS)
            left = total[at] - gone_mass
            new = kinds[at] - gone_kinds
            here = open_ & known & (new > 0.5)
            place, hit = found(keys, entry)
            hit &= here
            out[hit] += np.log10(counts[place[hit]] / (left[hit] + new[hit]))
            missed = here & ~hit
            out[missed] += np.log10(new[missed] / (left[missed] + new[missed]))
            open_ &= ~hit
            gone_kinds = np.where(known, kinds[at], gone_kinds)
            gone_mass = np.where(known, mass[at], gone_mass) if mass is not None else gone_mass
        out[open_] -= np.log10(np.maximum(1, SYMBOLS - gone_kinds[open_]))
        return out


def found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Table:
    """Chances by entry, found through buckets of a hash."""

    def __init__(self, keys: np.ndarray, chances: np.ndarray):
        self.shift = np.uint64(63 - len(keys).bit_length())
        bucket = mix(keys) >> self.shift
        order = np.argsort(bucket, kind="stable")
        self.keys, self.chances = keys[order], chances[order]
        sizes = np.bincount(bucket.astype(np.int64), minlength=1 << (64 - int(self.shift)))
        self.first = np.append(0, np.cumsum(sizes)).astype(np.int32)

    def find(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each entry, 0 where the table lacks it, and whether it has it."""
        chance, known = np.zeros(len(entries), np.float32), np.zeros(len(entries), dtype=bool)
        if len(self.keys):
            # Few at a time, so that what is computed for them stays in the processor's cache.
            for a in range(0, len(entries), 1 << 15):
                self.probe(entries[a : a + (1 << 15)], chance[a : a + (1 << 15)], known[a : a + (1 << 15)])
        return chance, known

    def probe(self, entries: np.ndarray, chance: np.ndarray, known: np.ndarray) -> None:
        bucket = (mix(entries) >> self.shift).astype(np.int64)
        at = np.minimum(self.first[bucket], len(self.keys) - 1)
        np.equal(self.keys[at], entries, out=known)
        np.multiply(self.chances[at], known, out=chance)
        left = np.flatnonzero(~known)
        at, to = at[left] + 1, self.first[bucket[left] + 1]
        while len(left):
            more = at < to
            left, at, to = left[more], at[more], to[more]
            hit = self.keys[at] == entries[left]
            chance[left[hit]], known[left[hit]] = self.chances[at[hit]], True
            left, at, to = left[~hit], at[~hit] + 1, to[~hit]


def entry_chances(counts: DataFrame) -> DataFrame:
    """Add ``chances``, the log10 of each entry's probability, to the rows of ``entry_counts``."""
    keys, n = summed(counts, lambda keys, n: (last(keys[n > 0], DEALT), n[n > 0]))
    shared = counts.sparkSession.sparkContext.broadcast(Trie(keys.astype(np.uint64), n, DEALT - 1).levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, n = numbers(batch.column("keys")[i], np.uint64), numbers(batch.column("n")[i], np.int64)
                chances = Trie(keys[n > 0], n[n > 0], shorter=shared.value).log10(keys).astype(np.float32)
                row = batch.select(["keys", "n"]).slice(i, 1)
                yield row.append_column("chances", pa.array([chances.tobytes()], pa.binary()))

    return counts.mapInArrow(run, "keys binary, n binary, chances binary")


def frequent_entries(chances: DataFrame) -> tuple[Broadcast, int]:
    """A shared table of at most ``TABLE_ENTRIES``, and the least count of those in it."""
    n, entries = summed(chances, lambda keys, n: (n, np.ones(len(n))))
    fits = n[np.cumsum(entries[::-1])[::-1] <= TABLE_ENTRIES]
    least = int(fits[0]) if len(fits) else int(n.max(initial=0)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n, chance in zip(*(batch.column(c) for c in ("keys", "n", "chances")), strict=True):
                often = numbers(n, np.int64) >= least
                blobs = [numbers(keys, np.uint64)[often].tobytes(), numbers(chance, np.float32)[often].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in blobs], ["keys", "chances"])

    rows = chances.mapInArrow(run, "keys binary, chances binary").toArrow()
    keys = np.concatenate([numbers(x, np.uint64) for x in rows["keys"]] or [np.zeros(0, np.uint64)])
    table = Table(keys, np.concatenate([numbers(x, np.float32) for x in rows["chances"]] or [np.zeros(0, np.float32)]))
    return chances.sparkSession.sparkContext.broadcast(table), least


def rare_entries(chances: DataFrame, least: int) -> DataFrame:
    """``entry`` and ``chance`` of those seen less than ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n, chance in zip(*(batch.column(c) for c in ("keys", "n", "chances")), strict=True):
                rare = numbers(n, np.int64) < least
                columns = [pa.array(numbers(keys, np.int64)[rare]), pa.array(numbers(chance, np.float32)[rare].astype(np.float64))]
                yield pa.RecordBatch.from_arrays(columns, ["entry", "chance"])

    return chances.mapInArrow(run, "entry long, chance double")


def lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=rows))), pa.int32()), pa.array(values.view(np.int64)))


def score(docs: DataFrame, learn: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of those for which the SQL condition ``learn`` holds.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    learning), ``train_tokens``, ``base_score`` (log10 by word frequencies, one added to
    each count) and ``score`` (log10 by the byte model of the words in their order, one
    blank after each, and the end).
    Null texts count as empty. Rows with equal keys are scored each on its own.
    """
    docs = docs.select(key, text, F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    texts = docs.filter("learn").count()
    words = stored(distinct_words(docs, text))
    chances = stored(entry_chances(stored(entry_counts(docs, text))))
    entries, least = frequent_entries(chances)
    total, kinds = words.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + texts, kinds + (texts > 0)
    table = words.orderBy(F.desc("n"), "word_id").limit(TABLE_WORDS).toArrow()
    ids = table["word_id"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    frequent = docs.sparkSession.sparkContext.broadcast(tuple(x[order] for x in (ids, table["n"].to_numpy())))
    unit = float(total + kinds + 1)

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        keys, n = frequent.value
        in_context = entries.value

        def run(batch: pa.RecordBatch) -> list[pa.Array]:
            words: Texts = texts_of(batch, text)
            hashes = words.hashes()
            row = np.repeat(np.arange(len(words)), words.n_words)
            at, known = found(keys, hashes)
            sums = [np.bincount(row[known], weights=x[at[known]], minlength=len(words)) for x in (n > 0, np.log10((n + 1) / unit))]
            scores, rare, rare_row, done = [], [], [], 0
            for few in slices(batch, text, 1 << 20):
                entry, of = contexts(texts_of(few, text))
                chance, held = in_context.find(entry)
                scores.append(np.bincount(of, weights=chance, minlength=few.num_rows))
                rare.append(entry[~held])
                rare_row.append(of[~held] + done)
                done += few.num_rows
            rest = lists(hashes[~known], row[~known], len(words))
            rest_entries = lists(np.concatenate(rare), np.concatenate(rare_row), len(words))
            return [pa.array(words.n_words + 1), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(np.concatenate(scores)), rest, rest_entries]

        return run

    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()),
        T.StructField("base_score", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rest", T.ArrayType(T.LongType())),
        T.StructField("rest_entries", T.ArrayType(T.LongType())),
    ]
    first = with_columns(docs, fields, start, text).drop(text, "learn")
    first = stored(first.withColumn("row_id", F.expr("uuid()")))
    rest = first.select("row_id", F.explode("rest").alias("word_id")).join(words, "word_id")
    added = rest.groupBy("row_id").agg(F.expr("count_if(n > 0)").alias("known"), F.sum(F.log10((F.col("n") + 1) / unit)).alias("base"))
    rare = first.select("row_id", F.explode("rest_entries").alias("entry")).join(rare_entries(chances, least), "entry")
    rare = rare.groupBy("row_id").agg(F.sum("chance").alias("ppm"))
    end_base = float(np.log10((texts + 1) / unit))
    return first.join(added, "row_id", "left").join(rare, "row_id", "left").selectExpr(
        key,
        "n_tokens",
        f"n_known + coalesce(known, 0) + {int(texts > 0)} as n_known",
        f"{total}L as train_tokens",
        f"base_score + coalesce(base, 0) + {end_base!r}D as base_score",
        f"score + coalesce(ppm, 0) as score",
    )
