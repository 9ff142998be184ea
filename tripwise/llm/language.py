"""Language identification by a sparse multinomial logistic regression.

Features are character bigrams and trigrams, hashed to a fixed number of columns and
weighted by frequency in the text and rarity over the whole corpus. The model is
trained with follow-the-regularised-leader steps under an elastic-net penalty on a
bounded sample of labelled texts; document frequencies come from every training text.
A temperature, fitted on texts kept out of training, calibrates the scores.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.llm.words import binary_parts, slices, with_columns

COLUMNS = 1 << 15
ORDERS = (2, 3)

# Labelled texts of each language that the model is fitted on, at most.
SAMPLE = 1500

EPOCHS = 4
BATCH = 64
RATE = 0.5
L1 = 1e-4
L2 = 1e-4

UNKNOWN = "und"


@cache
def alphabet() -> np.ndarray:
    """Of each code point, whether it is a letter (2), a mark on one (1) or neither (0)."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(i))[0], 0) for i in range(0x110000)], dtype=np.uint8)


class Grams:
    """Hashed character n-grams of some texts, in text order, without those of blanks alone."""

    def __init__(self, batch: pa.RecordBatch, column: str):
        data, bounds = binary_parts(batch.column(column))
        inner = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.bounds = leads[bounds]
        upper = ((inner >= 65) & (inner <= 90)) | ((inner >= 0xC0) & (inner <= 0xDE) & (inner != 0xD7))
        codes = np.where(upper, inner + 32, inner)
        kind = alphabet()[inner]
        codes = np.where(kind > 0, codes, 32).astype(np.uint32)
        self.letters = np.diff(np.concatenate([[0], np.cumsum(kind == 2)])[self.bounds])
        row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(self.bounds))
        found, rows = [], []
        for n in ORDERS:
            size = max(0, len(codes) - n + 1)
            h = np.full(size, np.uint32(n))
            solid = np.zeros(size, dtype=bool)
            for j in range(n):
                part = codes[j : j + size]
                h = (h ^ part) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
                solid |= part != 32
            if size:
                solid &= row[:size] == row[n - 1 :]
            found.append((h[solid] % np.uint32(COLUMNS)).astype(np.int32))
            rows.append(row[:size][solid])
        self.column = np.concatenate(found)
        self.row = np.concatenate(rows)
        self.count = np.bincount(self.row, minlength=batch.num_rows)


@dataclass
class Model:
    """``weights`` hold the inverse document frequencies; ``languages`` names their columns."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def logits(self, grams: Grams) -> np.ndarray:
        out = np.empty((len(grams.count), len(self.languages)))
        for k in range(len(self.languages)):
            total = np.bincount(grams.row, weights=self.weights[k, grams.column], minlength=len(grams.count))
            out[:, k] = total / np.maximum(1, grams.count) + self.bias[k]
        return out


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each column occurs, over all of ``docs``, and the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(COLUMNS, dtype=np.int64), 0
        for batch in batches:
            for part in slices(batch, text):
                for at in range(0, part.num_rows, 500):
                    few = part.slice(at, 500)
                    grams = Grams(few, text)
                    held = np.zeros((few.num_rows, COLUMNS), dtype=bool)
                    held[grams.row, grams.column] = True
                    total += held.sum(axis=0)
                    texts += few.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([texts])], ["held", "texts"])

    sums = docs.select(text).mapInArrow(run, "held array<long>, texts long")
    rows = sums.select("texts", F.posexplode("held").alias("column", "n")).groupBy("column").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toPandas()
    frequency = np.zeros(COLUMNS)
    frequency[rows["column"]] = rows["n"]
    return frequency, int(rows["texts"].max()) if len(rows) else 0


def sample(docs: DataFrame, size: int) -> tuple[list[np.ndarray], list[np.ndarray], list[str]]:
    """Columns with their shares for about ``size`` texts of each language, chosen by hash of the key."""
    counts = docs.groupBy("language").agg(F.count("*").alias("texts"))
    chosen = docs.join(F.broadcast(counts), "language").filter(f"pmod(xxhash64(key), 1000000) < 1000000D * {size} / texts").select("language", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams = Grams(part, "text")
                cell, n = np.unique(grams.row.astype(np.int64) * COLUMNS + grams.column, return_counts=True)
                row = cell // COLUMNS
                cuts = np.searchsorted(row, np.arange(1, part.num_rows))
                columns = np.split((cell % COLUMNS).astype(np.int32), cuts)
                shares = np.split((n / np.maximum(1, grams.count)[row]).astype(np.float32), cuts)
                arrays = [part.column("language"), pa.array(columns, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays(arrays, ["language", "columns", "shares"])

    rows = chosen.mapInArrow(run, "language string, columns array<int>, shares array<float>").toPandas()
    rows = rows.sort_values("language", kind="stable")
    return [np.asarray(c, dtype=np.int64) for c in rows["columns"]], [np.asarray(s, dtype=float) for s in rows["shares"]], list(rows["language"])


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", size: int = SAMPLE) -> Model:
    """Fit a model on texts with a label; rows without text or label are left out.

    A tenth of the sample sets the temperature. Without any labelled text the model
    knows no language.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("language")).filter("language is not null and text is not null")
    frequency, texts = document_frequencies(docs, "text")
    columns, shares, labels = sample(docs, size)
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((0, COLUMNS)), np.zeros(0), 1.0)
    rarity = np.log((1 + texts) / (1 + frequency)) + 1
    # The square root of the number of columns brings shares of a text to the size of one.
    scale = rarity * np.sqrt(COLUMNS)
    wanted = np.array([languages.index(x) for x in labels])
    order = np.random.default_rng(0).permutation(len(labels))
    held, used = order[: len(order) // 10], order[len(order) // 10 :]
    k = len(languages)
    z, n = np.zeros((k, COLUMNS + 1)), np.zeros((k, COLUMNS + 1))

    def current(at: np.ndarray) -> np.ndarray:
        zs, ns = z[:, at], n[:, at]
        penalty = np.where(at == COLUMNS, 0.0, L1)
        return -np.sign(zs) * np.maximum(0, np.abs(zs) - penalty) / ((1 + np.sqrt(ns)) / RATE + L2)

    def rows_of(some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of each entry; the last column is the bias."""
        sizes = [len(columns[i]) + 1 for i in some]
        at = np.concatenate([np.append(columns[i], COLUMNS) for i in some])
        values = np.concatenate([np.append(shares[i] * scale[columns[i]], 1.0) for i in some])
        return np.repeat(np.arange(len(some)), sizes), at, values

    for epoch in range(EPOCHS):
        mixed = np.random.default_rng(epoch).permutation(used)
        for first in range(0, len(mixed), BATCH):
            some = mixed[first : first + BATCH]
            row, at, x = rows_of(some)
            touched, place = np.unique(at, return_inverse=True)
            w = current(touched)
            logits = np.stack([np.bincount(row, weights=w[c, place] * x, minlength=len(some)) for c in range(k)], axis=1)
            error = softmax(logits)
            error[np.arange(len(some)), wanted[some]] -= 1
            for c in range(k):
                g = np.bincount(place, weights=error[row, c] * x, minlength=len(touched)) / len(some)
                step = (np.sqrt(n[c, touched] + g * g) - np.sqrt(n[c, touched])) / RATE
                z[c, touched] += g - step * w[c]
                n[c, touched] += g * g

    w = current(np.arange(COLUMNS + 1))
    temperature = 1.0
    if len(held):
        row, at, x = rows_of(held)
        logits = np.stack([np.bincount(row, weights=w[c, at] * x, minlength=len(held)) for c in range(k)], axis=1)
        right = np.arange(len(held)), wanted[held]
        choices = np.geomspace(0.05, 20, 100)
        temperature = float(min(choices, key=lambda t: -np.log(softmax(logits / t)[right] + 1e-12).mean()))
    return Model(languages, w[:, :COLUMNS] * scale, w[:, COLUMNS], temperature)


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its calibrated probability, from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0. Existing columns of
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)

        def run(batch: pa.RecordBatch) -> list[pa.Array]:
            grams = Grams(batch, text)
            known = (grams.letters > 0) & bool(model.languages)
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            if known.any():
                chances = softmax(model.logits(grams) / model.temperature)
                best, score = np.where(known, chances.argmax(axis=1), best), np.where(known, chances.max(axis=1), 0.0)
            return [pa.array(names[best], pa.string()), pa.array(score)]

        return run

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return with_columns(docs, fields, start, text)
