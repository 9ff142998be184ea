"""Words, word hashes and shingles of whole Arrow batches of texts, by array operations.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return. Texts are handled in slices of a megabyte, so memory does
not depend on how many texts an Arrow batch holds; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)
_BYTE_CODES[_BLANK] = 0


class Texts:
    """The words of some texts: byte positions, and the range of words of each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = True):
        self.data = (_LOWER if lower else _SAME)[data]
        self.bounds = bounds
        solid = np.empty(len(data) + 2, dtype=bool)
        solid[0] = solid[-1] = False
        np.logical_not(_BLANK[data], out=solid[1:-1])
        begins = solid[1:-1] & ~solid[:-2]
        ends = solid[1:-1] & ~solid[2:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        begins[inner] = solid[1:-1][inner]
        ends[inner - 1] = solid[1:-1][inner - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        spans = np.diff(self.starts, append=len(self.data))
        at = np.arange(self.starts[0], len(self.data)) - np.repeat(self.starts, spans)
        powers = np.full(int(spans.max()), np.uint64(0xD6E8FEB86659FD93))
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        codes = _BYTE_CODES[self.data[self.starts[0] :]] * powers[at]
        return mix(np.add.reduceat(codes, self.starts - self.starts[0]))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def solid(self) -> np.ndarray:
        """The bytes of all words, one after the other."""
        return self.data[~_BLANK[self.data]]


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for each run of ``k`` words, by its first word; none for the last k - 1."""
    n = max(0, len(hashes) - k + 1)
    out = np.full(n, np.uint64(k))
    for j in range(k):
        out = out * _MIX + hashes[j : j + n]
        out ^= out >> np.uint64(32)
    return mix(out)


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """The distinct ``k``-word shingles of one text, ascending.

    A text of fewer words has its whole sequence as one shingle, and one without
    words has none.
    """
    return np.unique(runs(hashes, min(k, len(hashes)))) if len(hashes) else hashes


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text bounds of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)
    bounds = bounds[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts come to ``size`` bytes, or one longer text."""
    _, bounds = binary_parts(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def texts_of(batch: pa.RecordBatch, column: str = "text", lower: bool = True) -> Texts:
    return Texts(*binary_parts(batch.column(column)), lower=lower)


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))


def with_columns(
    df: DataFrame,
    fields: list[StructField],
    start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
    text: str = "text",
) -> DataFrame:
    """``df`` with columns computed from slices of its rows.

    ``start`` runs once in each task and returns the function that maps a slice to
    the new columns. A column of ``df`` that has the name of a new one is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, text):
                columns = [part.column(n) for n in names] + compute(part)
                yield pa.RecordBatch.from_arrays(columns, names + [f.name for f in fields])

    return df.mapInArrow(run, StructType(kept + fields))
