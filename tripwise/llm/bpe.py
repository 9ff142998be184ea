"""BPE encoding and decoding through a table of distinct words.

Merges never cross white space, so the ids of a text are the ids of its
white-space separated words one after another. Spark splits the texts into distinct
words; those that occur in several partitions are encoded once into a shared table,
and a word of one partition alone is encoded there when it is first met. Each task
then joins the ids back by position. Texts are never shuffled. Decoding joins each
id with its piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tripwise.llm.tables import stored
from tripwise.llm.words import list_column, slices, texts_of, with_columns

# Words in the shared table at most (about 40 bytes each, in every Python worker); those of
# most partitions come first. Any other word is encoded by the tasks that meet it, so results
# don't depend on it.
SHARED_WORDS = 1_000_000

# A task forgets its own words when it holds this many.
TASK_WORDS = 2_000_000

# Lower-case letters of Latin-1 with a final comma or full stop: one piece of letters each.
_PLAIN = re.compile("([a-zß-öø-ÿ]+)([,.]?)")


def gather(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the ranges that begin at ``first``, one after another."""
    shift = np.repeat(first - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return shift + np.arange(len(shift))


class WordEncoder:
    """Ids of single words, as the tokenizer gives them.

    Most words are plain letters, which its normalizer and its splitting leave as they
    are but for upper case. Those go straight to its merges, in less than half the time.
    """

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.merge = self.tokenizer.model.tokenize
        # Byte-level vocabularies write a byte that isn't printable as a character from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = dict(zip(hidden, range(256, 256 + len(hidden)), strict=True))
        self.ends = {"": [], ",": self.whole(","), ".": self.whole(".")}
        self.direct = all(self.plain(*x) == self.whole("".join(x)) for x in (("thé", ","), ("straßen", "."), ("a", "")))

    def whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def plain(self, letters: str, end: str) -> list[int]:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.merge(letters)] + self.ends[end]

    def __call__(self, word: str) -> list[int]:
        found = _PLAIN.fullmatch(word.lower()) if self.direct else None
        return self.plain(*found.groups()) if found else self.whole(word)


class WordTable:
    """Distinct words by hash, ascending, with the ids of each."""

    def __init__(self, keys: np.ndarray | None = None, sizes: np.ndarray | None = None, ids: np.ndarray | None = None):
        self.keys = np.zeros(0, np.uint64) if keys is None else keys
        self.sizes = np.zeros(0, np.int32) if sizes is None else sizes
        self.ids = np.zeros(0, np.int32) if ids is None else ids
        self.first = np.cumsum(self.sizes, dtype=np.int64) - self.sizes

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is or belongs, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        return at, known

    def add(self, keys: np.ndarray, found: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        ids = np.fromiter((i for x in found for i in x), dtype=np.int32, count=int(sizes.sum()))
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes)
        self.keys = np.insert(self.keys, at, keys)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, ids])


class TextEncoder:
    """Joins ids to the words of texts by position: from the shared table, else from the task's own."""

    def __init__(self, path: str, shared: WordTable):
        self.encode_word = WordEncoder(path)
        self.shared = shared
        self.own = WordTable()

    def __call__(self, batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the batch's texts one after another, and how many each text has."""
        texts = texts_of(batch, column, lower=False)
        keys, where, word = np.unique(texts.hashes(), return_index=True, return_inverse=True)
        if len(self.own.keys) > TASK_WORDS:
            self.own = WordTable()
        _, shared = self.shared.find(keys)
        _, own = self.own.find(keys)
        new = ~(shared | own)
        self.own.add(keys[new], [self.encode_word(texts.word(i).decode()) for i in where[new]])
        sizes = np.zeros(len(keys), dtype=np.int64)
        first = np.zeros(len(keys), dtype=np.int64)
        for table, here, shift in ((self.shared, shared, 0), (self.own, ~shared, len(self.shared.ids))):
            at = np.searchsorted(table.keys, keys[here])
            sizes[here], first[here] = table.sizes[at], table.first[at] + shift
        lengths = sizes[word]
        at = gather(first[word], lengths)
        late = at >= len(self.shared.ids)
        ids = np.empty(len(at), dtype=np.int32)
        ids[~late] = self.shared.ids[at[~late]]
        ids[late] = self.own.ids[at[late] - len(self.shared.ids)]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(total[texts.first])


def shared_words(df: DataFrame, tokenizer_path: str, text: str = "text", limit: int = SHARED_WORDS) -> WordTable:
    """Encode each word that occurs in several partitions once; at most ``limit`` words."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = WordTable()
        for batch in batches:
            for part in slices(batch, text):
                texts = texts_of(part, text, lower=False)
                keys, where = np.unique(texts.hashes(), return_index=True)
                new = ~seen.find(keys)[1]
                keys, where = keys[new], where[new]
                seen.keys = np.insert(seen.keys, np.searchsorted(seen.keys, keys), keys)
                words = pa.array([texts.word(i) for i in where], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), words], ["key", "word"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = WordEncoder(tokenizer_path)
        for batch in batches:
            ids = [encode_word(w.decode()) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(ids, pa.list_(pa.int32()))], ["key", "ids"])

    words = (
        df.select(text)
        .mapInArrow(distinct, "key long, word binary")
        .groupBy("key")
        .agg(F.min("word").alias("word"), F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    words = stored(words)
    least, total = 2, 0
    for parts, n in sorted(words.groupBy("parts").count().toLocalIterator(), reverse=True):
        total += n
        if total > limit:
            least = parts + 1
            break
    table = words.filter(F.col("parts") >= least).mapInArrow(encoded, "key long, ids array<int>").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    lists = table["ids"].combine_chunks().take(pa.array(order))
    return WordTable(keys[order], pc.list_value_length(lists).to_numpy(), lists.flatten().to_numpy())


def load(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding, for one task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(tokenizer_path: str) -> pa.Array:
    """The piece of every id from 0 on; null where an id has none."""
    tokenizer = load(tokenizer_path)
    if tokenizer.decoder is not None:
        raise ValueError("decode needs a vocabulary whose pieces are joined by blanks")
    by_id = {i: piece for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_string())


def id_type(tokenizer_path: str) -> np.dtype:
    """The smallest little-endian type that holds every id: two bytes up to 65,536 ids."""
    return np.dtype("<u2" if max(load(tokenizer_path).get_vocab(with_added_tokens=True).values()) < 1 << 16 else "<u4")


def encode(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids", packed: bool = False) -> DataFrame:
    """Add the token ids of each whole text as an array column.

    ``packed`` ids are the bytes of one value of ``id_type`` after another instead, which
    take half the room where they are shuffled. Null and empty texts get no ids. An existing column named ``ids`` is
    replaced. The tokenizer file must be readable by every executor.
    """
    shared = df.sparkSession.sparkContext.broadcast(shared_words(df, tokenizer_path, text))
    number = id_type(tokenizer_path)

    def bytes_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
        bounds = np.concatenate([[0], np.cumsum(lengths) * number.itemsize]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(values.astype(number))])

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        encoder = TextEncoder(tokenizer_path, shared.value)
        column = bytes_column if packed else list_column
        return lambda batch: [column(*encoder(batch, text))]

    kind = T.BinaryType() if packed else T.ArrayType(T.IntegerType(), False)
    return with_columns(df, [T.StructField(ids, kind)], start, text)


def decode(df: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for: their pieces, separated by single blanks.

    This is what the tokenizer's own ``decode`` returns for vocabularies without a
    decoder, special tokens kept. Unknown ids are left out; a null array gives null.
    """
    kept = [f for f in df.schema.fields if f.name.lower() != text.lower()]
    names = [f.name for f in kept]
    # Tasks need the pieces alone, which are far smaller than a tokenizer.
    shared = df.sparkSession.sparkContext.broadcast(pieces(tokenizer_path))

    def run(batches):
        known = shared.value
        size = len(known)
        for batch in batches:
            # Short runs of rows keep the joined pieces of a batch small.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                column = part.column(ids)
                flat = column.flatten().cast(pa.int64())
                inside = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, size))
                found = known.take(pc.if_else(inside, flat, None))
                sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                if found.null_count:
                    valid = found.is_valid().to_numpy(zero_copy_only=False)
                    bounds = np.concatenate([[0], np.cumsum(valid)])[bounds]
                    found = found.drop_null()
                lists = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), found)
                joined = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
                joined = pc.if_else(column.is_valid(), joined, None)
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + [joined], names + [text])

    return df.mapInArrow(run, T.StructType(kept + [T.StructField(text, T.StringType())]))
