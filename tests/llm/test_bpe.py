"""Ids and decoded texts equal those of the tokenizer library itself."""

import os
import shutil

import pytest
from tokenizers import Tokenizer

from tripwise.llm import bpe

# Made-up texts with marks, specials, odd blanks and several scripts.
TEXTS = [
    None,
    "",
    " \t\n",
    "A plain text, with a plain end.",
    "a <|endoftext|> b<|ENDOFTEXT|>c end<|startoftext|>",
    "été x y\x85z İstanbul ΣΑΣ don't WE'LL 12 34 ﬁn",
    "Größe, ÉTÉ. ñandú «ÿ» ×÷ µ",
    "日本語 \U0001f600\U0001f44d\n\x0bx\x00y",
    "same same same " * 5000,
    "x" * 3000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_equals_the_library(spark, path):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS * 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, Token_IDs string").repartition(4)
    own = Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(df, path), path).collect():
        ids = own.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == own.decode(ids, skip_special_tokens=False)


def test_small_shared_table_changes_nothing(spark, path):
    df = spark.createDataFrame([(i, f"one two w{i} {'three ' * (i % 2)}") for i in range(40)], "doc_id long, text string")
    df = df.repartition(8)
    assert len(bpe.shared_words(df, path).keys) >= 3
    assert len(bpe.shared_words(df, path, limit=0).keys) == 0


def test_unknown_ids_and_null_arrays(spark, path):
    df = spark.createDataFrame([(1, [320, -1, 10**6]), (2, None), (3, [])], "doc_id long, token_ids array<int>")
    got = {r.doc_id: r.decoded for r in bpe.decode(df, path).collect()}
    assert got == {1: "a</w>", 2: None, 3: ""}


def test_decoding_tasks_load_no_tokenizer(spark, path, scratch):
    copy = shutil.copy(path, f"{scratch}/vocabulary.json")
    decoded = bpe.decode(spark.createDataFrame([(1, [320])], "doc_id long, token_ids array<int>"), copy)
    os.remove(copy)
    assert decoded.first().decoded == "a</w>"


def test_no_rows(spark, path):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(df, path), path).count() == 0
