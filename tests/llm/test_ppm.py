"""Word counts equal plain ones, and the byte model is a probability."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripwise.llm import ppm
from tripwise.llm.words import texts_of

TEXTS = ["the cat sat", "The cat", None, "", "dog é \U0001f600 the", "cat " * 50, "unseen words here", "the cat sat"]


@pytest.mark.parametrize("words, entries", [(10**6, 10**7), (2, 10)])
def test_counts_and_sums(spark, monkeypatch, words, entries):
    """Small tables cut the work into joined words and bytes, and parts of the trie, with the same result."""
    monkeypatch.setattr(ppm, "TABLE_WORDS", words)
    monkeypatch.setattr(ppm, "TABLE_ENTRIES", entries)
    monkeypatch.setattr(ppm, "PART_BYTES", entries)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int").repartition(3)
    got = {r.doc_id: r for r in ppm.score(df, "doc_id <> 6").collect()}
    seen = Counter(w for i, t in enumerate(TEXTS) if i != 6 for w in [*(t or "").lower().split(), None])
    total = sum(seen.values())
    for i, text in enumerate(TEXTS):
        tokens = [*(text or "").lower().split(), None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(t in seen for t in tokens), total)
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens)
        assert got[i].base_score == pytest.approx(base, abs=1e-9)
        assert got[i].score < 0
    assert got[0].score == pytest.approx(got[7].score)
    assert got[0].score > got[6].score
    learnt, _ = ppm.contexts(texts_of(pa.record_batch({"text": [t for i, t in enumerate(TEXTS) if i != 6]})))
    whole = ppm.Trie(learnt, np.ones(len(learnt)))
    for i, text in enumerate(TEXTS):
        own, _ = ppm.contexts(texts_of(pa.record_batch({"text": pa.array([text], pa.string())})))
        assert got[i].score == pytest.approx(whole.log10(own).sum(), rel=1e-5)


def test_order_of_words_counts(spark):
    """A fluent text that wasn't learnt scores above the same words shuffled."""
    rng = random.Random(7)
    phrases = ["the cat sat on a mat", "we ran up to the hill", "it is not as it was", "go by the old mill"]
    fluent = [" ".join(rng.choices(phrases, k=12)) for _ in range(60)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in fluent[:20]]
    df = spark.createDataFrame(list(enumerate(fluent + shuffled)), "doc_id long, text string")
    got = {r.doc_id: r for r in ppm.score(df, "doc_id between 20 and 59").collect()}
    for i in range(20):
        assert got[i].base_score == pytest.approx(got[60 + i].base_score)
        assert got[i].score > 0.7 * got[60 + i].score


def test_chances_after_a_context_add_up_to_one():
    entries, _ = ppm.contexts(texts_of(pa.record_batch({"text": ["the then", "that cat", "act"]})))
    trie = ppm.Trie(entries, np.ones(len(entries)))
    symbols = [b for b in range(256) if b not in (9, 10, 11, 12, 13, 32)] + [ppm.EDGE, ppm.END]
    for context in entries[[0, 2, 5, 9]]:
        after = np.array([(int(context) >> 9 << 9) | s for s in symbols], dtype=np.uint64)
        assert (10 ** trie.log10(after)).sum() == pytest.approx(1)


def test_no_rows(spark):
    assert ppm.score(spark.createDataFrame([], "doc_id long, text string"), "true").count() == 0
