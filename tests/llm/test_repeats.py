"""Planted passages are found where they stand, and nothing else."""

import random

from tripwise.llm import repeats


def test_planted_passages(spark):
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(10**7)}" for _ in range(n)]

    one, two, short = words(60), words(50), words(49)
    texts, expected = {}, {}
    for i in range(40):
        before, after = words(rng.randrange(80)), words(rng.randrange(80))
        passage = (one, two, short, words(55))[i % 4]
        texts[i] = " ".join(before + passage + after)
        if i % 4 < 2:
            expected[i] = [(len(before), len(before) + len(passage))]
    own = words(60)
    texts[40] = " ".join(own + ["x"] + own)
    texts |= {41: None, 42: "", 43: "few words", 44: texts[0].upper()}
    expected[0] = expected[44] = [(0, len(texts[0].split()))]
    df = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, at int").repartition(6)
    got = {r.doc_id: [tuple(x) for x in r.passages] for r in repeats.find(df).collect()}
    assert got.keys() == expected.keys()
    for k, spans in expected.items():
        (a, b), (c, d) = spans[0], got[k][0]
        # Far from its first words a passage may be cut at the reach of the comparison.
        assert len(got[k]) == 1 and a <= c and d <= b and d - c >= 50


def test_copies_apart_in_sorted_order(spark):
    """Passages that end in a line of many texts are found, and every copy within one document."""
    rng = random.Random(11)

    def words(n):
        return [f"w{rng.randrange(10**7)}" for _ in range(n)]

    line = words(30)
    texts = {i: words(20) + line + words(20) for i in range(40)}
    expected = {}
    for i in range(100, 140, 2):
        passage = words(25) + line
        for k in (i, i + 1):
            texts[k] = words(10) + passage + words(10)
            expected[k] = [(10, 65)]
    passage = words(50)
    texts |= {200: passage + words(5) + passage + words(5) + passage, 201: words(3) + passage}
    expected |= {200: [(0, 50), (55, 105), (110, 160)], 201: [(3, 53)]}
    df = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "doc_id long, text string")
    assert {r.doc_id: [tuple(x) for x in r.passages] for r in repeats.find(df).collect()} == expected


def test_no_rows(spark):
    assert repeats.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0
