"""Exact, edited and shortened copies of items are found, other texts are not."""

import random

from tripwise.llm import decontaminate


def test_copies_and_edits(spark):
    rng = random.Random(2)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    items = {i: words(40) for i in range(20)}
    rows = []
    for i in range(20):
        copy = list(items[i])
        if i % 4 == 1:
            for at in (5, 14, 23, 32):
                copy[at] = "changed"
        if i % 4 == 2:
            del copy[12], copy[25]
            copy.insert(18, "added")
        if i % 4 == 3:
            copy = copy[:30]
        rows.append((i, " ".join(words(100) + copy + words(70)).upper(), 0.5))
    rows += [(100 + i, " ".join(words(300)), 0.5) for i in range(20)]
    rows += [(200, None, 0.5), (201, "", 0.5), (202, "two words", 0.5), (0, rows[0][1], 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(w), 1) for i, w in items.items()] + [(90, None, 1), (91, "", 1), (92, "two words", 1)], "item_id int, text string, score int")
    got = decontaminate.find(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted([(i, i) for i in range(20)] + [(0, 0)])
    assert all((r.score == 1) == (r.doc_id % 4 == 0) for r in got)
    assert {r.end_word for r in got if r.doc_id % 4 == 0} == {140}
    kept = decontaminate.remove(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {*range(100, 120), 200, 201, 202}
    assert decontaminate.find(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find(docs.limit(0), benchmark).count() == 0


def test_every_fifth_word_changed(spark):
    """Copies are found by runs that occur elsewhere too, though their broken runs occur nowhere."""
    rng = random.Random(8)
    items = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice((15, 20, 25, 38)))] for _ in range(40)]
    rows = []
    for i, item in enumerate(items):
        copy = [f"changed{i}x{k}" if k % 5 == i % 5 else w for k, w in enumerate(item)]
        around = [f"w{rng.randrange(3000)}" for _ in range(60)]
        rows.append((i, " ".join(around[:30] + copy + around[30:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id int, text string")
    got = decontaminate.find(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(40)]
    assert all(0.5 <= r.score < 1 for r in got)
