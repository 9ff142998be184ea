"""Groups equal those of all pairs compared one by one."""

import random

import numpy as np

from tripwise.llm import jaccard_join
from tripwise.llm.components import components


def plain_groups(rows, n, percent):
    def grams(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = [grams(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return sorted((key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows))


def edited(rng, words, share):
    return " ".join(f"w{rng.randrange(10**6)}" if rng.random() < share else w for w in words)


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    rng = random.Random(3)
    family = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = [None, "", " \n", "one", "One", "two words", "a b c d", "A b c\td", "a b c d e"]
    texts += [edited(rng, family, rng.choice((0, 0.005, 0.01, 0.02, 0.05))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) + " same closing line of many texts" for _ in range(30)]
    texts += [texts[12]] * 5
    rows = [(i * 7 % 997, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_shingles int").repartition(5)
    for n, percent in ((4, 85), (5, 80)):
        got = jaccard_join.groups(df, n, percent)
        assert sorted(map(tuple, got.collect())) == plain_groups(rows, n, percent)


def test_families_of_short_texts(spark):
    """A text and its copies without the first or the last word share few lists, some of two members."""
    rng = random.Random(9)
    texts = []
    for _ in range(500):
        words = [f"w{rng.randrange(10**6)}" for _ in range(10)]
        texts += [" ".join(w) for w in (words, words[1:], words[:-1])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.groups(df, 4, 85).collect()}
    assert got == {key: least for key, _, least in plain_groups(list(enumerate(texts)), 4, 85)}


def test_long_texts_of_different_widths(spark):
    """Sketches of 1,000 to 1,050 shingles are 1,024 or 2,048 bits wide and still compare."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(1050)]
    texts = [" ".join(words[: 1000 + 5 * i]) for i in range(10)] + [" ".join(words[200:]), " ".join(words[:700])]
    texts += [" ".join([f"w{rng.randrange(10**6)}" for _ in range(3000)] + words[:60]) for _ in range(10)]
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.groups(df, 4, 85).collect())) == plain_groups(rows, 4, 85)


def test_many_near_copies_name_few_pairs(spark, monkeypatch):
    """Copies that each differ from one text, and more from each other, are not listed in pairs."""
    monkeypatch.setattr(jaccard_join, "HELD_PAIRS", 500)
    counts = []
    across_lists = jaccard_join.across_lists

    def counted(*args, **kwargs):
        pairs = across_lists(*args, **kwargs)
        counts.append(pairs.select("a", "b").distinct().count())
        return pairs

    monkeypatch.setattr(jaccard_join, "across_lists", counted)
    rng = random.Random(4)
    family = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = [(i, edited(rng, family, 0.01)) for i in range(200)] + [(200 + i, edited(rng, family, 0.025)) for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, jaccard_join.groups(df, 4, 85).collect())) == plain_groups(rows, 4, 85)
    assert counts[0] < 3 * len(rows)


def test_forest_joins_what_all_edges_join():
    rng = np.random.default_rng(2)
    for n, m in ((1, 0), (5, 3), (60, 50), (60, 400)):
        x, y = rng.integers(0, n, (2, m))
        taken = jaccard_join.forest(x, y)
        # Kruskal's algorithm, edge by edge.
        tree, expected = list(range(n)), []
        for i in range(m):
            a, b = tree[x[i]], tree[y[i]]
            if a != b:
                expected.append(i)
                tree = [a if t == b else t for t in tree]
        assert taken.tolist() == expected


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_no_rows(spark):
    assert jaccard_join.groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
