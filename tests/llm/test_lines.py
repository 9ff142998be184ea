"""Repeated lines go as in a plain version that holds all lines in memory."""

import random
from collections import defaultdict

from tripwise.llm import lines

LINES = ["all rights reserved", "All Rights Reserved\t", "  menu | home | about", "short", "é" * 10, "É" * 10, "", " \x0b\f\r", "0123456789", "012345678"]


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


def expected(rows, min_chars=10, min_docs=2):
    holders = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)

    def gone(doc_id, line):
        k = key(line)
        return doc_id is not None and len(k) >= min_chars and len(holders[k]) >= min_docs and doc_id != min(holders[k])

    out = []
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if not gone(doc_id, line)]
        dropped = len(all_lines) - len(kept)
        out.append((doc_id, "\n".join(kept) if dropped else text, len(all_lines), dropped))
    return out


def order(rows):
    return sorted(rows, key=repr)


def rows_of(df):
    return [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect()]


def test_equals_plain_version(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice([*LINES, f"a line of document {i}"]) for _ in range(rng.randrange(6)))) for i in range(60)]
    rows += [(60, None), (61, "all rights reserved"), (62, "all rights reserved\n" * 30_000 + "the end"), (None, LINES[0]), (None, LINES[0]), rows[7], rows[7]]
    df = spark.createDataFrame([(*r, 9, 8) for r in rows], "doc_id long, text string, N_lines int, h int")
    for min_docs in (2, 12):
        got = lines.drop_repeated(df, min_docs=min_docs)
        assert set(got.columns) == {"doc_id", "text", "n_lines", "n_dropped", "h"}
        assert order(rows_of(got)) == order(expected(rows, min_docs=min_docs))


def test_no_rows(spark):
    assert lines.drop_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
