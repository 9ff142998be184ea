"""Statistics equal plain ones, and outliers go while usual texts stay."""

import random
import re

from tripwise.llm import quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_and_verdicts(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(rng.choices(letters, k=rng.randrange(2, 10))) for _ in range(3000)]
    usual = [" ".join(rng.choices(vocabulary, k=rng.randrange(60, 600))) for _ in range(400)]
    line = " ".join(vocabulary[:9])
    odd = [
        None,
        "",
        " \t\x0b\x0c\r\n",
        "a b c",
        "é \U0001f600 x # * $ % & | < >\n\nsame\nsame\n \nsame",
        f"{line}\n{line}\n" + usual[0],
        "x " * 500,
        "\n".join([line] * 30),
        " ".join("".join(rng.choices("#$%&*|<>", k=12)) for _ in range(200)),
        " ".join("".join(rng.choices(letters, k=90)) for _ in range(100)),
    ]
    rows = [(i, t, "en" if i % 50 else None, "s", 1.5) for i, t in enumerate(usual + odd)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words double")
    got = {r.doc_id: r for r in quality.judge(df).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert all(got[i].kept for i in range(400))
    assert not any(got[i].kept for i in (*range(400, 405), *range(406, 410)))


def test_small_source_is_judged_by_its_language(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 10))) for _ in range(2000)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(60, 600))), "en", "large") for i in range(300)]
    # Made-up junk, alone in a source of its own, and a sound text in another one.
    junk = [" ".join("".join(rng.choices("#$%&*|<>", k=12)) for _ in range(100)) for _ in range(3)]
    rows += [(300 + i, text, "en", "junk") for i, text in enumerate(junk)] + [(303, rows[0][1], "en", "tiny")]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).filter("not kept")
    assert {r.doc_id for r in got.collect()} == {300, 301, 302}


def test_no_rows(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
