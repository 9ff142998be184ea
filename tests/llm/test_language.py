"""Held-out accuracy on texts made of each language's own letters."""

import random

from tripwise.llm import language

PARTS = {"aa": ["ta", "ko", "mi", "re"], "bb": ["schö", "ung", "ver", "ich"], "cc": ["ción", "los", "ña", "que"]}


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        lang = rng.choice(list(PARTS))
        text = " ".join("".join(rng.choices(PARTS[lang], k=3)) for _ in range(rng.randrange(2, 60)))
        rows.append((i, text, lang, 7))
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, Score int, count int")
    odd = [None, "", "12 %%", "12 – 34", "50 €", "\U0001f600 ①", "ungverich", "ungverich " * 100_000]
    odd = spark.createDataFrame([(1000 + i, t, "aa" if i < 6 else None, 7, 1) for i, t in enumerate(odd)], df.schema)
    model = language.train(df.filter("doc_id < 450").unionByName(odd))
    got = {r.doc_id: r for r in language.predict(df.unionByName(odd), model).collect()}
    assert sum(got[i].lang_pred == got[i].lang for i in range(450, 600)) >= 147
    assert [got[i].lang_pred for i in range(1000, 1008)] == ["und"] * 6 + ["bb"] * 2
    assert all(0 <= r.score <= 1 for r in got.values())
    assert (model.weights == 0).mean() > 0.9


def test_no_labels(spark):
    df = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.predict(df, language.train(df)).first().lang_pred == "und"
    assert language.predict(df.limit(0), language.train(df.limit(0))).count() == 0
