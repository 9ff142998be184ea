"""Each stage takes effect on small documents. Texts and secrets are made up."""

import random

import corpus_pipeline

ITEM = "which of these seven rivers runs north through the old glass town before it meets the cold sea"


def test_stages_take_effect(spark, scratch):
    rng = random.Random(1)

    def text(n=120):
        return " ".join(rng.choice("river stone market evening letter garden window copper").strip() + rng.choice(["", "s", "ly"]) + str(rng.randrange(99)) for _ in range(n)) + "."

    texts = {i: text() for i in range(1, 41)}
    texts |= {50: texts[1], 51: texts[2] + " more", 52: "too short", 53: None, 54: f"{text()} {ITEM} {text()}"}
    texts[3] += " password = hunter2hunter2 "
    rows = [(i, t, "en", "a", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert got.keys() == set(range(1, 41))
    assert "hunter" not in got[3].decoded.replace("</w>", "").replace(" ", "")
    assert len(got[4].token_ids) == len(got[4].decoded.split(" "))
