"""The corpus pipeline, stage by stage. All texts are made up."""

import random

import corpus_pipeline
from ticketlake.llm.exact import mark_exact_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(40)]
    texts += [texts[0], texts[1].upper(), texts[2] + " more", None, "", "$$ " * 50]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 45), 0) for i in range(46)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    before = mark_exact_duplicates(docs)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    # Of equal texts the last stays, of near copies the first; null and empty texts are equal.
    assert kept["exact copies"] == kept["quality"] - {0, 1, 43}
    assert kept["near copies"] == kept["exact copies"] - {42}
    assert kept["mix"] <= kept["near copies"] - {44} and kept["encode"] == kept["mix"]
    assert docs.filter("not restored").isEmpty()
    # Results from before the stages can still be read.
    assert before.count() == 46
