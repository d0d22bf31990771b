"""The whole corpus pipeline on small made-up documents."""

import os

import numpy as np

import corpus_pipeline


def test_stages_keep_what_they_should(spark, scratch):
    rng = np.random.default_rng(6)
    prose = lambda size: " ".join(f"w{n}" for n in rng.integers(0, 3000, size))
    foot = "This line of boilerplate stands at the foot of every page."
    texts = {i: prose(80) + "\n" + foot for i in range(300)}
    toxic = [i for i in texts if i % 5 == 0]
    for i in toxic:  # an invented word stands for the offence
        texts[i] = f"{prose(20)}. You are a zorgblat {prose(3)}. {prose(20)}"
    texts |= {1000 + i: texts[i] for i in (1, 2, 3)}
    docs = [(i, text, "en", "a", len(text)) for i, text in texts.items()] + [(2000, None, None, None, None), (2001, "", "en", "a", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(i, 1, int(i in toxic)) for i in texts if i < 250]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    packed = corpus_pipeline.run(spark, scratch)
    kept = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert kept == {i for i in texts if i < 1000} - set(toxic)

    stage, empty = spark.read.parquet(os.path.join(scratch, "documents.parquet")), spark.createDataFrame([], schema)
    for name, run in corpus_pipeline.STAGES:
        assert run(spark, empty, scratch).count() == 0, name
        if name != "packing":
            assert run(spark, stage, scratch).columns == stage.columns
