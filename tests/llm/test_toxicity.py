"""Toxicity scores: held-out accuracy, odd texts and odd labels."""

import os

from pyspark.sql import functions as F

from revstream.llm import toxicity as T


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = T.learn_toxicity(rows.where(~held))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "!"), (-4, "A" * 100000)], "doc_id long, text string")
    assert T.score_toxicity(odd, model).where("score between 0 and 1 and predicted is not null").count() == 4
    scored = T.score_toxicity(rows.where(held), model).join(rows.select("doc_id", "toxic"), "doc_id").toPandas()
    toxic, clean = scored[scored.toxic == 1], scored[scored.toxic == 0]
    assert (toxic.predicted == 1).mean() > 0.8 and (clean.predicted == 0).mean() > 0.98


def test_labels_of_one_kind_and_none(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 1)], "doc_id long, text string, toxic int")
    for labelled in (docs, docs.limit(0)):
        assert [r.score for r in T.score_toxicity(docs, T.learn_toxicity(labelled)).collect()] == [0.0, 0.0]
