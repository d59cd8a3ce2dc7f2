"""The corpus pipeline over small tables with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The small tables with rows added: nulls, an empty text, a copy, a repeated id and a benchmark passage."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select(*COLUMNS)
    whole = docs.where("lang = 'en' and n_chars > 2000").orderBy("doc_id").first()
    benchmark = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet"))
    item = max((row.text for row in benchmark.collect()), key=len)
    added = [(9001, None, None, None, None), (9002, "", "en", "s", 0), (9003, whole.text, None, None, None), (9004, " ".join([whole.text[:900], item, whole.text[900:2000]]), "en", "s", None),
             (whole.doc_id, whole.text, "en", "s", None)]
    docs.unionByName(spark.createDataFrame(added, docs.schema)).write.parquet(f"{path}/documents.parquet")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return path, whole.doc_id


def test_stages_keep_the_columns_and_remove_what_they_should(spark, folder):
    path, copied = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).cache()
        assert docs.columns == COLUMNS
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    assert not {9001, 9002} & kept["language"] and {9003, 9004} <= kept["language"]
    assert copied in kept["near_duplicates"] and 9003 not in kept["near_duplicates"]
    assert 9004 in kept["near_duplicates"] and 9004 not in kept["decontamination"]
    assert copied in kept["decontamination"]


def test_tokens_decode_to_the_texts(spark, folder):
    found = corpus_pipeline.run(spark, folder[0])
    assert found.count() > 20
    assert found.where(~F.col("intact") | (F.size("ids") != F.col("n_tokens"))).count() == 0


def test_an_empty_table_gives_no_tokens(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
