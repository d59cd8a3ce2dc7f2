"""Language identification: held-out accuracy and odd texts."""

import os
import random

from pyspark.sql import functions as F

from revstream.llm import language_id as L

# Made-up word lists that stand for two languages.
NORTH = "skog fjell hvit stein vinter elv blåbær under gammel hytte".split()
SOUTH = "playa arena verano naranja torre antigua sobre camino viejo rojo".split()


def sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(8, 60))).capitalize() + "." for _ in range(n)]


def test_odd_texts(spark):
    rows = [(t, "no") for t in sentences(NORTH, 60, 1)] + [(t, "es") for t in sentences(SOUTH, 60, 2)] + [(None, "no"), ("x", None)]
    model = L.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(model.dictionaries) == ["es", "no"]
    texts = [None, "", "12 !? 34", "Gammel HYTTE under hvit stein", "naranja " * 50000, *sentences(SOUTH, 5, 3)]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "n int, text string, score string")
    got = L.with_language(df, model).orderBy("n").collect()
    assert [r.lang_pred for r in got] == ["und"] * 3 + ["no"] + ["es"] * 6
    assert [r.accepted for r in got[:3]] == [False] * 3 and all(r.accepted for r in got[3:])
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_learned_and_no_rows(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = L.learn_languages(none)
    assert L.with_language(none, model).count() == 0
    assert L.with_language(spark.createDataFrame([("abc",)], "text string"), model).first().lang_pred == "und"


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = L.learn_languages(docs.where(~held))
    found = L.with_language(docs.where(held), model)
    right, kept = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.96 and kept > 0.98


def test_languages_not_learned_are_rejected(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where(F.size(F.split("text", " ")) >= 20)
    for left_out in ("en", "fr"):
        found = L.with_language(docs, L.learn_languages(docs.where(F.col("lang") != left_out)))
        kept = {r.unknown: r.kept for r in found.groupBy((F.col("lang") == left_out).alias("unknown"))
                .agg(F.avg(F.col("accepted").cast("int")).alias("kept")).collect()}
        assert kept[True] < 0.15 and kept[False] > 0.95
    # Random letters, made up for the test.
    rng = random.Random(4)
    letters = [(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 10))) for _ in range(n)),) for n in (60, 200, 800, 5000)]
    assert not any(r.accepted for r in L.with_language(spark.createDataFrame(letters, "text string"), L.learn_languages(docs)).collect())
