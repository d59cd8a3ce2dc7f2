"""Toxicity scores: boosted trees over dense text features, with isotonic calibration.

The features are densities that don't depend on a text's language: words of a
lexicon of insulting stems, such words close to a second person, capitals,
punctuation and disguised words. The lexicon is itself learned: word
beginnings that stand in toxic texts and hardly anywhere else.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstream.llm.scratch import Scratch

# Labelled texts that the model is fitted on, at most; every fourth of them calibrates the scores.
FIT_ROWS = 12_000
# Lengths of a stem in bytes, toxic texts it must stand in, share of its texts that must be toxic, and stems kept.
STEM_BYTES, LEAST_TEXTS, LEAST_SHARE, MOST_STEMS = range(4, 10), 5, 0.8, 2000
# Second persons in English, German, French and Spanish.
YOU = "you your yours you're du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros".split()

# Digits and signs that stand for letters in disguised words; other signs part words.
_DISGUISE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_PLAIN = bytes(c if c >= 128 or chr(c).isalpha() else ord(_DISGUISE.get(chr(c), " ")) for c in range(256))
_DISGUISED = re.compile(r"[A-Za-z][0134@$*][A-Za-z]|[A-Za-z][.\-_*][A-Za-z][.\-_*][A-Za-z]\b")
_CAPITAL = re.compile(rb"[A-Z]")
_SIGNS = re.compile(r"[!?]")
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


@dataclass(frozen=True)
class ToxicityModel:
    """What ``learn_toxicity`` found; ``trees`` is None when one label was missing, and every score is then ``rate``."""

    stems: tuple[str, ...]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float


def _plain(text: str) -> str:
    """Words in lower case with a space before each, as one character per UTF-8 byte."""
    return " " + text.lower().encode().translate(_PLAIN).decode("latin-1") + " "


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = set(_plain(text.as_py() or "").split())
            found = {word[:size] for word in words for size in STEM_BYTES if len(word) >= size}
            texts.update(found)
            if label:
                toxic.update(found)
    stems = [stem for stem in toxic if toxic[stem]]
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()),
                                      pa.array([texts[s] for s in stems], pa.int64())], ["stem", "toxic", "texts"])


def _features(stems: tuple[str, ...]) -> Column:
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = ahocorasick.Automaton()
        for stem in stems:
            finder.add_word(" " + stem, 1)
        for word in YOU:
            finder.add_word(f" {word.encode().decode('latin-1')} ", 0)
        finder.make_automaton()
        for texts in batches:
            yield pa.array([_describe(text.as_py() or "", finder) for text in texts], pa.list_(pa.float64()))

    describe.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(describe, "array<double>")("text")


def _describe(text: str, finder: ahocorasick.Automaton) -> list[float]:
    plain, raw = _plain(text), text.encode()
    words = max(1, len(plain.split()))
    insults, near_you, last_insult, last_you = 0, 0, -1000, -1000
    for at, insult in finder.iter(plain):
        if insult:
            # Stems of one word end close together and count once.
            if " " in plain[max(0, last_insult):at]:
                insults += 1
                near_you += at - last_you < 40
            last_insult = at
        else:
            near_you += at - last_insult < 40
            last_you = at
    size = max(1, len(raw))
    return [100 * insults / words, math.log1p(insults), 100 * near_you / words, len(_CAPITAL.findall(raw)) / size,
            len(_SIGNS.findall(text)) / words, (size - len(raw.translate(None, _MARKS))) / size,
            len(_DISGUISED.findall(text)) / words, math.log(words)]


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit lexicon, trees and calibration on texts labelled 0 or 1.

    At most ``FIT_ROWS`` rows are used, those with the smallest hash of their text. Rows with
    a null text or label are left out.
    """
    scratch = Scratch(labelled.sparkSession, "toxicity")
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("toxic"))
            .dropna().withColumn("draw", F.xxhash64("text")))
    sample = scratch.keep(rows.orderBy("draw").limit(FIT_ROWS).repartition(8, "draw"), "sample")
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    stems = (sample.where("draw % 4 <> 0").mapInArrow(_stem_counts, "stem string, toxic long, texts long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
             .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * F.col("texts")))
             .orderBy(F.desc("toxic"), "stem").limit(MOST_STEMS).collect())
    stems = tuple(row.stem for row in stems)
    if not 0 < rate < 1:
        return ToxicityModel(stems, None, None, rate)
    known = scratch.keep(sample.select("toxic", "draw", _features(stems).alias("values")).coalesce(1), "features")
    known = known.withColumn("features", array_to_vector("values"))
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(known.where("draw % 4 <> 0"))
    judged = _raw_score(trees, known.where("draw % 4 = 0")).select("raw", "toxic").dropna()
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(judged) if judged.count() else None
    scratch.drop(sample)
    return ToxicityModel(stems, trees, calibration, rate)


def _raw_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    found = trees.transform(rows).withColumn("raw", F.get(vector_to_array("probability"), F.lit(1)))
    return found.drop("rawPrediction", "probability", "prediction")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for the whole text
    of every document, beside its id. A null text is scored as an empty one."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    if model.trees is None:
        scored = rows.withColumn("score", F.lit(float(model.rate)))
    else:
        features = rows.select(id_col, array_to_vector(_features(model.stems)).alias("features"))
        scored = _raw_score(model.trees, features).withColumnRenamed("raw", "score")
        if model.calibration is not None:
            calibrated = model.calibration.transform(scored.withColumnRenamed("score", "raw"))
            # Calibration makes steps; a little of the raw score keeps the order within a step.
            scored = calibrated.withColumn("score", 0.98 * F.col("score") + 0.02 * F.col("raw"))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.select(id_col, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
