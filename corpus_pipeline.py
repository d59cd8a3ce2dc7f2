"""Prepare a training corpus: five stages over the table ``documents``.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result to the shared work folder and reads it back, so a lost executor
never costs more than the stage at hand.

Null and empty texts have no language, so the first stage removes them. Nulls
in other columns don't matter. Rows that repeat an id count as one document:
they stay or go together. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstream.catalog import read_table
from revstream.llm import byte_bpe, decontamination, language_id, near_duplicates, quality_rules
from revstream.llm.scratch import Scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told, judged by the languages of the labelled ones."""
    model = language_id.learn_languages(docs)
    found = docs.withColumn("_language", language_id.identify_language("text", model))
    return found.where("_language.accepted").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that no quality rule rejects."""
    return quality_rules.passes_rules(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates (five-word shingles, 0.8)."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of the table ``benchmark``."""
    return decontamination.without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; ``intact`` tells whether they decode to its exact text.

    The vocabulary is read from the folder in the environment variable TOKENIZER_DIR.
    """
    rank_file = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # One UDF does both, as Spark keeps separate Python workers for each.
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.encode_checked("text", rank_file).alias("found"))
    return encoded.select("doc_id", "lang", "source", F.size("found.ids").alias("n_tokens"), "found.ids", "found.intact")


STAGES = [
    ("language", identify_languages),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``<sf_dir>/documents.parquet``; returns what the last one made."""
    scratch, docs = Scratch(spark, "corpus_pipeline"), read_table(spark, sf_dir, "documents")
    before = None
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
        if before is not None:
            scratch.drop(before)
        before = docs
    return docs
