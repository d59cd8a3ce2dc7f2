"""The operators applied to whole tables of a folder (``<dir>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstream.catalog import read_table
from revstream.llm import (byte_bpe, byte_counts, decontamination, filter_audit, html_text, language_id, merkle, near_duplicates as duplicates,
                           quality_rules, token_store, toxicity, warc)
from revstream.llm.scratch import Scratch
from revstream.session import new_run_dir

# The id that ends each document of a token store.
END_ID = 2


def held_out() -> F.Column:
    """The fifth of the documents that models never learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group among near-duplicates by two-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return duplicates.near_duplicates(docs, words=2, threshold=0.8)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.learn_languages(docs.where(~held_out()).select("text", "lang"))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures and whether the rules keep it."""
    return quality_rules.quality_report(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents, exact or edited."""
    return decontamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token store and describe each as read back.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default the environment variable TOKENIZER_DIR names it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = new_run_dir(spark, "token_store")
    token_store.write_token_store(read_table(spark, tables_dir, "documents"), path, tokenizer_json, END_ID)
    return token_store.read_token_store(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded bytes.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; by default the environment variable TOKENIZER_DIR names it.
    """
    rank_file = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode_text("text", rank_file).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(byte_bpe.decode_ids("ids", rank_file), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, tables_dir, "pages")
    weights = html_text.learn_weights(pages)
    found = pages.select("page_id", "url", html_text.extract_text("html", weights).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labelled documents."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    labels = labels.where(~held_out()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(toxicity.FIT_ROWS)
    model = toxicity.learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).withColumn("held_out", held_out()).select("doc_id", "held_out", "score", "predicted")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order
    they could run: A short texts, B few distinct words, C many capitals,
    D code symbols, E copies of documents with smaller ids."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key"), "text")
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    filters = {"A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct_words") < 50 * F.col("n_words"),
               "C": 100 * F.col("n_capitals") > 3 * F.col("n_chars"), "D": F.col("n_symbols") > 0}
    losses = ("good_lost", "toxic_lost")
    counts = filter_audit.failure_counts(byte_counts.with_byte_counts(docs).join(labels, "doc_id", "left"), filters, "E",
                                         losses={name: F.col(name) for name in losses})
    return filter_audit.filter_orders(counts, "ABCDE", losses)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of all documents by source, checked against texts
    of which one in five had its capitals changed after the manifest was made."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def leaf(text: F.Column) -> F.Column:
        return merkle.row_digest("doc_id", "source", "lang", "n_chars", text)

    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(F.translate("text", capitals, capitals.lower())))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    found = merkle.build_manifest(docs, "source", "doc_id", "leaf", Scratch(spark, "manifest"), ["changed"])
    found = found.withColumn("folded_root", merkle.fold(F.coalesce("changed", "leaf"), "proof"))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.digest(merkle.proof_text("proof")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe each record as read back."""
    path = new_run_dir(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), path, Scratch(spark, "warc_tables"))
    return warc.read_warc(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
