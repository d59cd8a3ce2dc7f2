"""Benchmark passages, exact and edited, among documents that hold none."""

import os
import random

import numpy as np
import pyarrow as pa

from revstream.llm import decontamination as D


def made_up(rng, n):
    """Prose-like words: a few very common ones among many rare ones."""
    return [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else f"w{rng.randrange(5000)}x" for _ in range(n)]


def test_exact_and_edited_copies(spark):
    rng = random.Random(1)
    items = [made_up(rng, rng.randint(12, 60)) for _ in range(30)]
    docs, want = [], set()
    for i in range(400):
        words = made_up(rng, rng.randint(0, 300))
        if i % 8 == 0:
            item = rng.randrange(len(items))
            copy = [w if rng.random() > 0.1 * (i % 3) else "changed" for w in items[item]]
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in copy] if i % 16 else copy
            want.add((i, item))
        docs.append((i, " ".join(words), "clash"))
    docs += [(None, " ".join(items[0]), ""), (900, None, ""), (901, "", ""), (902, "...", "")]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(None, "x"), (77, None), (78, "")], "item_id long, text string")
    found = D.find_contamination(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    exact = [r for r in found if r.doc_id % 48 == 0]
    assert exact and all(r.score == 1 and r.matched_text == " ".join(items[r.item_id]) for r in exact)
    clean = D.without_contamination(df, benchmark)
    assert clean.columns == df.columns and clean.count() == len(docs) - len(want)


def test_every_planted_passage_of_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    pairs = {(d.doc_id, b.item_id) for d in docs.collect() for b in benchmark.collect() if b.text in d.text}
    found = {(r.doc_id, r.item_id) for r in D.find_contamination(docs, benchmark).collect()}
    assert pairs <= found and len(found) < 1.3 * len(pairs) + 5


def test_a_long_item_does_not_lengthen_other_passages(spark):
    rng = random.Random(4)
    short, long = made_up(rng, 15), [f"v{i}y" for i in range(5000)]
    words = made_up(rng, 4000)
    words[2000:2000] = short
    benchmark = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    sizes, scanner = [], D._scanner

    def watched(seeds, reach):
        scan = scanner(seeds, reach)
        batch = pa.record_batch({"doc_id": [1], "text": [" ".join(words)]})
        sizes.extend(len(text.split()) for out in scan([batch]) for text, seeds in zip(out["text"].to_pylist(), out["seeds"].to_pylist()))
        return scan

    D._scanner = watched
    try:
        found = D.find_contamination(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), benchmark).collect()
    finally:
        D._scanner = scanner
    assert [(r.item_id, r.score) for r in found] == [(1, 1.0)]
    assert sizes and max(sizes) < 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert D.find_contamination(docs, benchmark).count() == 0
    assert D.find_contamination(spark.createDataFrame([(1, "a b c d")], "doc_id long, text string"), benchmark).count() == 0


def test_alignment_against_the_plain_recurrence():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 12))
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (D.MATCH if a[i - 1] == b[j - 1] else D.MISMATCH),
                                  table[i - 1, j] + D.GAP, table[i, j - 1] + D.GAP)
        assert D.align(a, b)[0] == table.max()
