"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random
import re

import pytest

from revstream.llm import near_duplicates as N


def shingle_set(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(found) < size:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)}


def brute_force(docs, size):
    sets = {i: shingle_set(t, size) for i, t in docs}
    lowest = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in docs:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (len(sets[i]), lowest[i]) for i in sets}


def made_up_docs():
    """Random word sequences with exact copies, edited copies and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 120))
        texts.append(" ".join(base))
        for edits in range(14):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("  ".join(copy).upper() if edits % 3 else "\n".join(copy))
    texts += [None, "", " \n\t ", "one", "ONE", "two words", "two words", "é ü", "É ü", "a b c d e " * 4000]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size", [2, 5])
def test_same_groups_as_all_pairs(spark, size):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, "x", -1) for i, t in docs], "doc_id long, text string, id string, component long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.near_duplicates(df, words=size).collect()}
    assert got == brute_force(docs, size)


def test_blocks_find_links_that_leaders_miss(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_BYTES", 300)
    docs = made_up_docs()
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.near_duplicates(df, words=2).collect()}
    assert got == brute_force(docs, 2)


def test_empty_table_and_rows_without_id(spark):
    empty = N.near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.columns == ["doc_id", "n_shingles", "component_id", "kept"] and empty.count() == 0
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id, r.kept) for r in N.near_duplicates(df).collect())
    assert [r for r in rows if r[0] == 4] == [(4, 4, True)] * 2
    assert len(rows) == 4 and all(r[2] for r in rows)


def test_a_similar_pair_is_rarely_given_up():
    assert N.least_matches(0.8) == sorted(N.least_matches(0.8))
    assert N.least_matches(0.8)[-1] < 0.7 * N.BANDS * N.ROWS
