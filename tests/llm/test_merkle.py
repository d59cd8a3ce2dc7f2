import hashlib

import pytest
from pyspark.sql import functions as F

from revstream.llm.merkle import build_manifest, digest, fold, proof_text, row_digest
from revstream.llm.scratch import Scratch


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of some leaves, and for each leaf the siblings before and after it on every level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place // 16 * 16
            proofs[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 16])))
            places[i] = place // 16
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [[1], [16, 1], [17, 256, 2], [257, 5000, 3, 1, 16] + [1] * 15])
def test_manifest_equals_trees_built_in_memory(spark, sizes):
    names = [None, "", "a", "a b", *[f"z{i:02}" for i in range(15)], "é"][:len(sizes)]  # in the order of their bytes
    rows = [(name, i, sha(str(name), str(i))) for name, size in zip(names, sizes) for i in range(size)]
    table = spark.createDataFrame(rows, "name string, id long, leaf string").withColumn("at", F.lit("clash")).withColumn("total", F.lit(None).cast("int"))
    found = build_manifest(table.repartition(7), "name", "id", "leaf", Scratch(spark, "test_merkle"), ["name", "at"])
    found = found.withColumn("siblings", proof_text("proof")).withColumn("folded", fold("leaf", "proof")).withColumn("bad", fold(digest(F.lit("x")), "proof"))
    got = {(row.name, row.id): row for row in found.drop("proof").collect()}
    trees = [tree([leaf for other, _, leaf in rows if other == name]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    assert len(got) == len(rows)
    for name, (subroot, proofs), upper in zip(names, trees, above):
        for i, proof in enumerate(proofs):
            row = got[name, i]
            assert (row.subroot, row.root, row.at) == (subroot, root, "clash")
            assert row.siblings == "".join(left + right for left, right in proof + upper)
            assert row.folded == root and row.bad != root


def test_leaves_tell_null_from_empty_and_keep_fields_apart(spark):
    table = spark.createDataFrame([(7, "é", None), (None, "", "ab")], "a long, b string, c string")
    assert [row[0] for row in table.select(row_digest("a", "b", "c")).collect()] == [sha("1:72:é-"), sha("-0:2:ab")]


def test_repeated_ids_null_ids_and_empty_tables(spark):
    rows = [("s", 1, sha("x")), ("s", 1, sha("y")), ("s", 1, sha("x")), ("s", None, sha("z"))]
    table = spark.createDataFrame(rows, "name string, id long, leaf string")
    root, _ = tree([sha("z"), *sorted([sha("x"), sha("y"), sha("x")])])
    found = build_manifest(table, "name", "id", "leaf", Scratch(spark, "test_merkle")).select("root", fold("leaf", "proof")).collect()
    assert [tuple(row) for row in found] == [(root, root)] * 4
    assert build_manifest(table.limit(0), "name", "id", "leaf", Scratch(spark, "test_merkle")).count() == 0
