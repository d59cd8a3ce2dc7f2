"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves. The leaves of a group (a source, say), in the order of their
ids, form a tree in which every ``RUN`` consecutive nodes have one parent; the
last run may be shorter. The group roots, in the order of their groups, form a
tree of the same kind, whose root stands for the dataset. A digest is the
SHA-256 of what lies under it, as lower-case hexadecimal text.

Trees are built a block at a time. A block is ``RUN * RUN`` consecutive nodes
of a group, kept as one string of digests of equal width, so substrings are all
it takes to hash its parents and to cut out the siblings of a node. The roots
of the blocks are the nodes of the next round, which is 256 times smaller.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revstream.llm.scratch import Scratch

RUN = 16
WIDTH = 64  # of a digest in hexadecimal
BLOCK = RUN * RUN
PROOF = "array<struct<left:binary,right:binary>>"


def digest(*values: Column) -> Column:
    """The SHA-256 of some strings or binaries, one after the other."""
    return F.sha2(F.concat(*[value.cast("binary") for value in values]), 256)


def row_digest(*fields: Column | str) -> Column:
    """A row's leaf: each field as ``-`` where null, else as its length in bytes, ``:`` and its text."""
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return digest(*parts)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, level: digest(level.left, node, level.right))


def proof_text(proof: Column | str) -> Column:
    """All siblings of a proof as one string, from the leaf's level to the root, left to right."""
    return F.array_join(F.flatten(F.transform(proof, lambda level: F.array(level.left.cast("string"), level.right.cast("string")))), "")


def in_order(rows: DataFrame, order: Sequence[str], scratch: Scratch) -> DataFrame:
    """Add ``at``, the place of each row in its ``_group`` from 0, and ``total``, the rows of the group.

    Rows are dealt out by ranges and counted a range at a time, so a group
    may be of any size. They are written once, as another run of the same
    plan could cut the ranges elsewhere.
    """
    ordered = rows.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
    placed = scratch.keep(ordered.withColumn("_row", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_row", 33)), "ordered")
    runs = placed.groupBy("_range", "_group").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("_range", "_group", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("total"))
    return placed.join(runs, ["_range", "_group"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_range", "_row", "_shift")


def _blocks(nodes: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Nodes as one row a block: ``level0`` and ``level1`` hold the digests of the block's nodes and of their parents."""
    members = F.array_sort(F.collect_list(F.struct("at", "node", *kept)))
    blocks = nodes.groupBy("_group", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.max("total").alias("total"), members.alias("members"))
    blocks = blocks.withColumn("level0", F.array_join(F.col("members.node"), "").cast("binary"))
    # Where the group's only node is left, there is nothing more to hash.
    return blocks.withColumn("level1", F.when(F.col("total") == 1, F.col("level0")).otherwise(_parents("level0"))) \
        .withColumn("top", F.when(F.col("total") <= RUN, F.col("level1")).otherwise(_parents("level1")).cast("string"))


def _parents(level: str) -> Column:
    """The digests of the parents of a level, for every ``RUN`` of its digests."""
    width = RUN * WIDTH
    starts = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(starts, lambda run: F.sha2(F.substring(level, run * width + 1, F.lit(width)), 256)), "").cast("binary")


def _siblings(level: str, at: Column) -> Column:
    """The digests before and after the node ``at`` of a level, within its run."""
    own, first = at * WIDTH, F.floor(at / RUN).cast("int") * (RUN * WIDTH)
    return F.struct(F.substring(level, first + 1, own - first).alias("left"),
                    F.substring(level, own + WIDTH + 1, first + (RUN - 1) * WIDTH - own).alias("right"))


def _climb(nodes: DataFrame, scratch: Scratch, finish: Callable[[DataFrame], DataFrame], kept: Sequence[str] = ()) -> DataFrame:
    """Trees of all groups at once, from their nodes ``node`` at ``at`` of ``total``.

    Returns each node with the columns ``kept`` and those that ``finish`` adds
    to the group roots, a table of one row a group: ``proof`` (the siblings on
    the way up, nearest first), ``subroot`` and ``root``. Results come down
    the way the nodes went up, so no join has a group as its key.
    """
    blocks = scratch.keep(_blocks(nodes, kept), "blocks")
    parents = blocks.select("_group", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("top").alias("node"))
    above = finish(parents) if parents.where("total > 1").isEmpty() else _climb(parents, scratch, finish)
    above = above.select("_group", F.col("at").alias("block"), "proof", "subroot", "root")
    members = blocks.drop("top").join(above, ["_group", "block"]).select(
        "_group", "total", "level0", "level1", F.col("proof").alias("_above"), "subroot", "root", F.inline("members"))
    place = F.pmod("at", F.lit(BLOCK)).cast("int")
    own = (F.when(F.col("total") == 1, F.array().cast(PROOF)).when(F.col("total") <= RUN, F.array(_siblings("level0", place)))
           .otherwise(F.array(_siblings("level0", place), _siblings("level1", F.floor(place / RUN).cast("int")))))
    return members.select("_group", "at", "node", *kept, F.concat(own, "_above").alias("proof"), "subroot", "root")


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str, scratch: Scratch, kept: Sequence[str] = ()) -> DataFrame:
    """The manifest of a dataset: each row's ``order`` and ``leaf`` and the
    columns ``kept``, with ``subroot`` (of its group), ``root`` (of all rows)
    and ``proof`` (``PROOF``; see ``fold``).

    Groups are strings; the null group comes first, then the others by their
    bytes. A null id comes first in its group. Rows that repeat an id are
    leaves of their own, ordered by their digests. An empty table gives an
    empty manifest. Other columns are left out.
    """
    # A mark before each name keeps the null group apart from the empty name, and before it.
    name = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = scratch.keep(rows.select(name.alias("_group"), F.col(order).alias("_id"), F.col(leaf).alias("node"), F.struct(F.lit(0), *kept).alias("_kept")), "leaves")

    def join_groups(roots: DataFrame) -> DataFrame:
        """The tree of the group roots, which makes the dataset's root."""
        named = in_order(roots.select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "node"), ["_name"], scratch)
        whole = _climb(named, scratch, lambda top: top.select("*", F.array().cast(PROOF).alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root")), ["_name"])
        return whole.select(F.col("_name").alias("_group"), F.lit(0).alias("at"), "proof", F.col("node").alias("subroot"), "root")

    found = _climb(in_order(leaves, ["_id", "node"], scratch), scratch, join_groups, ["_id", "_kept"])
    return found.select(F.col("_id").alias(order), F.col("node").alias(leaf), *[F.col("_kept")[name].alias(name) for name in kept], "subroot", "root", "proof")
