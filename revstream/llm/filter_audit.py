"""How filters of a corpus interact: what each removes after which others.

Every document is reduced to the set of filters it fails. Counted by that set,
a table of any size leaves a few rows for each part, from which every order of
the filters follows exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def failure_counts(docs: DataFrame, filters: Mapping[str, Column], copies: str | None = None, part: str = "part", losses: Mapping[str, Column] = {},
                   text_key: str = "text_key", id_col: str = "doc_id") -> DataFrame:
    """Documents by ``part``, the bit set ``failed`` and the flags ``losses``: column ``n``.

    ``filters`` gives each filter's letter and its failure condition; null is
    no failure. ``copies`` is the letter of one more filter, which fails every
    row with the ``text_key`` of another row but one: the row with the
    smallest id, any one of them where ids repeat. The filters' bits follow
    the order of their letters, ``copies`` last.
    """
    failed = F.lit(0)
    for bit, condition in enumerate(filters.values()):
        failed = failed + F.when(condition, F.lit(1 << bit)).otherwise(F.lit(0))
    flags = [F.coalesce(condition, F.lit(False)).alias(name) for name, condition in losses.items()]
    keys = ["part", "failed", *losses]
    rows = docs.select(F.col(part).alias("part"), failed.alias("failed"), *flags, F.col(text_key).alias("_text"), F.col(id_col).alias("_id"))
    if copies is None:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    # Copies are counted before they meet, so a text repeated without end is a few rows here.
    same = rows.groupBy("_text", *keys).agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("_id"))
    order = Window.partitionBy("_text").orderBy(F.col("_id").asc_nulls_last(), *keys)
    first = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    split = F.explode(F.array(F.struct(F.lit(0).alias("bit"), F.col("_first").cast("long").alias("n")),
                              F.struct(F.lit(1 << len(filters)).alias("bit"), (F.col("n") - F.col("_first")).alias("n"))))
    return (same.withColumn("_first", first).select(*keys, split.alias("_split"))
            .select("part", (F.col("failed") + F.col("_split.bit")).alias("failed"), *losses, F.col("_split.n").alias("n"))
            .where("n > 0").groupBy(*keys).agg(F.sum("n").alias("n")))


def filter_orders(counts: DataFrame, letters: str, losses: tuple[str, ...] = ()) -> DataFrame:
    """Every order of the filters, step by step, from ``failure_counts``.

    One row for each part, order and step, with longs: ``kept`` after the
    step, ``removed`` in it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing no other filter), each of ``losses``
    (removed here with that flag) and ``shapley`` (what its filter removes,
    summed over all orders). The number of orders is the factorial of the
    number of filters, so few filters are expected.
    """
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = [(order, step, bits[order[step - 1]], sum(bits[x] for x in order[:step - 1]))
             for order in map("".join, permutations(letters)) for step in range(1, len(letters) + 1)]
    plan = F.from_json(F.lit("[" + ",".join(f'{{"o":"{o}","s":{s},"f":{f},"b":{b}}}' for o, s, f, b in steps) + "]"),
                       "array<struct<o:string,s:int,f:int,b:int>>")
    n, failed = F.col("n"), F.col("failed")
    own, before = F.col("at.f"), F.col("at.b")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0
    removed = fails & ~gone

    def total(condition: Column, amount: Column = n) -> Column:
        return F.sum(F.when(condition, amount).otherwise(F.lit(0))).cast("long")

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.lit(factorial(len(letters))) / F.greatest(F.bit_count("failed"), F.lit(1))
    return (counts.withColumn("at", F.explode(plan))
            .groupBy("part", F.col("at.o").alias("filter_order"), F.col("at.s").alias("step"))
            .agg(total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
                 total(failed == own).alias("unique_fails"), *[total(removed & F.col(name)).alias(name) for name in losses],
                 total(fails, n * F.round(share).cast("long")).alias("shapley")))
