"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has two long columns ``a`` and ``b`` in any direction, with
    repeats allowed. Returns ``id`` and ``component``, one row per id with a
    link to another id; ids without links are absent. Rows with a null end and
    links of an id to itself are ignored.

    Alternates the large-star and small-star steps: each id hands its smallest
    neighbour to its other neighbours, until the links form stars. The number
    of steps grows with the logarithm of the longest path.
    """
    stars = scratch.keep(_directed(links).distinct(), "links")
    before = _fingerprint(stars)
    while True:
        step = scratch.keep(_small_star(_large_star(stars)), "stars")
        scratch.drop(stars)
        stars, after = step, _fingerprint(step)
        if after == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = after


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id ``a`` to the smaller id ``b``."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest id around it."""
    ends = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centres = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (ends.where("b > a").join(centres, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link an id and all its smaller neighbours to the smallest of them."""
    lows = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return moved.unionAll(lows.select("a", F.col("low").alias("b"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)
