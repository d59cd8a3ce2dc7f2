"""Histories of articles: edits that undo one another, and what follows a creation.

An article's edits are ordered by (event_time, seq). Both operators cut the
history by time, so a hot article is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstream.operators.rollups import ARTICLE

ORDER = ("event_time", "seq")


def contested_articles(edits: DataFrame, slice_minutes: int = 60) -> DataFrame:
    """Articles in which editors undo one another.

    An edit is a reversal when it takes back exactly the bytes of the edit
    just before it and two different named editors made the two. Neighbours
    are compared within slices of time. After that, only reversals and the
    ends of each slice are still needed: the first edit of a slice is compared
    with the last one of the article's slice before, however long ago.
    """
    row = F.struct(*ORDER, F.col("delta_bytes").cast("long").alias("delta"), F.col("user_name").alias("name"))
    slices = edits.select(*ARTICLE, F.floor(F.unix_seconds("event_time") / (60 * slice_minutes)).alias("slice"), row.alias("edit"))
    undoes = F.expr("coalesce(edit.delta <> 0 and edit.delta = -before.delta and edit.name <> '' and before.name <> '' and edit.name <> before.name, false)")

    within = Window.partitionBy(*ARTICLE, "slice").orderBy("edit.event_time", "edit.seq")
    compared = slices.select("*", F.lag("edit").over(within).alias("before"), F.row_number().over(within).alias("place"),
                             F.lead(F.lit(False), 1, True).over(within).alias("last"))
    needed = (compared.withColumn("reversal", F.when(F.col("before").isNotNull(), undoes))  # null: the first of its slice
              .where("reversal is null or reversal or last")
              .select(*ARTICLE, "edit", "reversal", F.when(F.col("last"), F.col("place")).alias("edits"),
                      F.when(F.col("reversal") & ~F.col("last"), F.col("slice")).alias("inside")))

    # Reversals inside a slice stay apart, so a long war isn't gathered in one task.
    ends = Window.partitionBy(*ARTICLE, "inside").orderBy("edit.event_time", "edit.seq")
    judged = needed.withColumn("before", F.lag("edit").over(ends)).withColumn("reversal", F.coalesce("reversal", undoes))
    return (judged.groupBy(*ARTICLE)
            .agg(F.sum("edits").alias("edits"), F.count_if("reversal").alias("reversals"),
                 F.count_distinct(F.when(F.col("reversal"), F.col("edit.name"))).alias("reversing_editors"),
                 F.max(F.when(F.col("reversal"), F.col("edit.event_time"))).alias("last_reversal_at"))
            .where("reversals > 0"))


def new_page_followup(edits: DataFrame, hours: int = 24) -> DataFrame:
    """Each created article with its creator and the edits, other named
    editors and net bytes of the ``hours`` after its first new-page edit.

    Edits meet a creation by blocks of time, so only those near it are
    compared, and a hot article is spread over its blocks.
    """
    width = max(60, hours * 3600 // 24)
    rows = edits.select(*ARTICLE, *ORDER, "user_name", F.coalesce(F.col("delta_bytes").cast("long"), F.lit(0)).alias("delta"), "is_new_page")
    created = rows.where("is_new_page").groupBy(*ARTICLE).agg(F.min(F.struct(*ORDER, "user_name", "delta")).alias("created"))
    start, span = F.unix_seconds("created.event_time"), F.make_dt_interval(hours=F.lit(hours))
    blocks = F.sequence(F.floor(start / width), F.floor((start + 3600 * hours) / width))
    later = rows.select(*ARTICLE, F.floor(F.unix_seconds("event_time") / width).alias("block"), F.struct(*ORDER).alias("place"),
                        F.col("user_name").alias("name"), F.col("delta").alias("bytes"))
    followed = (created.withColumn("block", F.explode(blocks)).join(later, [*ARTICLE, "block"])
                .where((F.col("place") > F.struct("created.event_time", "created.seq")) & (F.col("place.event_time") <= F.col("created.event_time") + span))
                .groupBy(*ARTICLE).agg(
                    F.count(F.lit(1)).alias("later_edits"), F.sum("bytes").alias("later_bytes"),
                    F.count_distinct(F.when((F.col("name") != "") & ~F.col("name").eqNullSafe(F.col("created.user_name")), F.col("name"))).alias("later_editors")))
    return created.join(followed, list(ARTICLE), "left").select(
        *ARTICLE, F.col("created.event_time").alias("created_at"), F.col("created.user_name").alias("creator"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("later_edits", "later_editors")],
        (F.col("created.delta") + F.coalesce("later_bytes", F.lit(0))).cast("long").alias("net_bytes"))
