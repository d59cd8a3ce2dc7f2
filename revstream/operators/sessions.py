"""Gap-based sessions that never place one key's whole history in a task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revstream.functions import floor_time


def chained_sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int,
                     local_aggs: Sequence[Column], merge_aggs: Sequence[Column],
                     slice_minutes: int = 60) -> DataFrame:
    """Sessions per ``keys``: a row at most ``gap_minutes`` after the
    previous one continues the session.

    Two levels. Sessions first form within (keys, time slice of
    ``slice_minutes``) with Spark's session windows, aggregated by
    ``local_aggs``; the slice-local sessions, one row each, are then chained
    across slice boundaries by a window over each key's sessions ordered by
    start (a session continues the chain when it starts at most the gap
    after the latest end so far) and combined by ``merge_aggs``, which read
    the local columns plus ``_start`` and ``_end``. A key with a huge number
    of rows is spread over its slices, and the chaining sees one row per
    slice-local session.
    """
    keys = list(keys)
    local = (df.groupBy(*keys, floor_time(time_col, slice_minutes * 60).alias("_slice"),
                        F.session_window(time_col, f"{gap_minutes} minutes").alias("_s"))
             .agg(F.min(time_col).alias("_start"), F.max(time_col).alias("_end"), *local_aggs))
    by_start = Window.partitionBy(*keys).orderBy("_start")
    latest = F.max("_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    chained = local.withColumn("_new", F.when(latest.isNull() | (F.col("_start") > latest + gap), 1).otherwise(0))
    numbered = chained.withColumn("_chain", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_chain").agg(*merge_aggs).drop("_chain")


def returning_editors(edits: DataFrame) -> DataFrame:
    """Per wiki and UTC date: named human editors, how many never edited
    there before and how many also did the day before. Edits are reduced to one row per
    editor and day first, so an editor's window holds no more rows than days."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    days = edits.where("not is_bot and user_name <> ''").select("wiki", "user_name", day.alias("edit_date")).distinct()
    last = F.lag("edit_date").over(Window.partitionBy("wiki", "user_name").orderBy("edit_date"))
    return (days.withColumn("last", last).groupBy("wiki", "edit_date")
            .agg(F.count(F.lit(1)).alias("active_editors"), F.count_if(F.col("last").isNull()).alias("new_editors"),
                 F.count_if(F.datediff("edit_date", "last") == 1).alias("returning_editors")))
