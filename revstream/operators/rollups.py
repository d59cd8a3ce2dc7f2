"""Aggregations of edits: per minute, per batch bucket, per article, per wiki.

Every rollup is a single groupBy, so Spark aggregates partially before the
shuffle and a hot article or minute costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.operators.running import running_total
from revstream.operators.sessions import chained_sessions

# The stream path's batches are 10-second triggers; in batch they are
# 10-second buckets of event time.
BATCH_SECONDS = 10
# Fixed label the stream path writes on its per-batch article counts.
BATCH_WINDOW_LABEL = 5
# Stream-path spike rule: more than 10 edits in one batch.
BATCH_SPIKE_ABOVE = 10
# Poll-path spike rule: 5 or more edits in one minute.
MINUTE_SPIKE_AT = 5

ARTICLE = ("title", "wiki")


def minute_stats(edits: DataFrame, order=("seq",)) -> DataFrame:
    """Per UTC minute of event_time: totals, bot and human counts, new pages,
    distinct editors (non-null user_name, '' counting) and the language of
    the first row by ``order``. A null is_bot counts as neither bot nor human.

    Edits are first counted by minute and editor, in one scan. An editor is
    then one row of the minute, so distinct editors need no shuffle of their own.
    """
    counters = {"total_edits": F.lit(True), "bot_edits": F.col("is_bot"), "human_edits": ~F.col("is_bot"), "new_pages": F.col("is_new_page")}
    counts = [F.count_if(condition).alias(name) for name, condition in counters.items()]
    minutes = edits.withColumn("window_start", RF.minute_floor("event_time"))
    if len(order) == 1:
        # The first edit of each language is a grouping of its own: with only numbers to keep, both are hash aggregations.
        by_editor = F.grouping("language") == 1
        parts = (minutes.groupingSets([["window_start", "user_name"], ["window_start", "language"]], "window_start", "user_name", "language")
                 .agg(*counts, F.min(order[0]).alias("_rank"), by_editor.alias("_by_editor"))
                 .select("window_start", "user_name", "language", *[F.when(F.col("_by_editor"), F.col(name)).alias(name) for name in counters],
                         F.when(~F.col("_by_editor"), F.col("_rank")).alias("_rank")))
    else:
        # Several columns are compared as a struct, for which Spark sorts the edits, so the language can come along.
        first = F.min(F.struct(F.struct(*order).alias("rank"), "language"))
        parts = (minutes.groupBy("window_start", "user_name").agg(*counts, first.alias("_first"))
                 .select("window_start", "user_name", "_first.language", *counters, F.col("_first.rank").alias("_rank")))
    return (parts.groupBy("window_start")
            .agg(*[F.sum(name).cast("long").alias(name) for name in counters],
                 F.count("user_name").alias("unique_editors"), F.min_by("language", "_rank").alias("top_language")))


def batch_article_counts(edits: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per event-time bucket of ``seconds`` and article: edit_count, the
    earliest event_time as window_start, the fixed window label and the
    batch spike flag (more than 10)."""
    return (edits.groupBy(RF.floor_time("event_time", seconds).alias("bucket_start"), *ARTICLE)
            .agg(F.min("event_time").alias("window_start"), F.count(F.lit(1)).alias("edit_count"))
            .select("bucket_start", *ARTICLE, "window_start",
                    F.lit(BATCH_WINDOW_LABEL).alias("window_minutes"), "edit_count",
                    (F.col("edit_count") > BATCH_SPIKE_ABOVE).alias("is_spike")))


def minute_article_counts(edits: DataFrame, time_col: str = "event_time",
                          spike_at: int = MINUTE_SPIKE_AT) -> DataFrame:
    """Per UTC minute and article: edit_count and the flag count >= 5."""
    return (edits.groupBy(RF.minute_floor(time_col).alias("window_start"), *ARTICLE)
            .agg(F.count(F.lit(1)).alias("edit_count"))
            .withColumn("is_spike", F.col("edit_count") >= spike_at))


def windowed_article_counts(edits: DataFrame, minutes: int = 5) -> DataFrame:
    """Edit counts per article in epoch-aligned tumbling windows."""
    return (edits.groupBy(RF.floor_time("event_time", minutes * 60).alias("window_start"), *ARTICLE)
            .agg(F.count(F.lit(1)).alias("edit_count"))
            .select("window_start", F.lit(minutes).alias("window_minutes"), *ARTICLE, "edit_count"))


def dominant_language(edits: DataFrame) -> DataFrame:
    """Most frequent language per UTC minute, the lowest by code point on a
    tie, with its row count."""
    per_lang = (edits.groupBy(RF.minute_floor("event_time").alias("window_start"), "language")
                .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("language")))
    return (per_lang.groupBy("window_start").agg(best.alias("b"))
            .select("window_start", F.col("b.language").alias("top_language"),
                    (-F.col("b.neg")).alias("language_edits")))


def polled_minute_stats(kept: DataFrame) -> DataFrame:
    """Poll-path counters per minute of poll time; every kept change counts
    as one more editor, and no language is recorded."""
    return (kept.groupBy(RF.minute_floor("event_time").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("total_edits"),
                 F.count_if(F.col("is_bot")).alias("bot_edits"),
                 F.count_if(~F.col("is_bot")).alias("human_edits"),
                 F.count_if(F.col("is_new_page")).alias("new_pages"))
            .withColumn("unique_editors", F.col("total_edits"))
            .withColumn("top_language", F.lit(None).cast("string")))


def hourly_activity_by_wiki(edits: DataFrame) -> DataFrame:
    """Per UTC hour and wiki: edits, bot edits, new pages, distinct editors
    and net bytes (nulls ignored, 0 when all null)."""
    return (edits.groupBy(RF.hour_floor("event_time").alias("hour_start"), "wiki")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.count_if(F.col("is_bot")).alias("bot_edits"),
                 F.count_if(F.col("is_new_page")).alias("new_pages"),
                 F.count_distinct("user_name").alias("editors"),
                 F.coalesce(F.sum(F.col("delta_bytes").cast("long")), F.lit(0)).cast("long").alias("net_bytes")))


def family_breakdown(edits: DataFrame, sites: DataFrame) -> DataFrame:
    """Edits, bot edits, new pages and bytes added per (family, polled).

    Edits are reduced to one row per wiki before the join, so the join
    sees one row per wiki on each side whatever the size of the store;
    wikis missing from ``sites`` form the (null, null) row.
    """
    per_wiki = (edits.groupBy("wiki")
                .agg(F.count(F.lit(1)).alias("edits"),
                     F.count_if(F.col("is_bot")).alias("bot_edits"),
                     F.count_if(F.col("is_new_page")).alias("new_pages"),
                     F.sum(F.when(F.col("delta_bytes") > 0, F.col("delta_bytes").cast("long"))).alias("bytes_added")))
    joined = per_wiki.join(sites.select("wiki", "family", "polled"), "wiki", "left")
    return (joined.groupBy("family", "polled")
            .agg(F.sum("edits").cast("long").alias("edits"),
                 F.sum("bot_edits").cast("long").alias("bot_edits"),
                 F.sum("new_pages").cast("long").alias("new_pages"),
                 F.coalesce(F.sum("bytes_added"), F.lit(0)).cast("long").alias("bytes_added")))


def editor_sessions(edits: DataFrame, gap_minutes: int = 30, slice_minutes: int = 60) -> DataFrame:
    """Each named editor's edits grouped into sessions: an edit at most
    ``gap_minutes`` after the previous one continues the session. Built by
    ``sessions.chained_sessions``, so a prolific editor is spread over time
    slices rather than sent whole to one task."""
    named = edits.filter(F.col("user_name").isNotNull() & (F.col("user_name") != ""))
    local = [F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_bot")).alias("_bots"),
             F.collect_set("wiki").alias("_wikis"), F.sum(F.col("delta_bytes").cast("long")).alias("_bytes")]
    merged = [F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
              F.sum("_n").cast("long").alias("edits"), F.sum("_bots").cast("long").alias("bot_edits"),
              F.size(F.array_distinct(F.flatten(F.collect_list("_wikis")))).cast("long").alias("wikis"),
              F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("net_bytes")]
    return chained_sessions(named, ["user_name"], "event_time", gap_minutes, local, merged, slice_minutes)


def edit_rate_trend(edits: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Edits per UTC minute over the whole span, empty minutes as 0, with
    the trailing average over the last ``window_minutes`` minutes (this one
    included; minutes before the first edit count 0).

    The minute grid is a distributed range; the average is a difference of
    cumulative counts, C(m) - C(m - window), where C is a chunked running
    total and C(m - window) an equi-join on the shifted minute, so no task
    holds the whole series.
    """
    per_minute = (edits.groupBy(RF.epoch_minute("event_time").alias("m"))
                  .agg(F.count(F.lit(1)).alias("edits")))
    lo, hi = per_minute.agg(F.min("m"), F.max("m")).collect()[0]
    spark = edits.sparkSession
    if lo is None:
        return spark.createDataFrame([], "window_start timestamp, edits long, trailing_avg double")
    grid = spark.range(lo, hi + 1).withColumnRenamed("id", "m")
    filled = (grid.join(per_minute, "m", "left")
              .withColumn("edits", F.coalesce("edits", F.lit(0)).cast("long")))
    cumulative = running_total(filled, ["m"], F.floor(F.col("m") / F.lit(1440)), "edits", "_c")
    shifted = cumulative.select((F.col("m") + window_minutes).alias("m"), F.col("_c").alias("_c_before"))
    trend = (cumulative.join(shifted, "m", "left")
             .withColumn("trailing_avg", (F.col("_c") - F.coalesce("_c_before", F.lit(0))).cast("double")
                         / F.lit(float(window_minutes))))
    return trend.select(F.timestamp_seconds(F.col("m") * 60).alias("window_start"), "edits", "trailing_avg")
