"""Spike detection: per-batch alerts, baselines, running counts, episodes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.operators.running import running_total
from revstream.operators.sessions import chained_sessions
from revstream.operators.rollups import ARTICLE, BATCH_SECONDS, MINUTE_SPIKE_AT, batch_article_counts

# Width of the order-value ranges a running count is split into, so that one
# hot article-minute never lands in a single window partition.
RUNNING_CHUNK = 1 << 20


def alerts_from_batch_counts(counts: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """One active alert per flagged article and bucket, detected at the end
    of the bucket; no baseline or ratio."""
    return (counts.filter("is_spike").select(
        (F.col("bucket_start") + F.make_dt_interval(secs=F.lit(seconds))).alias("detected_at"),
        *ARTICLE,
        F.col("edit_count").alias("edits_in_window"),
        F.lit(None).cast("double").alias("baseline_avg"),
        F.lit(None).cast("double").alias("spike_ratio"),
        F.lit(True).alias("is_active")))


def batch_spike_alerts(edits: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Alerts for articles with more than 10 edits in a 10-second bucket."""
    return alerts_from_batch_counts(batch_article_counts(edits, seconds), seconds)


def spike_baseline(minute_counts: DataFrame, lookback: int = 30) -> DataFrame:
    """Per article-minute: the article's average edits per minute over the
    ``lookback`` minutes before (empty minutes count 0) and the ratio to it.

    A range frame over epoch minutes, partitioned by article and day (or by
    chunks of ``lookback`` minutes when longer): each row also appears as
    context in the next chunk when it lies within the look-back of that
    chunk's start, so every frame is complete while a window partition holds
    at most one chunk of an article's minutes plus the look-back.
    """
    width = max(1440, lookback)
    m = RF.epoch_minute("window_start")
    rows = minute_counts.select("window_start", *ARTICLE, "edit_count", m.alias("_m"))
    own = rows.withColumn("_chunk", F.floor(F.col("_m") / width)).withColumn("_own", F.lit(True))
    context = (rows.filter(F.pmod(F.col("_m"), F.lit(width)) >= width - lookback)
               .withColumn("_chunk", F.floor(F.col("_m") / width) + 1).withColumn("_own", F.lit(False)))
    w = Window.partitionBy(*ARTICLE, "_chunk").orderBy("_m").rangeBetween(-lookback, -1)
    baseline = F.coalesce(F.sum("edit_count").over(w), F.lit(0)).cast("double") / F.lit(float(lookback))
    return (own.unionByName(context).withColumn("baseline_avg", baseline).filter("_own")
            .select("window_start", *ARTICLE, "edit_count", "baseline_avg")
            .withColumn("spike_ratio", F.try_divide(F.col("edit_count").cast("double"),
                                                    F.nullif("baseline_avg", F.lit(0.0)))))


def baselined_spike_alerts(edits: DataFrame, lookback_minutes: int = 30,
                           seconds: int = BATCH_SECONDS) -> DataFrame:
    """Batch alerts with baseline_avg = the article's edits in the
    ``lookback_minutes`` before the bucket, divided by ``lookback_minutes``,
    and spike_ratio = edits_in_window / baseline_avg (null when 0).

    The look-back is a range join done as an equi-join on time blocks as
    wide as the look-back: an alert's range [start - L, start) meets at most
    two blocks, so each alert is paired with the article's buckets of two
    blocks and the exact range is a filter. Only alerts get a baseline, and
    no task holds more than one article-block of buckets.
    """
    span = lookback_minutes * 60
    counts = batch_article_counts(edits, seconds).select(
        "bucket_start", *ARTICLE, "edit_count", "is_spike", F.unix_seconds("bucket_start").alias("_sec"))
    alerts = counts.filter("is_spike").select("bucket_start", *ARTICLE, "edit_count", "_sec")
    first_blk = F.floor((F.col("_sec") - span) / span).cast("long")
    probes = alerts.select("bucket_start", *ARTICLE, "edit_count", "_sec",
                           F.explode(F.array(first_blk, first_blk + 1)).alias("_blk"))
    history = counts.select(*ARTICLE, F.col("_sec").alias("_hsec"), F.col("edit_count").alias("_hn"),
                            F.floor(F.col("_sec") / span).cast("long").alias("_blk"))
    in_range = (F.col("_hsec") >= F.col("_sec") - span) & (F.col("_hsec") < F.col("_sec"))
    with_base = (probes.join(history, [*ARTICLE, "_blk"], "left")
                 .groupBy("bucket_start", *ARTICLE, "edit_count")
                 .agg(F.coalesce(F.sum(F.when(in_range, F.col("_hn"))), F.lit(0)).alias("_before"))
                 .withColumn("baseline_avg", F.col("_before").cast("double") / F.lit(float(lookback_minutes))))
    return with_base.select(
        (F.col("bucket_start") + F.make_dt_interval(secs=F.lit(seconds))).alias("detected_at"),
        *ARTICLE,
        F.col("edit_count").alias("edits_in_window"),
        "baseline_avg",
        F.try_divide(F.col("edit_count").cast("double"), F.nullif("baseline_avg", F.lit(0.0))).alias("spike_ratio"),
        F.lit(True).alias("is_active"))


def running_count(df: DataFrame, partition_cols, order_cols, chunk: F.Column,
                  name: str = "running_count") -> DataFrame:
    """1-based position of each row within ``partition_cols`` by
    ``order_cols`` (order values unique within a partition).

    Skew-safe: ``chunk`` (rising with the order) splits a partition into
    ranges; see ``running.running_total``. No window partition exceeds one
    chunk, so one hot article-minute never lands whole in one task.
    """
    return running_total(df, order_cols, chunk, None, name, partition_cols)


def running_article_count(edits: DataFrame, chunk_size: int = RUNNING_CHUNK) -> DataFrame:
    """Each edit's position among edits to its article in its UTC minute, in
    ``seq`` order; copies are separate edits."""
    keyed = edits.select("seq", *ARTICLE, RF.minute_floor("event_time").alias("_minute"))
    chunk = F.floor(F.col("seq") / F.lit(chunk_size)).cast("long")
    return (running_count(keyed, [*ARTICLE, "_minute"], ["seq"], chunk)
            .select("seq", "running_count"))


def polled_spike_alerts(kept: DataFrame, spike_at: int = MINUTE_SPIKE_AT,
                        prior: DataFrame | None = None) -> DataFrame:
    """Poll-path alerts from kept changes (with response_id, position and
    event_time = poll time).

    Running counts per article and minute rise by one per kept change in
    (poll time, response, position) order, so within one response they are
    consecutive: a response that brings k changes after ``before`` earlier
    ones alerts when before + k >= 5, holding max(before + 1, 5). The window
    runs over per-response counts, bounded by the responses in one minute.
    ``prior`` (window_start, title, wiki, prior_count) adds changes kept by
    earlier batches. When two responses share a poll time, the lower
    response_id wins.
    """
    per_response = (kept.groupBy("response_id", "event_time", *ARTICLE)
                    .agg(F.count(F.lit(1)).alias("k"))
                    .withColumn("_minute", RF.minute_floor("event_time")))
    w = (Window.partitionBy(*ARTICLE, "_minute").orderBy("event_time", "response_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    ran = per_response.withColumn("before", F.coalesce(F.sum("k").over(w), F.lit(0)))
    if prior is not None:
        ran = (ran.join(prior.withColumnRenamed("window_start", "_minute"), [*ARTICLE, "_minute"], "left")
               .withColumn("before", F.col("before") + F.coalesce("prior_count", F.lit(0))))
    alerts = (ran.filter(F.col("before") + F.col("k") >= spike_at)
              .withColumn("edits_in_window", F.greatest(F.col("before") + 1, F.lit(spike_at)).cast("long")))
    return (alerts.groupBy(F.col("event_time").alias("detected_at"), *ARTICLE)
            .agg(F.min("response_id").alias("response_id"),
                 F.min_by("edits_in_window", "response_id").alias("edits_in_window"))
            .select("detected_at", *ARTICLE, "edits_in_window",
                    F.lit(None).cast("double").alias("baseline_avg"),
                    F.lit(1.0).alias("spike_ratio"), F.lit(True).alias("is_active"), "response_id"))


def spike_episodes(alerts: DataFrame, gap_minutes: int = 10, slice_minutes: int = 24 * 60) -> DataFrame:
    """Active alerts of an article grouped into episodes: a new episode
    starts when more than ``gap_minutes`` passed since the previous alert
    (exactly the gap continues it). Built by ``sessions.chained_sessions``
    over day slices, so an article that alerts all the time is spread over
    its days."""
    active = alerts.filter("is_active")
    local = [F.count(F.lit(1)).alias("_n"), F.max("edits_in_window").alias("_peak")]
    merged = [F.min("_start").alias("started_at"), F.max("_end").alias("ended_at"),
              F.sum("_n").cast("long").alias("alerts"), F.max("_peak").alias("peak_edits")]
    return chained_sessions(active, ARTICLE, "detected_at", gap_minutes, local, merged, slice_minutes)


def close_spike_alerts(alerts: DataFrame, as_of: datetime, quiet_minutes: int = 10) -> DataFrame:
    """The alerts, those of bursts that are over by ``as_of`` no longer active.

    A burst is over once its article went longer than ``quiet_minutes``
    without an alert, stored as active or not. So all alerts before the
    article's latest burst are closed, and those of the latest too if it ended
    that long ago. Alerts after ``as_of`` neither change nor count.
    """
    now = F.lit(as_of).cast("timestamp")
    bursts = spike_episodes(alerts.where(F.col("detected_at") <= now).withColumn("is_active", F.lit(True)), quiet_minutes)
    latest = bursts.groupBy(*ARTICLE).agg(F.max("started_at").alias("_start"), F.max("ended_at").alias("_end"))
    over = (F.col("detected_at") <= now) & ((F.col("detected_at") < F.col("_start")) | (F.col("_end") < now - F.make_dt_interval(mins=F.lit(quiet_minutes))))
    return (alerts.join(latest, list(ARTICLE), "left")
            .withColumn("is_active", F.col("is_active") & ~F.coalesce(over, F.lit(False))).select(*alerts.columns))
