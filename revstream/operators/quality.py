"""Checks and repairs on the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.schemas import EDIT_FIELDS


def dedupe_edit_log(edits: DataFrame) -> DataFrame:
    """Drop re-inserted copies: rows equal on the 11 edit fields (nulls
    equal) keep only the row with the lowest seq. The buffers are fixed-width
    (a min and a min_by over seq), so this is a hash aggregation that
    combines partially: a much-copied edit costs one row per map task."""
    return (edits.groupBy(*EDIT_FIELDS)
            .agg(F.min("seq").alias("seq"), F.min_by("ingested_at", "seq").alias("ingested_at"))
            .select("seq", "event_time", "ingested_at", *[c for c in EDIT_FIELDS if c != "event_time"]))


def reconcile_minute_stats(stats: DataFrame, edits: DataFrame) -> DataFrame:
    """Minutes where stored totals, bot or human counts differ from a
    recount of the edits. Both sides are reduced to one row per minute
    before the full outer join."""
    stored = (stats.groupBy("window_start")
              .agg(F.sum("total_edits").cast("long").alias("stored_total"),
                   F.sum("bot_edits").cast("long").alias("stored_bot"),
                   F.sum("human_edits").cast("long").alias("stored_human")))
    recount = (edits.groupBy(RF.minute_floor("event_time").alias("window_start"))
               .agg(F.count(F.lit(1)).alias("recount_total"),
                    F.count_if(F.col("is_bot")).alias("recount_bot"),
                    F.count_if(~F.col("is_bot")).alias("recount_human")))
    both = stored.join(recount, "window_start", "full")
    cols = ["stored_total", "recount_total", "stored_bot", "recount_bot", "stored_human", "recount_human"]
    filled = both.select("window_start", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])
    return filled.filter((F.col("stored_total") != F.col("recount_total"))
                         | (F.col("stored_bot") != F.col("recount_bot"))
                         | (F.col("stored_human") != F.col("recount_human")))


def lag_seconds(edits: DataFrame) -> F.Column:
    return (F.unix_micros("ingested_at") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)


def late_edit_share(edits: DataFrame, threshold_minutes: float = 5) -> DataFrame:
    """Per wiki: edits, those ingested more than ``threshold_minutes`` after
    their event time, the late share and the largest lag in seconds."""
    lag = lag_seconds(edits)
    return (edits.groupBy("wiki")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.count_if(lag > F.lit(threshold_minutes * 60.0)).alias("late_edits"),
                 F.max(lag).alias("max_lag_seconds"))
            .select("wiki", "edits", "late_edits",
                    (F.col("late_edits") / F.col("edits")).alias("late_share"), "max_lag_seconds"))


def ingest_lag_quantiles(edits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per wiki: approximate 50th, 95th and 99th percentiles of the
    ingestion lag in seconds (a mergeable quantile sketch with relative rank
    error 1/accuracy), with the exact row count."""
    q = F.percentile_approx(lag_seconds(edits), [0.5, 0.95, 0.99], accuracy)
    return (edits.groupBy("wiki").agg(F.count(F.lit(1)).alias("edits"), q.alias("q"))
            .select("wiki", "edits", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def stored_key_violations(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values that several rows of a stored table share. ``tables`` maps
    a name to a table and its key columns, the time first. ``versions`` counts
    the different rows of a key: 1 means exact copies only. Rows are first
    reduced to distinct ones with their count, so a much-repeated key stays small."""
    found = []
    for name, (table, key) in tables.items():
        rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_rows"))
        keys = rows.groupBy(*key).agg(F.sum("_rows").alias("stored_rows"), F.count(F.lit(1)).alias("versions"))
        text = [(F.col(c) if c in key else F.lit(None).cast("string")).alias(c) for c in ("title", "wiki")]
        found.append(keys.where("stored_rows > 1").select(
            F.lit(name).alias("table_name"), F.col(key[0]).alias("key_time"), *text, "stored_rows", "versions"))
    return reduce(DataFrame.unionByName, found)
