"""The dashboard's read queries over the stored tables.

Time filters compare with a literal cutoff, so Parquet readers skip row
groups by their statistics; every top-k is an ``orderBy().limit()``, which
Spark runs as a per-partition top-k and a merge, never a global sort.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revstream import functions as RF

FEED_COLS = ("seq", "event_time", "title", "wiki", "language", "user_name",
             "is_bot", "is_new_page", "delta_bytes", "comment")
SERIES_COLS = ("window_start", "total_edits", "bot_edits", "human_edits", "new_pages", "unique_editors")
ALERT_PANEL_COLS = ("detected_at", "title", "wiki", "edits_in_window", "spike_ratio", "is_active")


def cutoff(as_of: datetime, minutes: float) -> Column:
    return F.lit(as_of - timedelta(minutes=minutes)).cast("timestamp")


# Date partition columns of stored tables, by the time column they derive from.
DATE_PARTITIONS = {"event_time": "event_date", "window_start": "part_date"}


def trailing(df: DataFrame, time_col: str, as_of: datetime, minutes: float) -> DataFrame:
    """Rows with ``time_col >= as_of - minutes``: inclusive at the cutoff and
    with no upper bound, so rows stamped after ``as_of`` stay in.

    When the table is partitioned by the UTC date of ``time_col``, the same
    cutoff is also stated on the date column, which Catalyst does not derive
    from the timestamp filter, so whole date partitions are pruned.
    """
    kept = df.filter(F.col(time_col) >= cutoff(as_of, minutes))
    date_col = DATE_PARTITIONS.get(time_col)
    if date_col in df.columns:
        start = (as_of - timedelta(minutes=minutes)).astimezone(timezone.utc).date()
        kept = kept.filter(F.col(date_col) >= F.lit(start))
    return kept


def live_feed(edits: DataFrame, limit: int = 50) -> DataFrame:
    """Newest edits by event_time, then seq, both descending.

    The oldest time to show is found first, from the times and seqs alone, so
    the other columns are read only where newer edits are stored.
    """
    newest = [F.col("event_time").desc(), F.col("seq").desc()]
    oldest = edits.select("event_time", "seq").orderBy(*newest).limit(limit).agg(F.min(F.struct("event_time")).alias("oldest"))
    at = oldest.select(F.unix_micros("oldest.event_time")).first()[0]
    recent = edits if at is None else edits.where(F.col("event_time") >= F.timestamp_micros(F.lit(at)))
    return recent.select(*FEED_COLS).orderBy(*newest).limit(limit)


def stats_series(stats: DataFrame, as_of: datetime, minutes: float = 30) -> DataFrame:
    """Stored minute rows of the trailing window, oldest first, as stored."""
    return trailing(stats, "window_start", as_of, minutes).select(*SERIES_COLS).orderBy("window_start")


def top_articles(counts: DataFrame, as_of: datetime, minutes: float = 15, limit: int = 20) -> DataFrame:
    """Sum of stored partial counts per article since the cutoff, with any
    stored spike flag; the first ``limit`` by total, then title, then wiki."""
    recent = trailing(counts, "window_start", as_of, minutes)
    return (recent.groupBy("title", "wiki")
            .agg(F.sum("edit_count").cast("long").alias("total_edits"), F.bool_or("is_spike").alias("is_spike"))
            .orderBy(F.col("total_edits").desc(), "title", "wiki").limit(limit))


def bot_vs_human(stats: DataFrame, as_of: datetime, minutes: float = 30) -> DataFrame:
    """One row of sums over the minute rows since the cutoff; zeros, not
    nulls, when none qualify."""
    recent = trailing(stats, "window_start", as_of, minutes)
    s = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return recent.agg(s("bot_edits").alias("bot"), s("human_edits").alias("human"),
                      s("new_pages").alias("new_pages"), s("total_edits").alias("total"))


def bot_share_percent(stats: DataFrame, as_of: datetime, minutes: float = 30) -> DataFrame:
    """Bot and total edits since the cutoff and the whole bot percent."""
    totals = bot_vs_human(stats, as_of, minutes)
    return totals.select("bot", "total", RF.bot_percent("bot", "total").alias("bot_percent"))


def actor_split(stats: DataFrame, as_of: datetime, minutes: float = 30) -> DataFrame:
    """The human and bot totals as two (name, value) rows."""
    totals = bot_vs_human(stats, as_of, minutes)
    pairs = F.array(F.struct(F.lit("Human").alias("name"), F.col("human").alias("value")),
                    F.struct(F.lit("Bot").alias("name"), F.col("bot").alias("value")))
    return totals.select(F.inline(pairs))


def active_spikes(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Newest active alerts: detected_at descending, then title and wiki,
    then edits_in_window descending."""
    return (alerts.filter("is_active").select(*ALERT_PANEL_COLS)
            .orderBy(F.col("detected_at").desc(), "title", "wiki", F.col("edits_in_window").desc())
            .limit(limit))


def language_breakdown(edits: DataFrame, as_of: datetime, minutes: float = 30, limit: int = 15) -> DataFrame:
    """Edits per language since the cutoff; the first ``limit`` by count,
    then language."""
    recent = trailing(edits, "event_time", as_of, minutes)
    return (recent.groupBy("language").agg(F.count(F.lit(1)).alias("edit_count"))
            .orderBy(F.col("edit_count").desc(), "language").limit(limit))


def feed_labels(edits: DataFrame, limit: int = 30) -> DataFrame:
    """Display labels of the live feed's rows."""
    return live_feed(edits, limit).select(
        "seq", RF.time_of_day("event_time").alias("time_label"),
        RF.actor_label("is_bot").alias("actor_label"),
        RF.delta_label("delta_bytes").alias("delta_label"),
        RF.new_page_label("is_new_page").alias("new_label"))


def recent_edits(edits: DataFrame, as_of: datetime, minutes: float = 30) -> DataFrame:
    return trailing(edits, "event_time", as_of, minutes).select("seq", "event_time")


def edit_count_total(edits: DataFrame) -> DataFrame:
    return edits.agg(F.count(F.lit(1)).alias("total_edits"))


def top_editors(edits: DataFrame, as_of: datetime, minutes: float = 1440, limit: int = 20) -> DataFrame:
    """Most active named editors since the cutoff, with bot edits and the
    number of distinct wikis."""
    recent = trailing(edits, "event_time", as_of, minutes).filter(
        F.col("user_name").isNotNull() & (F.col("user_name") != ""))
    return (recent.groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("edits"), F.count_if(F.col("is_bot")).alias("bot_edits"),
                 F.count_distinct("wiki").alias("wikis"))
            .orderBy(F.col("edits").desc(), "user_name").limit(limit))


def json_envelope(rows: DataFrame, key: str, order: list[Column] | None = None, **extra) -> DataFrame:
    """Wrap a bounded result as one JSON document ``{key: [rows...], **extra}``.

    Times are rendered as ISO-8601 with offset and rows keep ``order``. Only
    for results already cut to a few rows (a top-k or a one-row total): the
    rows are gathered into one document.
    """
    types = dict(rows.dtypes)
    rendered = [RF.iso_time(c).alias(c) if types[c] == "timestamp" else F.col(c) for c in rows.columns]
    rank = F.row_number().over(Window.orderBy(*order)) if order else F.lit(0)
    numbered = rows.select(rank.alias("_rank"), F.struct(*rendered).alias("_row"))
    gathered = numbered.agg(F.sort_array(F.collect_list(F.struct("_rank", "_row"))).alias("_items"))
    fields = [F.transform("_items", lambda x: x["_row"]).alias(key)]
    fields += [F.lit(v).alias(k) for k, v in extra.items()]
    return gathered.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("body"))
