"""The dashboard and API read queries over the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.catalog import read_table
from revstream.operators import reports as R
from revstream.operators import spikes
from revstream.plans import DEFAULT_AS_OF
from revstream.schemas import SPIKE_ALERT_COLS
from revstream.session import new_run_dir
from revstream.sources import versions


def edit_count_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health check: number of stored edits."""
    return R.edit_count_total(read_table(spark, tables_dir, "edit_log"))


def live_feed(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return R.live_feed(read_table(spark, tables_dir, "edit_log"), limit)


def stats_series(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 minutes: float = 30) -> DataFrame:
    return R.stats_series(read_table(spark, tables_dir, "minute_stats"), as_of, minutes)


def top_articles(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 minutes: float = 15, limit: int = 20) -> DataFrame:
    return R.top_articles(read_table(spark, tables_dir, "article_counts"), as_of, minutes, limit)


def bot_vs_human(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 minutes: float = 30) -> DataFrame:
    return R.bot_vs_human(read_table(spark, tables_dir, "minute_stats"), as_of, minutes)


def bot_share_percent(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      minutes: float = 30) -> DataFrame:
    return R.bot_share_percent(read_table(spark, tables_dir, "minute_stats"), as_of, minutes)


def actor_split(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                minutes: float = 30) -> DataFrame:
    return R.actor_split(read_table(spark, tables_dir, "minute_stats"), as_of, minutes)


def active_spikes(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return R.active_spikes(read_table(spark, tables_dir, "spike_alerts"), limit)


def language_breakdown(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       minutes: float = 30, limit: int = 15) -> DataFrame:
    return R.language_breakdown(read_table(spark, tables_dir, "edit_log"), as_of, minutes, limit)


def feed_labels(spark: SparkSession, tables_dir: str, limit: int = 30) -> DataFrame:
    return R.feed_labels(read_table(spark, tables_dir, "edit_log"), limit)


def recent_edits(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 minutes: float = 30) -> DataFrame:
    return R.recent_edits(read_table(spark, tables_dir, "edit_log"), as_of, minutes)


def top_editors(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                minutes: float = 1440, limit: int = 20) -> DataFrame:
    return R.top_editors(read_table(spark, tables_dir, "edit_log"), as_of, minutes, limit)


# Panel sizes the dashboard shows.
PANELS = {"feed": 30, "articles": 15, "spikes": 5, "languages": 10}


def snapshot_panels(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The six dashboard panels at one clock, as separate DataFrames."""
    edits = read_table(spark, tables_dir, "edit_log")
    stats = read_table(spark, tables_dir, "minute_stats")
    return {
        "live_feed": R.live_feed(edits, PANELS["feed"]),
        "stats_series": R.stats_series(stats, as_of, 30),
        "top_articles": R.top_articles(read_table(spark, tables_dir, "article_counts"), as_of, 15,
                                       PANELS["articles"]),
        "bot_vs_human": R.bot_vs_human(stats, as_of, 30),
        "active_spikes": R.active_spikes(read_table(spark, tables_dir, "spike_alerts"), PANELS["spikes"]),
        "language_breakdown": R.language_breakdown(edits, as_of, 30, PANELS["languages"]),
    }


def _panel_order(name: str) -> list[Column]:
    """How the rows of a panel follow one another."""
    return {
        "live_feed": [F.desc("event_time"), F.desc("seq")],
        "stats_series": [F.col("window_start")],
        "top_articles": [F.desc("total_edits"), F.col("title"), F.col("wiki")],
        "bot_vs_human": [F.col("total")],
        "active_spikes": [F.desc("detected_at"), F.col("title"), F.col("wiki"), F.desc("edits_in_window")],
        "language_breakdown": [F.desc("edit_count"), F.col("language")],
    }[name]


def dashboard_snapshot(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """All six panels at one clock, one row per panel row: ``panel``, the
    row's ``position`` in it from 1, and the row as JSON in ``row``, times
    with all their digits."""
    panels = snapshot_panels(spark, tables_dir, as_of)
    out = None
    for name, df in panels.items():
        fields = [RF.iso_time(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
        # A panel holds a few rows, so numbering them takes one small task.
        position = F.row_number().over(Window.orderBy(*_panel_order(name)))
        js = df.select(F.lit(name).alias("panel"), position.alias("position"),
                       F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("row"))
        out = js if out is None else out.unionByName(js)
    return out


def api_json_responses(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The health check and the six read endpoints as JSON envelopes, one
    row per endpoint: ``endpoint`` and the response ``body``."""
    edits = read_table(spark, tables_dir, "edit_log")
    stats = read_table(spark, tables_dir, "minute_stats")
    counts = read_table(spark, tables_dir, "article_counts")
    alerts = read_table(spark, tables_dir, "spike_alerts")
    desc = F.desc
    bodies = {
        "health": R.edit_count_total(edits).select(
            F.to_json(F.struct(F.lit("ok").alias("status"),
                               F.col("total_edits").alias("total_edits_stored"))).alias("body")),
        "live-feed": R.json_envelope(R.live_feed(edits, 50), "edits", [desc("event_time"), desc("seq")]),
        "stats": R.json_envelope(R.stats_series(stats, as_of, 30), "stats", [F.col("window_start")]),
        "top-articles": R.json_envelope(R.top_articles(counts, as_of, 15, 20), "articles",
                                        [desc("total_edits"), F.col("title"), F.col("wiki")],
                                        window_minutes=15),
        "bot-vs-human": R.bot_vs_human(stats, as_of, 30).select(
            F.to_json(F.struct("bot", "human", "new_pages", "total")).alias("body")),
        "spikes": R.json_envelope(R.active_spikes(alerts, 10), "spikes",
                                  [desc("detected_at"), F.col("title"), F.col("wiki"), desc("edits_in_window")]),
        "languages": R.json_envelope(R.language_breakdown(edits, as_of, 30, 15), "languages",
                                     [desc("edit_count"), F.col("language")]),
    }
    out = None
    for endpoint, body in bodies.items():
        row = body.select(F.lit(endpoint).alias("endpoint"), "body")
        out = row if out is None else out.unionByName(row)
    return out


def spike_episodes(spark: SparkSession, tables_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Repeated alerts of an article grouped into episodes split by quiet gaps."""
    return spikes.spike_episodes(read_table(spark, tables_dir, "spike_alerts"), gap_minutes)


def close_spike_alerts(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, quiet_minutes: int = 10,
                       store: str | None = None) -> DataFrame:
    """Replace a store's spike alerts by the same ones with those of past bursts
    closed, so that the alerts panel shows what still goes on; returns them.

    ``store`` is a folder for ``sources.versions``; by default a new one.
    """
    store = store or new_run_dir(spark, "close_spike_alerts")
    stored = versions.read_current(spark, store, "spike_alerts")
    alerts = read_table(spark, tables_dir, "spike_alerts") if stored is None else stored
    versions.replace_together(spark, store, {
        "spike_alerts": lambda _: spikes.close_spike_alerts(alerts.select(*SPIKE_ALERT_COLS), as_of, quiet_minutes)})
    return versions.read_current(spark, store, "spike_alerts")
