"""Report envelopes and the shape of the physical plans."""

import json
import os
import re

import pytest

from revstream.operators import reports
from revstream.plans import dashboard, edits, messages, poll


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_api_envelopes(spark, small_dir):
    bodies = {r.endpoint: json.loads(r.body) for r in dashboard.api_json_responses(spark, small_dir).collect()}
    assert set(bodies) == {"health", "live-feed", "stats", "top-articles", "bot-vs-human", "spikes", "languages"}
    assert bodies["health"]["status"] == "ok"
    assert bodies["health"]["total_edits_stored"] == dashboard.edit_count_total(spark, small_dir).collect()[0][0]
    top = [(a["title"], a["wiki"], a["total_edits"]) for a in bodies["top-articles"]["articles"]]
    want = [(r.title, r.wiki, r.total_edits) for r in dashboard.top_articles(spark, small_dir).collect()]
    assert top == want and bodies["top-articles"]["window_minutes"] == 15
    feed = bodies["live-feed"]["edits"]
    assert len(feed) == 50 and feed[0]["event_time"].endswith("+00:00")
    assert [e["seq"] for e in feed] == [r.seq for r in dashboard.live_feed(spark, small_dir).collect()]
    assert set(bodies["bot-vs-human"]) == {"bot", "human", "new_pages", "total"}


def test_snapshot_panels(spark, small_dir):
    rows = dashboard.dashboard_snapshot(spark, small_dir).collect()
    counts = {}
    for r in rows:
        counts[r.panel] = counts.get(r.panel, 0) + 1
        json.loads(r.row)
    assert counts["live_feed"] == 30 and counts["bot_vs_human"] == 1
    assert counts.get("top_articles", 0) <= 15 and counts.get("active_spikes", 0) <= 5
    assert counts.get("language_breakdown", 0) <= 10


@pytest.mark.parametrize("report,column", [
    (dashboard.top_articles, "window_start"), (dashboard.language_breakdown, "event_time"),
    (dashboard.stats_series, "window_start"), (edits.recent_top_articles, "event_time"),
    (dashboard.recent_edits, "event_time"),
])
def test_time_filters_reach_the_scan(spark, small_dir, report, column):
    text = plan_text(report(spark, small_dir))
    assert f"GreaterThanOrEqual({column}," in text


@pytest.mark.parametrize("report", [dashboard.top_articles, dashboard.language_breakdown, dashboard.live_feed,
                                    dashboard.active_spikes, dashboard.top_editors])
def test_top_k_has_no_global_sort(spark, small_dir, report):
    text = plan_text(report(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text.lower()


@pytest.mark.parametrize("report", [dashboard.top_articles, edits.edit_minute_stats, edits.running_article_count,
                                    edits.baselined_spike_alerts, messages.valid_edits, edits.dedupe_edit_log])
def test_no_python_in_the_plan(spark, small_dir, report):
    text = plan_text(report(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_reads_only_needed_columns(spark, small_dir):
    text = plan_text(dashboard.language_breakdown(spark, small_dir))
    assert "ReadSchema: struct<event_time:timestamp,language:string>" in text


@pytest.mark.parametrize("report", [edits.edit_minute_stats, edits.contested_articles, poll.merge_article_counts], ids=lambda q: q.__name__)
def test_reads_its_input_once(spark, small_dir, report):
    text = plan_text(report(spark, small_dir))
    assert len(re.findall(r"FileScan parquet .*sf0.001/", text)) == 1 and "from_json" not in text


def test_minute_statistics_shuffle_twice(spark, small_dir):
    """By editor, which must not sort the edits, and by minute."""
    text = plan_text(edits.edit_minute_stats(spark, small_dir))
    assert text.count("Exchange hashpartitioning") == 2
    before_any = text.split("Exchange hashpartitioning")[-1]
    assert "HashAggregate" in before_any and "Sort" not in before_any


def test_live_feed_reads_whole_rows_of_new_edits_only(spark, small_dir):
    text = plan_text(dashboard.live_feed(spark, small_dir))
    assert "GreaterThanOrEqual(event_time," in text
    log = spark.read.parquet(f"{small_dir}/edit_log.parquet")
    for rows in (log.limit(3), log.limit(0)):  # fewer than asked for
        assert reports.live_feed(rows, 5).count() == rows.count()


def test_trailing_prunes_date_partitions(spark, tmp_path):
    from datetime import datetime, timezone

    from revstream.sources import sinks
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "edit_log.parquet"))
    path = str(tmp_path / "edits")
    sinks.store_edits_by_date(log.drop("ingested_at"), path)
    stored = spark.read.parquet(path)
    as_of = datetime(2025, 3, 10, tzinfo=timezone.utc)
    recent = reports.language_breakdown(stored, as_of)
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2025-03-09", plan_text(recent))
    want = reports.language_breakdown(log, as_of).collect()
    assert recent.collect() == want


def test_running_total_of_responses_is_spread_by_minute(spark, small_dir, monkeypatch):
    chunks, running_total = [], poll.running_total

    def spy(df, order_cols, chunk, *args):
        minutes = df.selectExpr("date_trunc('minute', polled_at)").distinct().count()
        chunks.append((df.select(chunk).distinct().count(), minutes))
        return running_total(df, order_cols, chunk, *args)

    monkeypatch.setattr(poll, "running_total", spy)
    poll.poll_ingest_counts(spark, small_dir)
    (found, minutes), = chunks
    assert found == minutes > 2
