"""Hand-written rows for rules that the stored tables seldom exercise."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.operators import quality, reports, sessions
from revstream.plans import dashboard, messages, streams
from revstream.schemas import MINUTE_STATS
from revstream.session import new_run_dir, work_root
from revstream.streaming import poll_ingest, tables
from revstream.streaming.sources import BROKER_RECORD, FEED_LINE, POLL_RESPONSE, read_landed

NOON = datetime(2025, 3, 8, 12, tzinfo=timezone.utc)


def test_event_times(spark):
    texts = ["1741392915", "1741392915000", "1741392915\n", "2025-03-08T00:00:00Z\n", "9" * 30, "2025-03-08T00:00:00.5+01:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(F.unix_micros(RF.parse_event_time("t"))).collect()]
    assert got == [1741392915000000, 1741392915000000000, None, None, None, 1741388400500000]


def test_bot_flags(spark):
    flags = ["bot", '["bot","minor"]', '["robot"]', "robot", None, "[]", '["minor"']
    df = spark.createDataFrame([(i, f) for i, f in enumerate(flags)], "i int, f string")
    assert [r[0] for r in df.orderBy("i").select(RF.has_bot_flag("f")).collect()] == [True, True, False, True, False, False, False]


def test_envelopes_keep_nulls(spark):
    rows = spark.createDataFrame([("a", None)], "title string, spike_ratio double")
    assert json.loads(reports.json_envelope(rows, "spikes").first().body) == {"spikes": [{"title": "a", "spike_ratio": None}]}


def test_snapshot_has_order_and_full_times(spark, small_dir):
    rows = dashboard.dashboard_snapshot(spark, small_dir).where("panel = 'live_feed'").orderBy("position").collect()
    shown = [json.loads(r.row)["event_time"] for r in rows]
    want = dashboard.live_feed(spark, small_dir, dashboard.PANELS["feed"]).orderBy(F.desc("event_time"), F.desc("seq")).select(RF.iso_time("event_time")).collect()
    assert [r.position for r in rows] == list(range(1, len(want) + 1)) and shown == [r[0] for r in want]


def test_conformed_and_rejected_edits_are_stored_apart(spark, small_dir):
    got = messages.conform_edits(spark, small_dir)
    assert got.count() == spark.read.parquet(f"{small_dir}/edit_messages.parquet").count()
    assert got.where("accepted = (reason is not null)").count() == 0 and got.where("not accepted").count() > 0


STREAMS = [streams.stream_edit_ingest, streams.stream_batch_article_counts, streams.stream_batch_spike_alerts, streams.change_feed_ingest,
           streams.stream_minute_stats, streams.poll_ingest_edits, streams.stream_poll_article_counts,
           streams.stream_dedupe_changes]


@pytest.fixture(scope="module")
def folders(spark, small_dir):
    """The raw tables as folders of several files, and as tables without rows."""
    split, empty = new_run_dir(spark, "split"), new_run_dir(spark, "empty")
    for name, schema in (("edit_messages", BROKER_RECORD), ("change_feed", FEED_LINE), ("poll_responses", POLL_RESPONSE)):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{split}/{name}.parquet")
        spark.createDataFrame([], schema).repartition(1).write.parquet(f"{empty}/{name}.parquet")
    return split, empty


@pytest.mark.parametrize("query", STREAMS, ids=lambda q: q.__name__)
def test_streams_read_whole_tables(spark, small_dir, folders, query):
    cols = [c for c in query(spark, folders[1]).columns if c not in ("ingested_at", "detected_at")]
    assert query(spark, folders[1]).count() == 0
    one, many = query(spark, small_dir).select(*cols), query(spark, folders[0]).select(*cols)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_a_change_is_remembered_for_good(spark):
    folder = new_run_dir(spark, "polls")
    body = json.dumps({"query": {"recentchanges": [{"type": "edit", "title": "T", "timestamp": "2025-03-08T11:59:00Z"}]}})
    rows = [(i, "en", NOON + timedelta(hours=100 * i), 200, body) for i in range(2)]
    target = new_run_dir(spark, "poll_job")
    for row in rows:
        spark.createDataFrame([row], POLL_RESPONSE).coalesce(1).write.mode("append").parquet(f"{folder}/poll_responses.parquet")
        stream = read_landed(spark, f"{folder}/poll_responses.parquet", POLL_RESPONSE)
        poll_ingest.start_poll_ingest(stream, target, trigger={"availableNow": True}).awaitTermination()
    assert [r.response_id for r in poll_ingest.read_stored(spark, target, poll_ingest.EDITS).collect()] == [0]


def test_late_records_add_only_their_own_hour(spark):
    touched = spark.createDataFrame([(NOON,), (NOON + timedelta(minutes=61),), (NOON - timedelta(hours=6),)], "_minute timestamp")
    noon = int(NOON.timestamp()) // 3600
    assert tables.touched_hours(touched, "_minute") == [noon - 6, noon, noon + 1]


def test_work_folder(spark):
    root = work_root(spark)
    assert root == work_root(spark) and new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_minute_stats_schema(spark, folders):
    assert streams.stream_minute_stats(spark, folders[1]).schema == MINUTE_STATS


def test_returning_editors(spark):
    # Made-up editors: A edits on three days with a gap, B once, besides a bot and an edit without a name.
    rows = [("w", "A", 0, False), ("w", "A", 0, False), ("w", "A", 1, False), ("w", "A", 3, False), ("w", "B", 1, False),
            ("w", "bot", 1, True), ("w", "", 1, False), ("w", None, 1, False), ("v", "A", 1, False)]
    edits = spark.createDataFrame([(w, u, NOON + timedelta(days=d), b) for w, u, d, b in rows],
                                  "wiki string, user_name string, event_time timestamp, is_bot boolean")
    got = {(r.wiki, r.edit_date.day): tuple(r)[2:] for r in sessions.returning_editors(edits).collect()}
    assert got == {("w", 8): (1, 1, 0), ("w", 9): (2, 1, 1), ("w", 11): (1, 0, 0), ("v", 9): (1, 1, 0)}


def test_stored_key_violations(spark):
    rows = [(NOON, "a", "w", 1), (NOON, "a", "w", 1), (NOON, "b", "w", 1), (NOON, "b", "w", None), (NOON, "b", "w", None), (NOON, "c", "w", 1)]
    counts = spark.createDataFrame(rows, "window_start timestamp, title string, wiki string, edits int")
    found = quality.stored_key_violations({"counts": (counts, ["window_start", "title", "wiki"])})
    assert sorted((r.title, r.stored_rows, r.versions) for r in found.collect()) == [("a", 2, 1), ("b", 3, 2)]
