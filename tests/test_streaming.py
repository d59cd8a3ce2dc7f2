"""The ingest jobs over hand-built streams split into several micro-batches."""

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from revstream.operators import rollups
from revstream.streaming import dedupe, edit_ingest, minute_stats, poll_ingest
from revstream.streaming.sources import BROKER_RECORD, POLL_RESPONSE, read_landed
from revstream.streaming.tables import read_keyed

T0 = datetime(2025, 3, 8, 0, 0, 0)
ONCE = {"availableNow": True}
IDS, ORDER = ("partition", "offset"), ("timestamp", "partition", "offset")


def land(spark, folder, batches, schema):
    """Write each batch as its own file, in order (made-up records)."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        out = f"{folder}/_stage{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                dst = f"{folder}/batch-{i:03d}.parquet"
                os.rename(f"{out}/{name}", dst)
                os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def message(offset, seconds, title, user="u", bot=False, wiki="enwiki"):
    value = {"event_time": (T0 + timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ"), "title": title,
             "wiki": wiki, "language": wiki.replace("wiki", "") or "en", "user_name": user, "is_bot": bot,
             "is_new_page": False, "delta_bytes": 1, "comment": "", "server_url": None, "namespace": 0}
    return (0, offset, T0 + timedelta(seconds=seconds, milliseconds=5), json.dumps(value).encode())


def test_stream_path_batches(spark, tmp_path):
    b1 = [message(i, 1 + i * 0.2, "Six") for i in range(6)] + [message(6, 30, "One", user="a")]
    b2 = [message(7 + i, 3 + i * 0.2, "Six") for i in range(6)] + [message(13, 40, "One", user="a")]
    # The last record is made up and cut short on purpose.
    b3 = [message(14 + i, 70 + i * 0.2, "Eleven") for i in range(11)] + [(0, 25, T0, b'{"event_time": "2025')]
    land(spark, str(tmp_path / "in"), [b1, b2, b3], BROKER_RECORD)
    target = str(tmp_path / "job")
    records = read_landed(spark, str(tmp_path / "in"), BROKER_RECORD, files_per_batch=1)
    edit_ingest.start_edit_ingest(edit_ingest.valid_message_edits(records), target, IDS, ORDER,
                                  trigger=ONCE).awaitTermination()
    stored = edit_ingest.read_stored(spark, target, "edits")
    assert stored.count() == 25 and stored.select(*IDS).distinct().count() == 25
    stats = {r.window_start: r for r in read_keyed(spark, f"{target}/minute_stats").collect()}
    assert len(stats) == 2
    assert (stats[T0].total_edits, stats[T0].unique_editors) == (14, 2)
    alerts = edit_ingest.read_stored(spark, target, "spike_alerts").collect()
    assert [(a.title, a.edits_in_window) for a in alerts] == [("Eleven", 11)]
    counts = edit_ingest.read_stored(spark, target, "article_counts")
    assert counts.filter("title = 'Six'").count() == 2


def test_replayed_batch_changes_nothing(spark, tmp_path):
    rows = [message(i, i * 3, "A" if i % 2 else "B") for i in range(30)]
    batch = edit_ingest.valid_message_edits(spark.createDataFrame(rows, BROKER_RECORD))
    target = str(tmp_path / "job")
    writer = edit_ingest.edit_batch_writer(target, IDS, ORDER)
    writer(batch, 0)

    def snapshot():
        return {t: sorted(tuple(r) for r in edit_ingest.read_stored(spark, target, t)
                          .drop("ingested_at", "detected_at").collect())
                for t in ("edits", "article_counts", "spike_alerts", "minute_stats")}
    first = snapshot()
    writer(batch, 0)
    assert snapshot() == first


def test_touched_minutes_take_a_batch_from_memory_and_the_others_from_the_store(spark, tmp_path):
    def valid(*rows):
        return edit_ingest.valid_message_edits(spark.createDataFrame(rows, BROKER_RECORD))

    def stats():
        return {r.window_start: (r.total_edits, r.unique_editors) for r in read_keyed(spark, f"{target}/minute_stats").collect()}
    target = str(tmp_path / "job")
    edit_ingest.edit_batch_writer(target, IDS, ORDER)(valid(message(0, 5, "A", "x"), message(1, 65, "A", "x")), 0)
    second = valid(message(2, 10, "B", "y"), message(3, 130, "B", "y"))
    want = {T0: (2, 2), T0 + timedelta(minutes=1): (1, 1), T0 + timedelta(minutes=2): (1, 1)}
    edit_ingest.refresh_minutes(spark, second, target, 1, ORDER)
    assert stats() == want  # the batch isn't stored yet, so its edits can only come from itself
    edit_ingest.store_batch_edits(second, target, 1, IDS, ["timestamp"])
    edit_ingest.refresh_minutes(spark, second.unionByName(second.limit(1).withColumn("event_time", F.lit(None).cast("timestamp"))), target, 1, ORDER)
    assert stats() == want


def test_streaming_minute_stats_equal_batch(spark, tmp_path):
    batches = [[message(10 * b + i, 50 * b + 7 * i, f"T{i % 3}", user=f"u{i % 4}", bot=i % 5 == 0)
                for i in range(10)] for b in range(4)]
    batches[3].append(message(99, 5, "Late", user="late"))
    land(spark, str(tmp_path / "in"), batches, BROKER_RECORD)
    target = str(tmp_path / "job")
    records = read_landed(spark, str(tmp_path / "in"), BROKER_RECORD, files_per_batch=1)
    valid = edit_ingest.valid_message_edits(records)
    minute_stats.start_minute_stats(valid, target, ORDER, trigger=ONCE).awaitTermination()
    streamed = sorted(tuple(r) for r in read_keyed(spark, f"{target}/minute_stats").collect())
    every = [r for b in batches for r in b]
    static = edit_ingest.valid_message_edits(spark.createDataFrame(every, BROKER_RECORD))
    batch = sorted(tuple(r) for r in rollups.minute_stats(static, ORDER).collect())
    assert streamed == batch


def response(rid, seconds, changes, language="en"):
    body = {"batchcomplete": "", "query": {"recentchanges": [
        {"type": "edit", "title": t, "user": "u", "oldlen": 1, "newlen": 2, "comment": "", "timestamp": ts}
        for t, ts in changes]}}
    return (rid, language, T0 + timedelta(seconds=seconds), 200, json.dumps(body))


def test_poll_path_keeps_first_sighting_across_batches(spark, tmp_path):
    b1 = [response(1, 5, [("A", "t1"), ("B", "t2")]), response(2, 20, [("A", "t1"), ("A", "t3"), ("A", "t4")])]
    b2 = [response(3, 35, [("A", "t3"), ("A", "t5"), ("A", "t6"), ("A", "t7")])]
    b3 = [(4, "en", T0 + timedelta(seconds=40), 503, ""), response(5, 50, [("A", "t7"), ("A", "t8")])]
    land(spark, str(tmp_path / "in"), [b1, b2, b3], POLL_RESPONSE)
    target = str(tmp_path / "job")
    responses = read_landed(spark, str(tmp_path / "in"), POLL_RESPONSE, files_per_batch=1)
    poll_ingest.start_poll_ingest(responses, target, trigger=ONCE).awaitTermination()
    stored = poll_ingest.read_stored(spark, target, "edits")
    assert sorted((r.response_id, r.position) for r in stored.collect()) == \
        [(1, 0), (1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (5, 1)]
    counts = {(r.title, r.edit_count) for r in poll_ingest.read_stored(spark, target, "article_counts").collect()}
    assert counts == {("A", 7), ("B", 1)}
    alerts = sorted((r.detected_at, r.edits_in_window) for r in poll_ingest.read_stored(spark, target, "spike_alerts")
                    .collect())
    assert alerts == [(T0 + timedelta(seconds=35), 5), (T0 + timedelta(seconds=50), 7)]
    stats = read_keyed(spark, f"{target}/minute_stats").collect()
    assert [(r.total_edits, r.unique_editors) for r in stats] == [(8, 8)]
    assert stored.filter(F.col("event_time") != F.col("event_time")).count() == 0


def test_stream_alerts_with_stored_baseline(spark, tmp_path):
    # 10 earlier edits (no spike) in the half hour before the burst, then 11 in one batch.
    b1 = [message(i, 600 + i * 60, "Burst") for i in range(10)]
    b2 = [message(100 + i, 2400 + i, "Burst") for i in range(11)] + [message(200, 2405, "Calm")]
    land(spark, str(tmp_path / "in"), [b1, b2], BROKER_RECORD)
    target = str(tmp_path / "job")
    records = read_landed(spark, str(tmp_path / "in"), BROKER_RECORD, files_per_batch=1)
    edit_ingest.start_edit_ingest(edit_ingest.valid_message_edits(records), target, IDS, ORDER,
                                  trigger=ONCE, baseline_minutes=30).awaitTermination()
    alerts = edit_ingest.read_stored(spark, target, "spike_alerts").collect()
    assert [(a.title, a.edits_in_window, a.baseline_avg, a.spike_ratio) for a in alerts] == \
        [("Burst", 11, 10 / 30, 33.0)]


def test_streaming_minute_stats_with_watermark_drops_too_late_records(spark, tmp_path):
    b1 = [message(0, 600, "A", user="x"), message(1, 605, "A", user="y")]
    b2 = [message(2, 1800, "B", user="z")]
    b3 = [message(4, 1805, "B", user="z")]
    b4 = [message(3, 610, "A", user="late")]
    land(spark, str(tmp_path / "in"), [b1, b2, b3, b4], BROKER_RECORD)
    target = str(tmp_path / "job")
    records = read_landed(spark, str(tmp_path / "in"), BROKER_RECORD, files_per_batch=1)
    minute_stats.start_minute_stats(edit_ingest.valid_message_edits(records), target, ORDER,
                                    watermark="1 minute", trigger=ONCE).awaitTermination()
    got = {r.window_start: (r.total_edits, r.unique_editors) for r in read_keyed(spark, f"{target}/minute_stats")
           .collect()}
    # The record at 00:10:10 arrives after the watermark passed 00:29:00 (late
    # records are judged against the previous batch's watermark): it is dropped.
    assert got == {T0 + timedelta(minutes=10): (2, 2), T0 + timedelta(minutes=30): (2, 1)}


def test_dedupe_forgets_after_its_delay_in_any_time_zone(spark, tmp_path):
    hour = 3600
    b1 = [response(1, 0, [("A", "2025-03-07T23:59:00Z"), ("B", None), ("A", "2025-03-07T23:59:00Z")])]
    b2 = [response(2, hour, [("A", "2025-03-07T23:59:00Z"), ("B", None), ("C", "soon")]), response(3, hour + 1, [("C", "soon")])]
    b3 = [response(4, 2 * hour, [("A", "2025-03-07T23:59:00Z"), ("B", None), ("C", "soon"), ("D", "2025-03-08T01:00:00Z")])]
    land(spark, str(tmp_path / "in"), [b1, b2, b3], POLL_RESPONSE)
    responses = read_landed(spark, str(tmp_path / "in"), POLL_RESPONSE, files_per_batch=1)
    once, again = [(1, 0), (1, 1), (2, 2), (4, 3)], [(4, 0), (4, 1)]
    for zone, delay, want in (("America/Los_Angeles", "1 hour", once + again), ("UTC", "72 hours", once)):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            target = str(tmp_path / delay)
            for _ in range(2):  # the second run finds nothing new
                dedupe.start_dedupe(responses, target, delay, ONCE).awaitTermination()
            assert sorted((r.response_id, r.position) for r in dedupe.read_sightings(spark, target).collect()) == sorted(want)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
