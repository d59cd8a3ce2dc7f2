"""Reports without reference SQL, checked on the tables with nulls, repeated
rows and repeated keys: exact round trips, brute-force recounts, or the
stated error bounds."""

import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revstream import functions as RF
from revstream.catalog import read_table
from revstream.plans import edits, messages, streams
from revstream.schemas import EDIT_FIELDS
from revstream.sources import edit_messages as EM


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_encoded_messages_decode_to_the_stored_values(spark, odd):
    encoded = edits.encode_edit_messages(spark, odd)
    for value in [r.value for r in encoded.limit(200).collect()]:
        assert sorted(json.loads(value)) == sorted(EDIT_FIELDS)
    decoded = EM.parse_edit_times(EM.decode_edit_messages(encoded.withColumn("value", F.col("value").cast("binary")),
                                                          keep=("seq",)))
    stored = read_table(spark, odd, "edit_log").select("seq", *EDIT_FIELDS)
    assert multiset(decoded.select("seq", *EDIT_FIELDS)) == multiset(stored)


def test_store_by_date_round_trip(spark, odd):
    written = edits.store_edits_by_date(spark, odd)
    stored = read_table(spark, odd, "edit_log")
    cols = ["seq", *EDIT_FIELDS]
    assert multiset(written.select(*cols)) == multiset(stored.select(*cols))
    assert written.filter(F.col("event_date") != RF.utc_date("event_time")).count() == 0


def test_stream_ingest_stores_exactly_the_valid_records(spark, odd):
    stored = streams.stream_edit_ingest(spark, odd).drop("ingested_at")
    valid = EM.with_flag_defaults(messages.valid_edits(spark, odd)).select(*stored.columns)
    assert multiset(stored) == multiset(valid)


def test_stream_batch_counts_cover_every_stored_edit(spark, odd):
    counts = streams.stream_batch_article_counts(spark, odd)
    valid = EM.with_flag_defaults(messages.valid_edits(spark, odd))
    assert counts.agg(F.sum("edit_count")).collect()[0][0] == valid.count()
    assert counts.filter(F.col("is_spike") != (F.col("edit_count") > 10)).count() == 0
    alerts = streams.stream_batch_spike_alerts(spark, odd)
    assert alerts.count() == counts.filter("is_spike").count()


def test_approximate_reports_within_bounds(spark, odd):
    log = read_table(spark, odd, "edit_log").select("event_time", "ingested_at", "title", "wiki", "user_name") \
        .collect()
    n = len(log)
    true = Counter((r.title, r.wiki) for r in log)
    got = {(r.title, r.wiki): r.approx_edits for r in edits.approx_top_articles(spark, odd).collect()}
    s = 0.001
    assert all(k in got for k, c in true.items() if c > s * n)
    assert all(true[k] >= s * n / 2 and true[k] - s * n / 2 <= a <= true[k] for k, a in got.items())

    editors = defaultdict(set)
    for r in log:
        if r.user_name is not None:
            editors[r.event_time.replace(second=0, microsecond=0)].add(r.user_name)
    approx = edits.approx_unique_editors_per_minute(spark, odd).collect()
    errors = [abs(r.approx_editors - len(editors[r.window_start])) / max(len(editors[r.window_start]), 1)
              for r in approx]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    lags = defaultdict(list)
    for r in read_table(spark, odd, "edit_log").select(
            "wiki", ((F.unix_micros("ingested_at") - F.unix_micros("event_time")) / 1e6).alias("lag")).collect():
        lags[r.wiki].append(r.lag)
    for q in edits.ingest_lag_quantiles(spark, odd).collect():
        values = sorted(lags[q.wiki])
        assert q.edits == len(values)
        tol = max(1, 0.01 * len(values))
        for p, v in ((0.5, q.p50), (0.95, q.p95), (0.99, q.p99)):
            rank = math.ceil(p * len(values) - 1e-9)
            assert any(abs(i + 1 - rank) <= tol and abs(values[i] - v) < 1e-6 for i in range(len(values)))
