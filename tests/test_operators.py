"""Rollups, spikes, merges and approximate aggregates on hand-built edits,
checked against the rules they implement or a brute-force recount."""

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from revstream.operators import approx, merge, quality, rollups, spikes
from revstream.sources import poll as P

T0 = datetime(2025, 3, 8, 0, 0, 0)
EDIT_DDL = ("seq long, event_time timestamp, ingested_at timestamp, title string, wiki string, language string, "
            "user_name string, is_bot boolean, is_new_page boolean, delta_bytes int, comment string, "
            "server_url string, namespace int")


def edits(spark, rows):
    """rows: (seq, seconds after T0, title, wiki, language, user, is_bot, is_new_page)."""
    full = [(s, T0 + timedelta(seconds=t), T0 + timedelta(seconds=t + 5), ti, w, la, u, b, n, 1, "", None, 0)
            for s, t, ti, w, la, u, b, n in rows]
    return spark.createDataFrame(full, EDIT_DDL)


def test_minute_stats_rules(spark):
    df = edits(spark, [
        (1, 10, "A", "enwiki", "fr", "a", False, False),
        (2, 20, "A", "enwiki", "en", "a", True, True),
        (3, 30, "B", "enwiki", "en", "", None, False),
        (4, 59.999999, "B", "dewiki", "de", None, False, False),
        (5, 60, "C", "enwiki", "en", "x", False, False),
    ])
    out = {r.window_start: r for r in rollups.minute_stats(df).collect()}
    m0 = out[T0]
    assert (m0.total_edits, m0.bot_edits, m0.human_edits, m0.new_pages, m0.unique_editors, m0.top_language) == \
        (4, 1, 2, 1, 2, "fr")
    assert out[T0 + timedelta(minutes=1)].total_edits == 1
    dom = {r.window_start: (r.top_language, r.language_edits) for r in rollups.dominant_language(df).collect()}
    assert dom[T0] == ("en", 2)


def test_minute_stats_with_nulls_and_editors_of_several_languages(spark):
    df = edits(spark, [
        (3, 1, "A", "w", "en", "a", True, False), (1, 2, "A", "w", None, "a", False, False), (2, 3, "A", "w", "de", "a", None, None),
        (4, 61, "A", "w", "en", None, False, True), (5, 61, "A", "w", "en", None, False, True), (6, 62, "A", "w", "de", "b", False, False),
        (7, 130, "timeless", "w", "fr", "c", False, False), (8, 130, "timeless", "w", "en", "c", False, False)])
    df = df.withColumn("event_time", F.when(F.col("title") == "A", F.col("event_time")))
    want = {T0: (3, 1, 1, 0, 1, None), T0 + timedelta(minutes=1): (3, 0, 3, 2, 1, "en"), None: (2, 0, 2, 0, 1, "fr")}
    for order in (("seq",), ("seq", "title")):
        found = rollups.minute_stats(df.repartition(3), order)
        assert {row.window_start: tuple(row)[1:] for row in found.collect()} == want
    assert rollups.minute_stats(df.limit(0)).collect() == []


def test_batch_counts_and_alerts_threshold(spark):
    rows = [(i, 1 + i * 0.1, "Ten", "enwiki", "en", "u", False, False) for i in range(10)]
    rows += [(100 + i, 21 + i * 0.1, "Eleven", "enwiki", "en", "u", False, False) for i in range(11)]
    rows += [(200 + i, 34 + i, "Split", "enwiki", "en", "u", False, False) for i in range(12)]
    rows += [(300, 22, "Eleven", "dewiki", "de", "u", False, False)]
    df = edits(spark, rows)
    counts = {(r.bucket_start, r.title, r.wiki): r for r in rollups.batch_article_counts(df).collect()}
    assert counts[(T0, "Ten", "enwiki")].edit_count == 10 and not counts[(T0, "Ten", "enwiki")].is_spike
    eleven = counts[(T0 + timedelta(seconds=20), "Eleven", "enwiki")]
    assert eleven.edit_count == 11 and eleven.is_spike and eleven.window_start == T0 + timedelta(seconds=21)
    alerts = spikes.batch_spike_alerts(df).collect()
    assert [(a.title, a.wiki, a.edits_in_window, a.detected_at) for a in alerts] == \
        [("Eleven", "enwiki", 11, T0 + timedelta(seconds=30))]


def test_running_count_matches_row_number_across_chunks(spark):
    rows = [(s, (s * 7) % 120, "A" if s % 3 else "B", "enwiki", "en", "u", False, False) for s in range(1, 400)]
    df = edits(spark, rows)
    got = {r.seq: r.running_count for r in spikes.running_article_count(df, chunk_size=16).collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "t", "title", "wiki", "la", "u", "b", "n"])
    pdf["m"] = pdf["t"] // 60
    pdf = pdf.sort_values("seq")
    pdf["rc"] = pdf.groupby(["title", "wiki", "m"]).cumcount() + 1
    assert got == dict(zip(pdf["seq"], pdf["rc"]))


def test_polled_alerts_three_polls_in_a_minute(spark):
    # Polls in one minute bring 3, 4 then 2 edits to one article: two alerts, holding 5 and 8.
    kept = []
    pos = 0
    for rid, n in ((1, 3), (2, 4), (3, 2)):
        for i in range(n):
            kept.append((rid, i, T0 + timedelta(seconds=10 * rid), "A", "enwiki"))
            pos += 1
    df = spark.createDataFrame(kept, "response_id long, position int, event_time timestamp, title string, wiki string")
    got = sorted((r.detected_at, r.edits_in_window, r.spike_ratio) for r in spikes.polled_spike_alerts(df).collect())
    assert got == [(T0 + timedelta(seconds=20), 5, 1.0), (T0 + timedelta(seconds=30), 8, 1.0)]


def test_dedupe_changes_first_sighting(spark):
    rows = [(2, 0, T0 + timedelta(seconds=30), "en", "A", "t1"), (1, 1, T0, "en", "A", "t1"),
            (1, 0, T0, "en", None, "t2"), (3, 0, T0 + timedelta(seconds=60), "en", None, "t2"),
            (1, 2, T0, "de", "A", "t1")]
    df = spark.createDataFrame(rows, "response_id long, position int, polled_at timestamp, language string, "
                                     "title string, timestamp string")
    got = sorted((r.response_id, r.position) for r in P.dedupe_changes(df).collect())
    assert got == [(1, 0), (1, 1), (1, 2)]


def test_merges_are_idempotent(spark):
    cur = spark.createDataFrame([(T0, 1, "A", "w", 3, False), (T0, 5, "A", "w", 2, False), (T0, 5, "B", "w", 1, False)],
                                "window_start timestamp, window_minutes int, title string, wiki string, "
                                "edit_count long, is_spike boolean")
    delta = spark.createDataFrame([(T0, 1, "A", "w", 7, True)], cur.schema)
    keys = ["window_start", "title", "wiki"]
    once = merge.merge_replace(cur, delta, keys)
    twice = merge.merge_replace(once, delta, keys)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.title, r.edit_count) for r in once.collect()) == [("A", 7), ("B", 1)]

    alerts = spark.createDataFrame([(T0, "A", "w", 5, None, 1.0, True), (T0, "A", "w", 5, None, 1.0, True)],
                                   "detected_at timestamp, title string, wiki string, edits_in_window long, "
                                   "baseline_avg double, spike_ratio double, is_active boolean")
    new = spark.createDataFrame([(T0, "A", "w", 9, None, 1.0, True), (T0, "B", "w", 6, None, 1.0, True)],
                                alerts.schema)
    once = merge.merge_ignore(alerts, new, ["detected_at", "title", "wiki"])
    assert sorted((r.title, r.edits_in_window) for r in once.collect()) == [("A", 5), ("A", 5), ("B", 6)]
    assert sorted(merge.merge_ignore(once, new, ["detected_at", "title", "wiki"]).collect()) == sorted(once.collect())

    stats = spark.createDataFrame([(T0, 2, 1, 1, 0, 2, "en"), (T0, 1, 0, 1, 0, 1, None)],
                                  "window_start timestamp, total_edits long, bot_edits long, human_edits long, "
                                  "new_pages long, unique_editors long, top_language string")
    d1 = spark.createDataFrame([(T0, 1, 1, 0, 1, 1, None), (T0 + timedelta(minutes=1), 2, 0, 2, 0, 2, None)],
                               stats.schema)
    d2 = spark.createDataFrame([(T0, 3, 0, 3, 0, 3, None)], stats.schema)
    whole = merge.merge_add(stats, d1.unionByName(d2))
    parts = merge.merge_add(merge.merge_add(stats, d1), d2)
    assert sorted(whole.collect()) == sorted(parts.collect())
    assert {r.window_start: r.total_edits for r in whole.collect()} == {T0: 7, T0 + timedelta(minutes=1): 2}


def test_spike_episodes_gap(spark):
    rows = [(T0 + timedelta(minutes=m), "A", "w", n, None, None, True) for m, n in ((0, 11), (10, 15), (21, 12))]
    rows += [(T0, "A", "w", 30, None, None, False)]
    df = spark.createDataFrame(rows, "detected_at timestamp, title string, wiki string, edits_in_window long, "
                                     "baseline_avg double, spike_ratio double, is_active boolean")
    want = [(T0, T0 + timedelta(minutes=10), 2, 15), (T0 + timedelta(minutes=21), T0 + timedelta(minutes=21), 1, 12)]
    for slice_minutes in (1, 7, 24 * 60):
        got = sorted((r.started_at, r.ended_at, r.alerts, r.peak_edits)
                     for r in spikes.spike_episodes(df, 10, slice_minutes).collect())
        assert got == want


def test_approx_top_articles_bounds(spark):
    rows = []
    seq = 0
    for title, n in (("hot", 400), ("warm", 60), ("mild", 12), *[(f"t{i}", 1) for i in range(300)]):
        for _ in range(n):
            seq += 1
            rows.append((seq, seq % 3600, title, "enwiki", "en", "u", False, False))
    df = edits(spark, rows).repartition(5)
    support = 0.02
    total = len(rows)
    got = {r.title: r.approx_edits for r in approx.approx_top_articles(df, support).collect()}
    true = pd.Series([r[2] for r in rows]).value_counts().to_dict()
    for title, n in true.items():
        if n > support * total:
            assert title in got
    for title, a in got.items():
        assert true[title] >= support * total / 2
        assert true[title] - support * total / 2 <= a <= true[title]


def test_approx_editors_and_quantiles(spark):
    rows = [(i, (i % 4) * 60 + 1, "A", "enwiki", "en", f"user{i % 997}", False, False) for i in range(4000)]
    df = edits(spark, rows)
    exact = {r.window_start: r.n for r in df.groupBy(F.date_trunc("minute", "event_time").alias("window_start"))
             .agg(F.count_distinct("user_name").alias("n")).collect()}
    for r in approx.approx_unique_editors_per_minute(df).collect():
        assert abs(r.approx_editors - exact[r.window_start]) <= 0.05 * exact[r.window_start]
    lag = df.withColumn("ingested_at", F.col("event_time") + F.make_dt_interval(secs=F.col("seq") % 100))
    q = quality.ingest_lag_quantiles(lag).collect()[0]
    lags = sorted(float((s % 100) + 0.0) for s in range(4000))
    for qq, v in ((0.5, q.p50), (0.95, q.p95), (0.99, q.p99)):
        rank = next(i + 1 for i in range(len(lags)) if i + 1 >= qq * len(lags))
        assert any(abs(i + 1 - rank) <= 0.01 * len(lags) and lags[i] == v for i in range(len(lags)))


def test_editor_sessions_do_not_depend_on_slices(spark, small_dir):
    from revstream.catalog import read_table
    log = read_table(spark, small_dir, "edit_log")
    fine = sorted(tuple(r) for r in rollups.editor_sessions(log, 30, slice_minutes=1).collect())
    coarse = sorted(tuple(r) for r in rollups.editor_sessions(log, 30, slice_minutes=100_000).collect())
    assert fine == coarse
    rows = [(1, 0, "A", "enwiki", "en", "u", False, False), (2, 1800, "A", "dewiki", "de", "u", True, False),
            (3, 3601, "A", "enwiki", "en", "u", False, False), (4, 10, "A", "enwiki", "en", "", False, False)]
    got = sorted((r.session_start, r.edits, r.wikis, r.bot_edits)
                 for r in rollups.editor_sessions(edits(spark, rows), 30, slice_minutes=1).collect())
    assert got == [(T0, 2, 2, 1), (T0 + timedelta(seconds=3601), 1, 1, 0)]


def test_refreshed_minute_stats_replaces_whole_minutes(spark):
    from revstream.plans.edits import refreshed_minute_stats
    ddl = ("window_start timestamp, total_edits long, bot_edits long, human_edits long, new_pages long, "
           "unique_editors long, top_language string")
    stored = spark.createDataFrame([(T0, 1, 0, 1, 0, 1, "en"), (T0, 2, 1, 1, 0, 2, None),
                                    (T0 + timedelta(minutes=1), 5, 1, 4, 0, 3, "de")], ddl)
    fresh = spark.createDataFrame([(T0, 4, 1, 3, 1, 3, "fr")], ddl)
    got = sorted(tuple(r) for r in refreshed_minute_stats(stored, fresh).collect())
    assert got == [(T0, 4, 1, 3, 1, 3, "fr"), (T0 + timedelta(minutes=1), 5, 1, 4, 0, 3, "de")]
