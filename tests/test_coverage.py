"""Gaps between polls and the closing of alerts, on hand-written rows."""

from datetime import datetime, timedelta

import pytest

from revstream.operators.coverage import poll_coverage_gaps
from revstream.operators.spikes import close_spike_alerts

NOON = datetime(2025, 3, 8, 12)


@pytest.mark.parametrize("chunk_minutes", [1, 7, 10_000])
def test_poll_coverage_gaps(spark, chunk_minutes):
    # Made-up polls: id, edition, minute of the poll, minutes of its changes (None: a time that can't be read).
    polls = [(1, "en", 0, [-5, 0]), (2, "en", 3, [0, 2]), (3, "en", 6, []), (4, "en", 9, [None]), (5, "en", 12, [8, 11, None]), (6, "en", 12, [8, 11]),
             (7, "en", 15, [1, 3]), (8, "en", 18, [12]), (9, "de", 1, []), (10, "de", 2, [1]), (11, "de", 90, [80, 89])]
    responses = spark.createDataFrame([(i, lang, NOON + timedelta(minutes=m)) for i, lang, m, _ in polls], "response_id long, language string, polled_at timestamp")
    changes = spark.createDataFrame([(i, "soon" if at is None else f"{NOON + timedelta(minutes=at):%Y-%m-%dT%H:%M:%SZ}") for i, _, _, found in polls for at in found],
                                    "response_id long, timestamp string")
    found = poll_coverage_gaps(responses, changes, chunk_minutes).collect()
    got = {r.response_id: ((r.gap_start - NOON).total_seconds() / 60, (r.gap_end - NOON).total_seconds() / 60, r.failed_polls) for r in found}
    assert got == {5: (2, 8, 2), 8: (11, 12, 0), 11: (1, 80, 0)}


def test_close_spike_alerts(spark):
    # Made-up alerts: article, minute, active; the clock stands at minute 60.
    rows = [("old", 0, True), ("old", 5, True), ("again", 10, True), ("again", 21, True), ("again", 31, True), ("again", 41, False), ("again", 50, True),
            ("again", 50, True), ("later", 40, True), ("later", 61, True)]
    alerts = spark.createDataFrame([(NOON + timedelta(minutes=m), title, "w", active) for title, m, active in rows],
                                   "detected_at timestamp, title string, wiki string, is_active boolean")
    alerts = alerts.selectExpr("detected_at", "title", "wiki", "12L as edits_in_window", "is_active")
    closed = close_spike_alerts(alerts, NOON + timedelta(minutes=60))
    got = sorted((r.title, int((r.detected_at - NOON).total_seconds() // 60), r.is_active) for r in closed.collect())
    assert got == [("again", 10, False), ("again", 21, True), ("again", 31, True), ("again", 41, False), ("again", 50, True), ("again", 50, True),
                   ("later", 40, False), ("later", 61, True), ("old", 0, False), ("old", 5, False)]
    again = close_spike_alerts(closed, NOON + timedelta(minutes=60))
    assert again.exceptAll(closed).count() == 0 and closed.columns == alerts.columns
