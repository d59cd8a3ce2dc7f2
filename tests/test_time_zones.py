"""Results do not depend on the session time zone: floors, dates and
rendered times are UTC."""

import os

import pytest

from revstream.plans import dashboard, edits, poll

REPORTS = [edits.edit_minute_stats, edits.hourly_activity_by_wiki, edits.iso_event_times, edits.batch_article_counts,
           dashboard.feed_labels, dashboard.language_breakdown, edits.spike_baseline, poll.polled_minute_stats,
           edits.edit_rate_trend]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_same_result_in_another_session_zone(spark, data_root, report):
    folder = os.path.join(data_root, "sf0.001")
    utc = sorted(map(tuple, report(spark, folder).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = sorted(map(tuple, report(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
