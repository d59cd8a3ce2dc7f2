"""Keyed tables kept as logs, and stored hours opened by name."""

import os
import shutil
from datetime import date, datetime, timedelta

from revstream.streaming import tables as T

NOON = datetime(2025, 3, 8, 12)
DAY = timedelta(days=1)


def stats(spark, rows):
    return spark.createDataFrame(rows, "window_start timestamp, n int, note string")


def stored(spark, path, **days):
    return {(row.window_start, row.n, row.note) for row in T.read_keyed(spark, path, **days).collect()}


def test_the_last_batch_wins_and_a_replay_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "stats")
    assert T.read_keyed(spark, path) is None
    T.upsert(path, stats(spark, [(NOON, 1, "a"), (NOON + DAY, 1, None)]), 0, "window_start")
    for _ in range(2):
        T.upsert(path, stats(spark, [(NOON, 2, None)]), 10, "window_start")
    T.upsert(path, stats(spark, []), 11, "window_start")
    assert stored(spark, path) == {(NOON, 2, None), (NOON + DAY, 1, None)}
    assert stored(spark, path, days=[date(2025, 3, 9)]) == {(NOON + DAY, 1, None)}


def test_merging_keeps_every_row_and_survives_a_crash(spark, tmp_path):
    path = str(tmp_path / "stats")
    for batch in range(4):
        T.upsert(path, stats(spark, [(NOON, batch, "x"), (NOON + timedelta(minutes=batch), batch, "y"), (NOON + DAY, batch, "z")]), batch, "window_start")
    before = stored(spark, path)
    # Batch 3 has not been completed, so it stays in the log; the newest day stays open.
    assert T.merge_closed_days(spark, path, ["window_start"], date(2025, 3, 9), 3) == ["2025-03-08"]
    assert stored(spark, path) == before
    merged = tmp_path / "stats" / "kind=merged" / "part_date=2025-03-08"
    assert os.listdir(merged) == ["batch_id=2"]
    # A merge cut short on purpose: its rows are incomplete and it has no mark of success.
    shutil.copytree(merged / "batch_id=2", merged / "batch_id=3", ignore=shutil.ignore_patterns("*SUCCESS*", "*.parquet"))
    assert stored(spark, path) == before
    # What was merged can go from the log; a late row then brings the day up again.
    for batch in range(3):
        shutil.rmtree(tmp_path / "stats" / "kind=log" / "part_date=2025-03-08" / f"batch_id={batch}")
    assert stored(spark, path) == before
    T.upsert(path, stats(spark, [(NOON, 9, "late")]), 9, "window_start")
    assert T.merge_closed_days(spark, path, ["window_start"], date(2025, 3, 9), 10) == ["2025-03-08"]
    assert stored(spark, path) == {row for row in before if row[0] != NOON} | {(NOON, 9, "late")}
    assert T.merge_closed_days(spark, path, ["window_start"], date(2025, 3, 9), 10) == []


def test_only_the_wanted_hours_are_listed(spark, tmp_path):
    path, hour = str(tmp_path / "edits"), int(NOON.timestamp()) // 3600
    for batch in range(3):
        T.write_by_hour(stats(spark, [(NOON + timedelta(hours=h), h, None) for h in range(6)]), path, batch, "window_start")
    found = T.read_hours(spark, path, [hour, hour + 4, hour + 500])
    folders = {os.path.dirname(file).split("/edits/")[1] for file in found.inputFiles()}
    assert folders == {f"event_date=2025-03-08/event_hour={h}/batch_id={b}" for h in (12, 16) for b in range(3)}
    assert sorted(row.n for row in found.collect()) == [0, 0, 0, 4, 4, 4]
    assert T.read_hours(spark, path, [hour + 500]) is None


def test_a_running_job_merges_once_a_day(spark, tmp_path):
    path, change, hour = str(tmp_path / "stats"), T.DayChange(), int(NOON.timestamp()) // 3600
    merged = tmp_path / "stats" / "kind=merged"
    for batch, (day, folders) in enumerate([(0, []), (0, []), (1, ["part_date=2025-03-08"]), (0, ["part_date=2025-03-08"])]):
        T.upsert(path, stats(spark, [(NOON + day * DAY, batch, None)]), batch, "window_start")
        change.merge(spark, {path: ["window_start"]}, [hour + 24 * day], batch)
        assert (os.listdir(merged) if merged.exists() else []) == folders
    assert stored(spark, path) == {(NOON, 3, None), (NOON + DAY, 2, None)}
