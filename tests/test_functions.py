"""Column expressions on small hand-built rows, odd values included."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from revstream import functions as RF

UTC = timezone.utc


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_language_of(spark):
    df = one_col(spark, ["enwiki", "wikidatawiki", "commonswiki", "enwiktionary", "enwikisource", "", "WIKIwiki"],
                 "string")
    got = [r[0] for r in df.select(RF.language_of("v")).collect()]
    assert got == ["en", "data", "commons", "enwiktionary", "ensource", "en", "WIKI"]


def test_parse_event_time(spark):
    values = ["1741392915", "2025-03-08T00:27:31Z", "2025-03-08T00:27:31", "2025-03-08T00:27:31.5+01:00",
              "2025-03-08T00:27:31.000+00:00", "", "garbage", "2025-02-30T00:00:00Z", "2025-03-08 00:27:31",
              None, "99999999999999999999"]
    got = [r[0] for r in one_col(spark, values, "string").select(RF.parse_event_time("v")).collect()]
    assert got[0] == datetime(2025, 3, 8, 0, 15, 15, tzinfo=UTC).astimezone().replace(tzinfo=None)
    assert got[1] == got[2] == got[4] == datetime(2025, 3, 8, 0, 27, 31)
    assert got[3] == datetime(2025, 3, 7, 23, 27, 31, 500000)
    assert got[5:] == [None] * 6


def test_floors_split_minutes(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 8, 0, 0, 59, 999999),), (datetime(2025, 3, 8, 0, 1, 0),)], "t timestamp")
    got = [r[0] for r in df.select(RF.minute_floor("t")).collect()]
    assert got == [datetime(2025, 3, 8, 0, 0), datetime(2025, 3, 8, 0, 1)]
    got = [r[0] for r in df.select(RF.floor_time("t", 10)).collect()]
    assert got == [datetime(2025, 3, 8, 0, 0, 50), datetime(2025, 3, 8, 0, 1, 0)]


def test_iso_time_and_time_of_day(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 8, 0, 0, 5, 120000),), (datetime(2025, 3, 8, 13, 4, 5),)],
                               "t timestamp")
    got = [tuple(r) for r in df.select(RF.iso_time("t"), RF.time_of_day("t")).collect()]
    assert got == [("2025-03-08T00:00:05.120000+00:00", "00:00:05"), ("2025-03-08T13:04:05+00:00", "13:04:05")]


def test_bot_percent(spark):
    df = spark.createDataFrame([(1, 8), (29, 200), (0, 0), (None, None), (5, 10)], "b long, t long")
    got = [r[0] for r in df.select(RF.bot_percent("b", "t")).collect()]
    assert got == [13, 14, 0, 0, 50]


def test_clip_comment_counts_code_points(spark):
    emoji = "\U0001F600" * 600
    df = one_col(spark, [emoji, None], "string")
    got = df.select(F.length(RF.clip_comment("v", 200)), F.length(RF.clip_comment("v", 500))).collect()
    assert [tuple(r) for r in got] == [(200, 500), (0, 0)]


def test_labels(spark):
    df = spark.createDataFrame([(12, True, True), (-3, False, False), (0, False, None), (None, None, False)],
                               "d int, b boolean, n boolean")
    got = [tuple(r) for r in df.select(RF.delta_label("d"), RF.actor_label("b"), RF.new_page_label("n")).collect()]
    assert got == [("+12B", "bot", "NEW"), ("-3B", "human", None), (None, "human", None), (None, "human", None)]


def test_bot_flags_and_byte_delta(spark):
    df = spark.createDataFrame([("bot", 10, None), ('["bot","minor"]', None, 40), (None, 5, 3), ("minor", 1, 1)],
                               "f string, o int, n int")
    got = [tuple(r) for r in df.select(RF.has_bot_flag("f"), RF.byte_delta("n", "o")).collect()]
    assert got == [(True, -10), (True, 40), (False, -2), (False, 0)]
