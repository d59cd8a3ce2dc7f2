"""Decoders for the three raw inputs on hand-built lines."""

import json
from revstream.sources import edit_messages as EM
from revstream.sources import poll as P


def event(**fields):
    base = {"type": "edit", "namespace": 0, "meta": {"dt": "2024-01-01T00:00:05Z"}, "timestamp": 1704067205,
            "title": "Alpha", "wiki": "dewiki", "user": "u1", "bot": False, "length": {"old": 100, "new": 112},
            "comment": "typo", "server_url": "https://de.example.org"}
    base.update(fields)
    return {k: v for k, v in base.items() if v != "ABSENT"}


def test_decode_edit_messages_bad_values_give_nulls(spark):
    good = {"event_time": "2025-03-08T00:00:05Z", "title": "Té", "wiki": "enwiki", "language": "en",
            "user_name": "u", "is_bot": None, "is_new_page": True, "delta_bytes": -3, "comment": "",
            "server_url": None, "namespace": 0}
    # Made-up broker values for the test, one cut short on purpose.
    rows = [(0, 0, json.dumps(good).encode()), (0, 1, b'{"event_time": "2025'), (0, 2, None), (0, 3, b"[1]"),
            (0, 4, json.dumps({"title": "x"}).encode()), (0, 5, (json.dumps({"title": "nl"}) + "\n").encode())]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    out = {r.offset: r for r in EM.decode_edit_messages(df).collect()}
    assert out[0].title == "Té" and out[0].is_bot is None and out[0].delta_bytes == -3
    for off in (1, 2, 3):
        assert all(out[off][f] is None for f in ("event_time", "title", "is_bot", "namespace"))
    assert out[4].title == "x" and out[4].event_time is None
    assert out[5].title == "nl"
    valid = EM.valid_edits(EM.decode_edit_messages(df)).collect()
    assert [r.offset for r in valid] == [0]
    conformed = {r.offset: r for r in EM.conform_edits(EM.parse_edit_times(EM.decode_edit_messages(df))).collect()}
    assert conformed[0].accepted and conformed[0].reason is None and conformed[0].is_bot is False
    assert [conformed[o].reason for o in (1, 2, 3, 4, 5)] == ["event_time"] * 5


def test_explode_and_normalize_polled(spark):
    body = {"batchcomplete": "", "query": {"recentchanges": [
        {"type": "edit", "title": "A", "user": "u", "oldlen": 5, "newlen": 9, "comment": "c",
         "timestamp": "2025-03-08T00:00:00Z", "flags": ["bot", "minor"]},
        {"type": "new", "title": "B", "oldlen": 0, "newlen": 30, "timestamp": "2025-03-08T00:00:01Z", "bot": ""},
        {"type": "edit", "user": "v", "newlen": 3, "timestamp": "2025-03-08T00:00:02Z", "flags": "bot"},
    ]}}
    # Made-up responses for the test: an error status, an error body and a body cut short.
    rows = [(1, "en", "2025-03-08 00:00:30", 200, json.dumps(body)), (2, "de", "2025-03-08 00:00:31", 500, ""),
            (3, "fr", "2025-03-08 00:00:32", 200, '{"error": {"code": "x"}}'),
            (4, "ja", "2025-03-08 00:00:33", 200, json.dumps(body)[:60]), (5, "es", "2025-03-08 00:00:34", 429, None)]
    df = spark.createDataFrame(rows, "response_id long, language string, polled_at string, status int, body string") \
        .selectExpr("response_id", "language", "cast(polled_at as timestamp) polled_at", "status", "body")
    ex = P.explode_poll_responses(df).orderBy("position").collect()
    assert [(r.response_id, r.position) for r in ex] == [(1, 0), (1, 1), (1, 2)]
    assert ex[0].flags == '["bot","minor"]'
    norm = {r.position: r for r in P.normalize_polled(P.explode_poll_responses(df)).collect()}
    assert norm[0].is_bot and not norm[1].is_bot and norm[2].is_bot
    assert norm[1].is_new_page and norm[1].user_name == "" and norm[2].title == ""
    assert norm[0].wiki == "enwiki" and norm[2].delta_bytes == 3


def test_union_editions_tags_language(spark):
    a = spark.createDataFrame([(1, 200, "{}")], "response_id long, status int, body string")
    b = spark.createDataFrame([(2, 503, "")], "response_id long, status int, body string")
    got = sorted((r.response_id, r.language) for r in P.union_editions({"en": a, "de": b}).collect())
    assert got == [(1, "en"), (2, "de")]
