"""Edit wars and follow-ups of new pages on hand-written histories."""

from datetime import datetime, timedelta

from revstream.operators.articles import contested_articles, new_page_followup

NOON = datetime(2025, 3, 8, 12)
COLUMNS = "seq long, event_time timestamp, title string, wiki string, user_name string, delta_bytes int, is_new_page boolean"


def history(spark, rows):
    """Made-up edits (title, minutes after noon, user, bytes, new page), in the order of their seq."""
    return spark.createDataFrame([(i, NOON + timedelta(minutes=m), title, "w", user, delta, new) for i, (title, m, user, delta, new) in enumerate(rows)], COLUMNS)


def test_contested_articles(spark):
    edits = history(spark, [
        ("war", 0, "A", 50, False), ("war", 1, "B", -50, False), ("war", 2000, "A", 50, False),  # the last one lies a day later
        ("calm", 0, "A", 50, False), ("calm", 1, "A", -50, False), ("calm", 2, None, 50, False), ("calm", 3, "B", -50, False), ("calm", 4, "", 50, False),
        ("gap", 0, "A", 9, False), ("gap", 1, "B", None, False), ("gap", 2, "B", -9, False),
        ("zero", 0, "A", 0, False), ("zero", 1, "B", 0, False),
        ("tie", 5, "A", 7, False), ("tie", 5, "B", -7, False), ("tie", 4, "C", 1, False),
        ("War", 1, "C", -50, False)])
    for minutes in (1, 60, 10_000):
        found = {row.title: tuple(row)[2:] for row in contested_articles(edits.repartition(3), minutes).collect()}
        assert found == {"war": (3, 2, 2, NOON + timedelta(minutes=2000)), "tie": (3, 1, 1, NOON + timedelta(minutes=5))}


def test_contested_articles_with_nulls(spark):
    """Edits without a title are one article; those without a time come first."""
    edits = history(spark, [(None, 1, "A", 50, False), (None, 2, "B", -50, False), (None, 90, "C", 50, False),
                            ("timeless", 0, "A", 4, False), ("timeless", 0, "B", -4, False), ("timeless", 9, "C", 4, False), ("timeless", 99, "C", 4, False)])
    edits = edits.selectExpr("* except (event_time)", "if(title = 'timeless' and user_name <> 'C', null, event_time) as event_time")
    found = {row.title: tuple(row)[2:] for row in contested_articles(edits).collect()}
    assert found == {None: (3, 2, 2, NOON + timedelta(minutes=90)), "timeless": (4, 2, 2, NOON + timedelta(minutes=9))}


def test_a_long_war_on_one_article(spark):
    edits = history(spark, [("hot", i // 20, "AB"[i % 2], 5 * (-1) ** i, False) for i in range(3000)])
    assert [tuple(row)[2:5] for row in contested_articles(edits).collect()] == [(3000, 2999, 2)]


def test_new_page_followup(spark):
    edits = history(spark, [
        ("a", -9, "early", 1000, False), ("a", 0, "A", 10, True), ("a", 0, "B", 5, False), ("a", 60, "A", None, True), ("a", 1440, "C", -3, False),
        ("a", 1441, "D", 100, False), ("a", 30, "", 1, False), ("a", 31, None, 1, False),
        ("alone", 0, None, None, True), ("unknown", 0, None, 2, True), ("unknown", 5, "A", 2, False), ("old", 0, "A", 5, False)])
    found = {row.title: tuple(row)[2:] for row in new_page_followup(edits).collect()}
    assert found == {"a": (NOON, "A", 5, 2, 14), "alone": (NOON, None, 0, 0, 0), "unknown": (NOON, None, 1, 1, 4)}
    assert {row.title: row.later_edits for row in new_page_followup(edits, hours=1).collect()} == {"a": 4, "alone": 0, "unknown": 1}
