"""Quality measures against plain Python, and the cascade's verdicts."""

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from revstream.llm import quality_rules as Q


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            inside.update(range(i, i + 8))
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_measures_match_plain_python(spark, data_root):
    odd = [None, "", "  \n\t\r\n ", "a", "a " * 9, "a " * 3000, "x y\n" * 30, "é ü 🙂 # | <b>\x0b\x0c z", "\n\n  \n  \n",
           "one two three four five six seven eight nine " * 2 + " ".join(map(str, range(400)))]
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: tuple(r)[1:7] for r in Q.quality_report(docs).collect()}
    assert got == {i: by_hand(t) for i, t in texts.items()}


def test_order_does_not_change_the_verdict(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rules = (Q.TOO_SHORT, Q.REPETITIVE, *Q.CONTENT_RULES)
    kept = [docs.where(Q.rejected_by("text", order).isNull()).count() for order in (rules, rules[::-1])]
    assert kept[0] == kept[1] == Q.passes_rules(docs).count()
    assert 0 < kept[0] < docs.count()


def test_useful_rules_come_first(spark):
    docs = spark.createDataFrame([("WE SHOUT " * 20,)] * 50, "text string")
    never = Q.Rule("never", lambda text, words: text.isNull())
    assert [r.name for r in Q.order_rules(docs, (never, Q.CONTENT_RULES[1]))] == ["shouting", "never"]


def test_a_rule_without_work_costs_next_to_nothing(spark):
    # One text in five shouts, which both rules find.
    docs = spark.createDataFrame([("WE SHOUT " * 200 if i % 5 == 0 else f"quiet text {i} " * 200, i) for i in range(1000)], "text string, i int")
    costly = Q.Rule("costly", lambda text, words: text.startswith("WE") & (Q.repeated_words(words) >= 0))
    free = Q.Rule("free", lambda text, words: text.startswith("WE") & (F.crc32(text) % 2 >= 0))
    assert [r.name for r in Q.order_rules(docs, (costly, free))] == ["free", "costly"]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert Q.quality_report(docs).count() == 0 and Q.passes_rules(docs).count() == 0
