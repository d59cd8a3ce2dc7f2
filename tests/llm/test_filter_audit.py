import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from revstream.llm.byte_counts import MEASURES, with_byte_counts
from revstream.llm.filter_audit import failure_counts, filter_orders

ODD_TEXTS = [None, "", " ", "\n\t\x0b\x0c\r ", "A", "a b a b", "Ü ü É", " x   ", "漢字 漢字 #tag $5 & | *", "x" * 100_000, "wordword wordworD " * 3,
             "abcdefgh abcdefgi abcdefghi abcdefgh", "\U0001f600 \U0001f600A", "last\nword", "\x00 \x00\x00 \x00"]


def counts_of(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def test_byte_counts_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("abAé漢 \n#", k=rng.randrange(200))) for _ in range(300)] + [" ".join(map(str, range(60_000)))]
    # A column with the name of a measure gives way; others stay.
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("n_words", F.lit("old")).withColumn("lang", F.lit("x"))
    found = with_byte_counts(docs)
    assert found.columns == ["i", "lang", *MEASURES]
    assert {row.i: tuple(row)[2:] for row in found.collect()} == {i: counts_of(text) for i, text in enumerate(texts)}
    assert with_byte_counts(docs.limit(0)).count() == 0


def audit(rows, letters):
    """Every order of the filters, applied to lists of documents (part, failed letters, flagged)."""
    out, removed_in_all = {}, {}
    for order in map("".join, permutations(letters)):
        for part in {row[0] for row in rows}:
            left, gone = [row for row in rows if row[0] == part], []
            for step, letter in enumerate(order, 1):
                removed = [row for row in left if letter in row[1]]
                redundant = sum(letter in row[1] for row in gone)
                left, gone = [row for row in left if letter not in row[1]], gone + removed
                unique = sum(row[0] == part and row[1] == letter for row in rows)
                out[part, order, step] = (len(left), len(removed), redundant, unique, sum(row[2] for row in removed))
                removed_in_all[part, letter] = removed_in_all.get((part, letter), 0) + len(removed)
    return {key: value + (removed_in_all[key[0], key[1][key[2] - 1]],) for key, value in out.items()}


def test_every_order_equals_filters_applied_one_by_one(spark):
    rng = random.Random(5)
    docs = [(i, rng.choice(["p", "q", ""]), rng.choice([None, 1, 5, 9]), rng.choice("abcdefgh") * rng.randrange(1, 4), rng.choice([True, False, None]))
            for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, part string, size int, text_key string, flagged boolean").repartition(5)
    filters = {"X": F.col("size") < 4, "Y": F.length("text_key") > 1}
    found = filter_orders(failure_counts(table, filters, "Z", losses={"flagged": F.col("flagged")}), "XYZ", ("flagged",))
    seen, rows = set(), []
    for _, part, size, key, flagged in docs:
        rows.append((part, "X" * (size == 1) + "Y" * (len(key) > 1) + "Z" * (key in seen), bool(flagged)))
        seen.add(key)
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()} == audit(rows, "XYZ")


def test_one_of_the_rows_that_repeat_text_and_id_stays(spark):
    table = spark.createDataFrame([(1, "p", "k")] * 3 + [(None, "p", "k"), (2, "p", "m")], "doc_id long, part string, text_key string")
    found = failure_counts(table, {}, "Z").collect()
    assert {row.failed: row.n for row in found} == {0: 2, 1: 3}
    assert failure_counts(table.limit(0), {}, "Z").count() == 0
