import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from revstream.llm.scratch import Scratch
from revstream.llm.warc import GAP_BYTES, READ_BYTES, joint_reads, read_warc, write_warc

LONG, OTHER = "<p>ü</p>" * 200, "x" * 999
PAGES = [(1, "http://a/1", LONG), (2, "http://a/2 b\r\nWARC-Type: fake", LONG), (3, None, OTHER), (4, "http://a/4", OTHER), (5, "http://a/5", None),
         (6, "http://a/ü", ""), (7, "http://a/7", LONG), (8, "http://a/8", "\r\n\r\nWARC/1.1\r\n\r\n" * 9000), (None, "http://a/9", "y" * 2000)]


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "pages")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("clash")).repartition(3)
    write_warc(pages, path, Scratch(spark, "test_warc"))
    return path


def test_pages_come_back_whole_and_copies_refer_to_the_largest_id(spark, collection):
    found = {row.page_id: row for row in read_warc(spark, collection).collect()}
    assert len(found) == len(PAGES)
    for page_id, url, html in PAGES:
        row, payload = found[page_id], (html or "").encode()
        refers_to = 7 if page_id in (1, 2) else None
        assert (row.url, row.refers_to, row.record_type) == (url, refers_to, "revisit" if refers_to else "response")
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload == (None if refers_to else payload)


def test_index_selects_records_and_archives_are_plain_gzip(spark, collection):
    assert [row.page_id for row in read_warc(spark, collection, F.col("url") == "http://a/4").collect()] == [4]
    assert read_warc(spark, collection, F.lit(False)).count() == 0
    text = b"".join(gzip.decompress(file.read_bytes()) for file in Path(collection, "archives").iterdir())
    assert text.count(b"\r\nWARC-Type: response\r\n") == 7 and text.count(b"\r\nWARC-Type: revisit\r\n") == 2
    assert b"\r\nWARC-Type: fake" not in text


def test_rows_that_repeat_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([(1, "u", LONG), (2, "u", LONG), (2, "u", LONG)], "page_id long, url string, html string")
    write_warc(rows, str(tmp_path / "twice"), Scratch(spark, "test_warc"))
    found = read_warc(spark, str(tmp_path / "twice"), payloads=False).orderBy("page_id").collect()
    assert [(row.page_id, row.record_type, row.payload) for row in found] == [(1, "revisit", None), (2, "response", None), (2, "response", None)]
    write_warc(rows.limit(0), str(tmp_path / "none"), Scratch(spark, "test_warc"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_a_damaged_payload_is_an_error(spark, tmp_path):
    write_warc(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), str(tmp_path / "c"), Scratch(spark, "test_warc"))
    [archive] = Path(tmp_path, "c", "archives").iterdir()
    row = spark.read.parquet(str(tmp_path / "c" / "index")).first()
    data = archive.read_bytes()
    # Corrupted on purpose: another text of the same length in the record.
    record = gzip.decompress(data[row.offset:row.offset + row.length]).replace(b"text\r\n\r\n", b"tent\r\n\r\n")
    index = spark.createDataFrame([row]).withColumn("length", F.lit(len(gzip.compress(record)))).collect()
    archive.write_bytes(data[:row.offset] + gzip.compress(record))
    spark.createDataFrame(index, "file string, offset long, length long, page_id long, url string, digest string").write.mode("overwrite").parquet(
        str(tmp_path / "c" / "index"))
    with pytest.raises(Exception, match="damaged"):
        read_warc(spark, str(tmp_path / "c")).collect()


def test_neighbours_are_read_together():
    near = [("a", 0, 10), ("a", 10, 5), ("a", 15 + GAP_BYTES, 5), ("a", 21 + 2 * GAP_BYTES, 5), ("b", 0, READ_BYTES + 1), ("b", READ_BYTES + 1, 1)]
    assert list(joint_reads(near)) == [(0, 3), (3, 4), (4, 5), (5, 6)]
    assert list(joint_reads([])) == []
