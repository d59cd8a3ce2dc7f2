"""Web pages as WARC archives with an index, and reads of chosen records alone.

The folder of a collection holds ``archives/*.warc.gz``, one gzip member a
record, and the Parquet table ``index``, one row a record: ``file``,
``offset``, ``length``, ``page_id``, ``url`` and ``digest``. A reader filters
the index, orders what is left by place, and fetches neighbours together. Only
finished tasks add to the index, so an archive that a lost executor left half
written is never read.

Tasks write and read archives through ``pyarrow.fs``, so the folder must be on
storage it knows: a shared file system, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revstream.llm.scratch import Scratch

# Payloads of at least so many bytes are stored once.
SHARED_BYTES = 1000
# A new archive is begun after so many bytes.
ARCHIVE_BYTES = 1 << 30
# Records at most GAP_BYTES apart are fetched with one read, of at most READ_BYTES unless a single record is longer.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23

_INDEX = "file string, offset long, length long, page_id long, url string, digest string"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_PAGE_URN = "urn:x-page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"{name}: {value}\r\n" for name, value in {"WARC-Type": kind, **headers, "Content-Length": len(block)}.items() if value is not None]
    return zlib.compress(b"".join([b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]), 3, 31)


def _uri(url: str | None) -> str | None:
    """A URL as a header value: white space, controls and non-ASCII characters percent-encoded."""
    return None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~|^`{}\\\"<>")


def _page_record(page: dict, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n".encode()
    headers = {"WARC-Record-ID": f"<{_PAGE_URN}{'' if page['page_id'] is None else page['page_id']}>", "WARC-Date": date, "WARC-Target-URI": _uri(page["url"]),
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(), "Content-Type": "application/http; msgtype=response"}
    if page["refers_to"] is None:
        return _record("response", headers, http + page["payload"])
    headers |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{_PAGE_URN}{page['refers_to']}>", "WARC-Refers-To-Target-URI": _uri(page["first_url"])}
    return _record("revisit", headers, http)


def _revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload another page with a larger id has too: (page_id, digest, refers_to, first_url)."""
    shared = pages.where(F.col("bytes") >= SHARED_BYTES).select("page_id", "url", "digest")
    kept = F.max(F.struct("page_id", "url"))
    firsts = shared.groupBy("digest").agg(kept.alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = shared.join(firsts, "digest").where("page_id < kept.page_id")
    return copies.select("page_id", "digest", F.col("kept.page_id").alias("refers_to"), F.col("kept.url").alias("first_url")).distinct()


def write_warc(pages: DataFrame, path: str, scratch: Scratch, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each page to the new collection ``path``.

    The payload is the page's HTML in UTF-8; null counts as empty. Of pages
    with the same payload of at least ``SHARED_BYTES``, the one with the
    largest id keeps it and the others refer to that one as revisits. Rows
    that repeat an id and its HTML are records of their own. Pages without an
    id or a URL are kept; a URL that is null has no header. An empty table
    gives an empty index. Other columns are left out.
    """
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    # Found on narrow rows and stored, so that Spark knows their size before it joins them with the pages.
    records = rows.join(scratch.keep(_revisits(rows), "revisits"), ["page_id", "digest"], "left")
    records = records.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    folder = _address(spark, path) + "/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, None, 0
        try:
            for batch in batches:
                index = []
                for row in range(batch.num_rows):
                    page = {column: batch.column(column)[row].as_py() for column in batch.schema.names}
                    if out is None:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                        about = {"WARC-Record-ID": uuid.uuid4().urn.join("<>"), "WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}
                        first = _record("warcinfo", about, b"format: WARC File Format 1.1\r\n")
                        out.write(first)
                        offset = len(first)
                    record = _page_record(page, date)
                    out.write(record)
                    index.append((name, offset, len(record), page["page_id"], page["url"], page["digest"]))
                    offset += len(record)
                    if offset >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                yield _table(index, _INDEX_SCHEMA)
        finally:
            if out is not None:
                out.close()

    records.mapInArrow(write, _INDEX).write.parquet(f"{path}/index")


_INDEX_SCHEMA = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
                           ("digest", pa.string())])
_RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _address(spark: SparkSession, path: str) -> str:
    """A path as a full URI, as Spark understands it."""
    plain = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = plain.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(plain).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def _parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the block of a record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(_PAGE_URN)
    return int(number) if number else None


def _read_page(member: bytes, url: str | None, payloads: bool) -> tuple:
    headers, block = _parse(member)
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind, size = headers["WARC-Type"], int(http.rsplit(b": ", 1)[1])
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != stated):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return (_page_number(headers["WARC-Record-ID"]), url, kind, _page_number(headers.get("WARC-Refers-To")), size, stated,
            payload if payloads and kind == "response" else None)


def joint_reads(places: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Cut ordered places (file, offset, length) into runs that one read fetches: (first, after last)."""
    first = 0
    for i in range(1, len(places) + 1):
        if i < len(places):
            (file, start, _), (last_file, last, length), (name, offset, size) = places[first], places[i - 1], places[i]
            if name == file == last_file and offset - last - length <= GAP_BYTES and offset + size - start <= READ_BYTES:
                continue
        yield first, i
        first = i


def read_warc(spark: SparkSession, path: str, wanted: Column | None = None, payloads: bool = True) -> DataFrame:
    """The records of a collection, or those whose index row meets ``wanted``.

    Columns: ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to`` (the page that holds a revisit's payload), ``payload_bytes``
    and ``payload_digest`` (SHA-1 in hexadecimal) of the full payload, and
    ``payload``, which is null for revisits and without ``payloads``. A stored
    payload that does not match its digest is an error.
    """
    index = spark.read.schema(_INDEX).parquet(f"{path}/index")
    chosen = index if wanted is None else index.where(wanted)
    # The index is small beside what it points at, so tasks are counted by the bytes they will read.
    a_task = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    tasks = math.ceil((chosen.agg(F.sum("length")).first()[0] or 1) / a_task)
    folder = _address(spark, path) + "/archives"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            places = list(zip(*[batch.column(name).to_pylist() for name in ("file", "offset", "length")]))
            urls = batch.column("url").to_pylist()
            for first, last in joint_reads(places):
                file, start, _ = places[first]
                with store.open_input_file(f"{root}/{file}") as archive:
                    data = archive.read_at(places[last - 1][1] + places[last - 1][2] - start, start)
                yield _table([_read_page(data[offset - start:offset - start + length], url, payloads)
                              for (_, offset, length), url in zip(places[first:last], urls[first:last])], _RECORD_SCHEMA)

    ordered = chosen.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, _RECORDS)
