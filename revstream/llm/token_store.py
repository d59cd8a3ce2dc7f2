"""Token ids of a corpus as a compact table with access to single documents.

Documents lie in ascending id order. Each is compressed on its own against one
shared zstandard dictionary, so a short document costs few bytes and is read
without its neighbours. The folder holds two Parquet tables:

``dictionary``  one row: ``dictionary_hash``, ``dictionary``, ``id_bytes`` (2 or 4)
``blocks``      about ``BLOCK_BYTES`` of frames a row: ``shard`` and ``shard_start``
                (tokens of the shard before the block), ``first_id``, ``last_id``,
                ``dictionary_hash``, ``frames``, and the index: for each document
                ``ids``, ``n_tokens`` and ``ends`` (offset after its frame)
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revstream.llm.token_units import MOST_UNITS, UnitEncoder

BLOCK_BYTES = 1 << 20
# The dictionary is trained on about so many documents, of each so many ids at most.
TRAINING_DOCS, TRAINING_IDS = 2000, 4096
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# Texts encoded at a time.
SLICE_BYTES = 1 << 22

_BLOCKS = ("shard int, shard_start long, first_id long, last_id long, dictionary_hash string, "
           "ids array<long>, n_tokens array<int>, ends array<int>, frames binary")
_DOCS = "id long, start long, tokens binary"


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> UnitEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that start with a space, as "Ġ" in the vocabulary
    opens[[i for token, i in vocabulary.items() if token[:1] == "Ġ"]] = True

    def one_by_one(units: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(units, add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32).tobytes() for encoding in found]

    def encode_units(units: list[str]) -> list[bytes]:
        # Units with one space, in front, are encoded as one text and told apart by the ids that start with it.
        plain = [i for i, unit in enumerate(units) if unit[:1] == " " and unit.count(" ") == 1]
        ids = np.array(tokenizer.encode_batch_fast(["".join(units[i] for i in plain)], add_special_tokens=False)[0].ids, np.uint32)
        starts = np.flatnonzero(opens[ids])
        if len(starts) != len(plain):
            return one_by_one(units)
        packed, bounds = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        out = dict(zip(plain, (packed[a:b] for a, b in zip(bounds, bounds[1:]))))
        rest = [i for i in range(len(units)) if i not in out]
        out.update(zip(rest, one_by_one([units[i] for i in rest])))
        return [out[i] for i in range(len(units))]

    return UnitEncoder(encode_units, 3 * MOST_UNITS)  # the only memory here


def _serialized(texts: pa.Array, tokenizer_json: str, end_id: int, width: int) -> Iterator[tuple[int, bytes]]:
    """Number of ids and the ids as integers of ``width`` bytes, the end id included."""
    encode, end = _encoder(tokenizer_json).encode, end_id.to_bytes(width, "little")
    texts = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    sizes = np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        ids, starts = encode(texts[first:last])
        packed, bounds = ids.astype(f"<u{width}").tobytes(), (starts * width).tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield (b - a) // width + 1, packed[a:b] + end
        first = last


def write_token_store(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the store to the new folder ``path``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Null
    and empty texts hold the end id alone. Rows without an id come first; rows
    that repeat an id are all kept, side by side.
    """
    spark = docs.sparkSession
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    width = 2 if max(size, end_id + 1) <= 1 << 16 else 4
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    dictionary = _train(rows, tokenizer_json, end_id, width)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary), width)],
                          "dictionary_hash string, dictionary binary, id_bytes int").write.parquet(f"{path}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary), write_checksum=False)
        shard, total = TaskContext.get().partitionId(), 0
        ids, counts, frames, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            ends = np.cumsum([len(frame) for frame in frames]).tolist()
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "shard_start": total, "first_id": min(known, default=None),
                "last_id": max(known, default=None), "dictionary_hash": digest, "ids": ids, "n_tokens": counts,
                "ends": ends, "frames": b"".join(frames)}], schema=_BLOCK_SCHEMA)

        for batch in batches:
            serialized = _serialized(batch.column("text"), tokenizer_json, end_id, width)
            for i, (count, data) in zip(batch.column("id").to_pylist(), serialized):
                ids.append(i)
                counts.append(count)
                frames.append(compressor.compress(data))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    total += sum(counts)
                    ids, counts, frames, held = [], [], [], 0
        if ids:
            yield block()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, _BLOCKS).write.parquet(f"{path}/blocks")


_BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("shard_start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("dictionary_hash", pa.string()), ("ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
    ("ends", pa.list_(pa.int32())), ("frames", pa.binary())])


def _train(rows: DataFrame, tokenizer_json: str, end_id: int, width: int) -> bytes:
    """A dictionary for serialized ids; empty where the texts are too few to train on."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _serialized(batch.column("text"), tokenizer_json, end_id, width)
            yield pa.RecordBatch.from_arrays([pa.array([x[:TRAINING_IDS * width] for _, x in found], pa.binary())], ["x"])

    share = min(1.0, TRAINING_DOCS / max(1, rows.count()))
    chosen = rows.select("text").sample(share, seed=5).limit(2 * TRAINING_DOCS)
    samples = [bytes(row.x) for row in chosen.mapInArrow(serialize, "x binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    if not data:
        return None
    dictionary = zstandard.ZstdCompressionDict(data)
    dictionary.precompute_compress(level=LEVEL)  # else every document would pay for reading it
    return dictionary


def _unpacker(dictionary: bytes, width: int) -> Callable[[bytes], bytes]:
    decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
    return lambda frame: np.frombuffer(decompress(frame), f"<u{width}").astype("<u4").tobytes()


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``id``, ``start`` (long, ids of all documents
    before it) and ``tokens`` (binary, little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    stored = spark.read.parquet(f"{path}/dictionary").first()
    digest, dictionary, width = stored.dictionary_hash, bytes(stored.dictionary), stored.id_bytes
    # One row a shard, so this running total stays small whatever the number of documents.
    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = blocks.groupBy("shard").agg(F.max(F.col("shard_start") + tokens).alias("tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = _unpacker(dictionary, width)
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if at["dictionary_hash"] != digest:
                    raise ValueError("a block was written with another dictionary")
                ends, counts = at["ends"], np.array(at["n_tokens"], np.int64)
                tokens = [unpack(at["frames"][a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at["ids"], pa.int64()), pa.array(at["start"] + np.cumsum(counts) - counts),
                     pa.array(tokens, pa.binary())], ["id", "start", "tokens"])

    return (blocks.join(starts, "shard")
            .select((F.col("before") + F.col("shard_start")).alias("start"), "dictionary_hash", "ids", "n_tokens", "ends", "frames")
            .mapInArrow(read, _DOCS))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, from its own frame alone; None if the store has no such id."""
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    at = F.array_position("ids", F.lit(doc_id)).cast("int")
    begin = F.coalesce(F.get("ends", at - 2), F.lit(0))
    found = (blocks.where(at > 0)
             .select(F.substring("frames", begin + 1, F.get("ends", at - 1) - begin).alias("frame")).first())
    if found is None:
        return None
    stored = spark.read.parquet(f"{path}/dictionary").first()
    return np.frombuffer(_unpacker(bytes(stored.dictionary), stored.id_bytes)(bytes(found.frame)), "<u4").tolist()
