"""Benchmark decontamination: find documents that hold benchmark passages.

1. Seeds. From every word of an item runs the shortest word sequence that is
   rare in the corpus, judged by how often its words occur over all documents.
2. Search. Documents are scanned for seeds; the passages around the seeds
   found meet the items that hold the same seeds.
3. Alignment. Smith-Waterman over words scores each passage against the item,
   so copies with words replaced, dropped or added are found as well.

Words are compared without case and ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream.llm import words as W
from revstream.llm.scratch import Scratch

# Lengths of a seed in words, and the chance at which one may start at a given word of unrelated text.
SHORTEST, LONGEST, RARE = 3, 8, 1e-9
# Words are counted in so many slots; bitmaps of seeds and words have so many bits. Both bound what is sent around.
SLOTS, BITS = 1 << 16, 1 << 24
# The longest item of each seed is kept by so many values of other bits of the seed than those in the bitmap.
REACHES = 1 << 20
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5

_PASSAGES = "doc_id long, passage int, text string, seeds array<long>"
_FOUND = "doc_id long, item_id long, score double, matched_text string"


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.4,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items (``item_id``, ``text``) found in documents.

    Returns one row per document and item that align with a ``score`` of at
    least ``threshold``: the document's id, ``item_id``, ``score`` (alignment
    score over that of a whole exact copy, 0 to 1) and ``matched_text``, the
    aligned part of the document in lower case. Null or wordless texts match
    nothing; items shorter than the shortest seed are sought whole. Rows
    without an id are left out. Rows that repeat an id count as one document.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.lower(text_col).alias("text"))
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    vocabulary = _bitmap(items.select("text").mapInArrow(_all_words, "hash long"))
    slots = texts.select("text").mapInArrow(_counter(vocabulary), "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    chance = np.zeros(SLOTS + 1)
    for slot, n in slots.collect():
        chance[slot] = n
    chance = np.maximum(chance[:SLOTS], 1) / max(chance[SLOTS], 1)

    seeds = scratch.keep(items.mapInArrow(_seeder(chance), "item_id long, seed long, n_words int"), "seeds")
    reach = np.zeros(REACHES, np.int32)
    longest = seeds.groupBy(F.shiftrightunsigned("seed", 40).bitwiseAND(F.lit(REACHES - 1)).alias("slot")).agg(F.max("n_words").alias("n")).toArrow()
    reach[longest["slot"].to_numpy()] = longest["n"].to_numpy()
    found = _bitmap(seeds.select(F.col("seed").alias("hash")))
    passages = scratch.keep(texts.mapInArrow(_scanner(found, reach), _PASSAGES), "passages")
    pairs = (passages.select("doc_id", "passage", F.explode("seeds").alias("seed"))
             .join(seeds.select("seed", "item_id"), "seed").select("doc_id", "passage", "item_id").distinct())
    aligned = (pairs.join(passages.drop("seeds"), ["doc_id", "passage"])
               .join(items.withColumnRenamed("text", "item"), "item_id")
               .select("doc_id", "item_id", "text", "item").mapInArrow(_aligner(threshold), _FOUND))
    best = aligned.groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"), F.max_by("matched_text", F.struct("score", "matched_text")).alias("matched_text"))
    result = scratch.keep(best.withColumnRenamed("doc_id", id_col), "found")
    scratch.drop(seeds, passages)
    return result


def without_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark item was found, all columns unchanged."""
    found = find_contamination(docs, benchmark, threshold, id_col, text_col).select(F.col(id_col).alias("_found")).distinct()
    return docs.join(found, docs[id_col] == found["_found"], "left_anti")


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bit for the low bits of each hash: at most ``BITS / 64`` rows reach the driver."""
    rows = hashes.groupBy(F.expr(f"shiftright(hash & {BITS - 1}, 6) as at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))")).collect()
    out = np.zeros(BITS // 64, np.int64)
    for at, bits in rows:
        out[at] = bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def _all_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in W.text_slices(batch.column("text")):
            hashes = np.unique(W.word_hashes(data, offsets, bare=True)[0])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])


def _low(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes & np.uint64(size - 1)).astype(np.int64)


def _counter(vocabulary: np.ndarray) -> Callable:
    """Occurrences of the items' words by slot; slot ``SLOTS`` counts every word."""
    packed = np.packbits(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.unpackbits(packed).view(bool), np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for _, data, offsets in W.text_slices(batch.column("text")):
                hashes = W.word_hashes(data, offsets, bare=True)[0]
                counts[SLOTS] += len(hashes)
                hashes = hashes[known[_low(hashes, BITS)]]
                counts[:SLOTS] += np.bincount(_low(hashes >> np.uint64(40), SLOTS), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])

    return count


def _seeder(chance: np.ndarray) -> Callable:
    cost = np.log(chance)

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for batch in batches:
            for first, data, offsets in W.text_slices(batch.column("text")):
                hashes, firsts, _, _ = W.word_hashes(data, offsets, bare=True)
                costs = cost[_low(hashes >> np.uint64(40), SLOTS)]
                for i, (a, b) in enumerate(zip(firsts, firsts[1:])):
                    item = batch.column("item_id")[first + i].as_py()
                    sizes = {_seed_length(costs[at:b]) for at in range(a, b)} | {min(b - a, LONGEST)}
                    for size in sizes - {0}:
                        shingles, _ = W.shingle_hashes(hashes[a:b], np.array([0, b - a]), size)
                        out += [(item, s, b - a) for at, s in enumerate(shingles.view(np.int64).tolist())
                                if _seed_length(costs[a + at:b]) == size or size == min(b - a, LONGEST)]
        items, seeds, sizes = zip(*set(out)) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int64()), pa.array(seeds, pa.int64()), pa.array(sizes, pa.int32())], ["item_id", "seed", "n_words"])

    return seed


def _seed_length(costs: np.ndarray) -> int:
    """Words from here on that make a rare sequence; 0 if even the longest is common."""
    rare = np.flatnonzero(np.cumsum(costs[:LONGEST]) <= np.log(RARE))
    return max(SHORTEST, int(rare[0]) + 1) if len(rare) and len(costs) >= SHORTEST else 0


def _scanner(seeds: np.ndarray, reach: np.ndarray) -> Callable:
    """Passages around seeds, as many words to either side as the seed's items have; those that overlap are one passage."""
    packed = np.packbits(seeds)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).view(bool)
        for batch in batches:
            for first, data, offsets in W.text_slices(batch.column("text")):
                hashes, firsts, starts, ends = W.word_hashes(data, offsets, bare=True)
                hits, values = [], []
                for size in range(1, LONGEST + 1):
                    shingles, at = W.shingle_hashes(hashes, firsts, size)
                    place = np.flatnonzero(known[_low(shingles, BITS)])
                    text = np.searchsorted(at, place, "right") - 1
                    hits.append(firsts[text] + place - at[text])
                    values.append(shingles[place].view(np.int64))
                hits, values = np.concatenate(hits), np.concatenate(values)
                sizes = reach[_low(values.view(np.uint64) >> np.uint64(40), REACHES)]
                hits, values, sizes = hits[sizes > 0], values[sizes > 0], sizes[sizes > 0]
                text = np.searchsorted(firsts, hits, "right") - 1
                lows, highs = np.maximum(firsts[text], hits - sizes), np.minimum(firsts[text + 1], hits + sizes + LONGEST)
                order = np.argsort(lows, kind="stable")
                text, values, lows, highs = text[order], values[order], lows[order], np.maximum.accumulate(highs[order])
                new = np.flatnonzero(np.append(True, lows[1:] >= highs[:-1])) if len(lows) else lows
                rows = []
                for passage, (a, b) in enumerate(zip(new, [*new[1:], len(lows)])):
                    i, low, high = text[a], lows[a], highs[b - 1]
                    rows.append({"doc_id": batch.column("doc_id")[first + int(i)].as_py(), "passage": passage,
                                 "text": data[starts[low]:ends[high - 1]].tobytes().decode(),
                                 "seeds": np.unique(values[a:b]).tolist()})
                yield pa.RecordBatch.from_pylist(rows, schema=_PASSAGE_SCHEMA)

    return scan


_PASSAGE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("passage", pa.int32()), ("text", pa.string()), ("seeds", pa.list_(pa.int64()))])


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score, and the word of ``text`` after its end."""
    gaps = GAP * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        step = np.maximum(row + GAP, 0)
        np.maximum(step[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH), out=step[1:])
        row = np.maximum.accumulate(step - gaps) + gaps  # gaps along the text
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def _aligner(threshold: float) -> Callable:
    def words(texts: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        (_, data, offsets), = W.text_slices(texts.slice(i, 1))
        hashes, _, starts, ends = W.word_hashes(data, offsets, bare=True)
        return data, hashes, starts, ends

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                item = words(batch.column("item"), i)[1]
                data, text, starts, ends = words(batch.column("text"), i)
                score, end = align(item, text)
                if score < threshold * len(item) * MATCH:
                    continue
                # The same alignment read backwards from its end gives its start.
                start = end - align(item[::-1], text[:end][::-1])[1]
                rows.append({"doc_id": batch.column("doc_id")[i].as_py(), "item_id": batch.column("item_id")[i].as_py(),
                             "score": score / (len(item) * MATCH), "matched_text": data[starts[start]:ends[end - 1]].tobytes().decode()})
            yield pa.RecordBatch.from_pylist(rows, schema=_FOUND_SCHEMA)

    return run


_FOUND_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("matched_text", pa.string())])
