"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian
verification, exact confirmation.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches the threshold. The steps:

1. Documents with the same set form one class; only its smallest id goes on,
   so a group of exact copies costs one row whatever its size.
2. Documents that agree in a whole band of their MinHash signature share a
   bucket. Every member of a bucket is compared with one member drawn as its
   leader, and the links found are merged into components.
3. Where a bucket still holds several components, its members are compared in
   blocks of bounded size, skipping pairs that are already connected. So no
   link between components is lost, and no pair is emitted unless it is a link.

A comparison first looks at the signatures, a batch of hashes at a time. It
ends as soon as the posterior probability that the pair is similar enough
falls below ``MISS``; survivors are confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream.llm import words as W
from revstream.llm.components import connected_components
from revstream.llm.scratch import Scratch

# A pair at similarity 0.8 shares no band with a probability of 3e-6.
BANDS, ROWS = 32, 5
# Hashes compared at a time, and the posterior probability under which a pair is given up.
BATCH, MISS = 32, 1e-6
# Text that one block of a bucket holds, in bytes; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20

_rng = np.random.Generator(np.random.PCG64(8))
_FLIP = _rng.integers(0, 2**32, BANDS * ROWS, np.uint64).astype(np.uint32)
_SCALE = _rng.integers(0, 2**31, BANDS * ROWS, np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_FOLD = _rng.integers(1, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)

_SIGNED = "id long, n_shingles long, n_bytes long, set_high long, set_low long, bands array<long>, signature binary"
_LINKS = "a long, b long"


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word shingles overlap by at least ``threshold``.

    Words are runs of characters other than ASCII white space, with A-Z read
    as a-z. A text with fewer than ``words`` words has its whole sequence as
    its one shingle. Returns one row per document: the id, ``n_shingles`` (long, size
    of its set), ``component_id`` (smallest id it is connected to, itself
    included) and ``kept`` (true for the smallest id).

    A text that is null, empty or blank has no shingles and is linked with
    nothing. Ids are integers and should be unique; rows that repeat an id
    share its component. A row without an id stays alone, with a null
    ``component_id``, and is kept. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = scratch.keep(texts.mapInArrow(_signer(words), _SIGNED), "signed")
    classes = scratch.keep(
        signed.where("n_shingles > 0 and id is not null").groupBy("set_high", "set_low")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "classes")
    to_class = signed.join(classes, ["set_high", "set_low"], "left")
    to_class = to_class.withColumn("first_id", F.coalesce("first_id", "id"))

    members = scratch.keep(
        to_class.where("id = first_id and n_shingles > 0")
        .select("id", "n_bytes", F.explode("bands").alias("bucket")).distinct(), "members")
    buckets = scratch.keep(
        members.groupBy("bucket").agg(F.count("*").alias("n"), F.max(_draw()).alias("leader_draw"))
        .where("n > 1").drop("n"), "buckets")
    members = scratch.keep(members.join(buckets, "bucket"), "shared")
    candidates = scratch.keep(
        texts.join(members.select("id").distinct(), "id")
        .join(signed.select("id", "signature"), "id").dropDuplicates(["id"]), "candidates")

    compare = _comparer(words, threshold)
    links = scratch.keep(_compared(_with_leaders(members), candidates, compare), "leader-links")
    components = connected_components(links, scratch)
    rest = scratch.keep(_compared(_in_blocks(members, components, scratch), candidates, compare), "block-links")
    labels = connected_components(links.unionAll(rest), scratch)
    found = to_class.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    result = scratch.keep(found.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))),
                          "result")
    scratch.drop(signed, classes, members, buckets, candidates, links, components, rest, labels)
    return result


def _draw() -> F.Column:
    return F.xxhash64("bucket", "id")


def _signer(words: int) -> Callable:
    """Signatures of whole texts; the set's own 128-bit hash tells equal sets."""

    def sign(batches):
        for batch in batches:
            for first, data, offsets in W.text_slices(batch.column("text")):
                hashes, firsts, _, _ = W.word_hashes(data, offsets)
                shingles, starts = W.shingle_hashes(hashes, firsts, words)
                n = len(starts) - 1
                filled = np.flatnonzero(np.diff(starts))
                signature = np.full((BANDS * ROWS, n), 0xFFFFFFFF, np.uint32)
                low = shingles.astype(np.uint32)
                for k in range(BANDS * ROWS if len(filled) else 0):
                    signature[k, filled] = np.minimum.reduceat((low ^ _FLIP[k]) * _SCALE[k], starts[filled])
                rows = signature.T.reshape(n, BANDS, ROWS).astype(np.uint64)
                bands = W.mix((rows * _FOLD).sum(2, dtype=np.uint64)).view(np.int64)
                sizes, digests = np.zeros(n, np.int64), np.zeros((n, 2), np.int64)
                for i in range(n):
                    distinct = np.unique(shingles[starts[i]:starts[i + 1]])
                    sizes[i] = len(distinct)
                    digests[i] = np.frombuffer(xxhash.xxh3_128_digest(distinct.tobytes()), np.int64)
                short = np.ascontiguousarray(signature.T.astype(np.uint8))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, n), pa.array(sizes), pa.array(np.diff(offsets)),
                    pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.ravel()),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                ], ["id", "n_shingles", "n_bytes", "set_high", "set_low", "bands", "signature"])

    return sign


def _with_leaders(members: DataFrame) -> DataFrame:
    """Groups of a leader (side 0) and a bounded share of those who share a
    bucket with it (side 1)."""
    leaders = members.where(_draw() == F.col("leader_draw")).select("bucket", F.col("id").alias("leader"))
    pairs = members.join(leaders, "bucket").where("id <> leader").select("leader", "id", "n_bytes").distinct()
    blocks = pairs.groupBy("leader").agg(_n_blocks())
    led = pairs.join(blocks, "leader").withColumn("block", _block_of("leader"))
    follow = led.select(F.struct(F.col("leader").alias("of"), "block", F.lit(0).alias("other")).alias("group"),
                        F.lit(1).alias("side"), "id", F.lit(None).cast("long").alias("component"))
    lead = follow.select("group").distinct().select(
        "group", F.lit(0).alias("side"), F.col("group.of").alias("id"), F.lit(None).cast("long").alias("component"))
    return follow.unionAll(lead)


def _in_blocks(members: DataFrame, components: DataFrame, scratch: Scratch) -> DataFrame:
    """Groups of two blocks of a bucket that still holds several components,
    so that any two of its members meet in one group."""
    known = scratch.keep(members.join(components, "id", "left")
                         .withColumn("component", F.coalesce("component", "id")), "known")
    mixed = scratch.keep(known.groupBy("bucket").agg(
        _n_blocks(), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high").drop("low", "high"), "mixed")
    placed = known.join(mixed, "bucket").withColumn("block", _block_of("bucket"))
    return (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.struct(F.col("bucket").alias("of"), F.least("block", "other").alias("block"),
                             F.greatest("block", "other").alias("other")).alias("group"),
                    (F.col("block") > F.col("other")).cast("int").alias("side"), "id", "component"))


def _n_blocks() -> F.Column:
    return F.ceil(F.sum("n_bytes") / BLOCK_BYTES).cast("int").alias("blocks")


def _block_of(group: str) -> F.Column:
    return F.pmod(F.xxhash64("id", group), F.col("blocks")).cast("int")


def _compared(groups: DataFrame, candidates: DataFrame, compare: Callable) -> DataFrame:
    return groups.join(candidates, "id").groupBy("group").applyInArrow(compare, _LINKS)


@cache
def least_matches(threshold: float) -> list[int]:
    """For each number of batches seen, the matches below which a pair is
    given up. With a uniform prior, m matches in n hashes leave a similarity
    of ``threshold`` or more the probability P(Binomial(n + 1, threshold) <= m)."""
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, m = 0.0, 0
        while True:
            total += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if total >= MISS:
                break
            m += 1
        out.append(m)
    return out


def _comparer(words: int, threshold: float) -> Callable:
    """Links within one group: side 0 against side 1, or all of side 0 if it stands alone."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        component = table.column("component")
        component = ids.copy() if component.null_count else component.to_numpy().copy()
        side = table.column("side").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        texts, sets = table.column("text"), {}

        def shingles(i: int) -> np.ndarray:
            if i not in sets:
                (_, data, offsets), = W.text_slices(texts.slice(i, 1))
                hashes, firsts, _, _ = W.word_hashes(data, offsets)
                sets[i] = np.unique(W.shingle_hashes(hashes, firsts, words)[0])
            return sets[i]

        alone = not side.any()
        right = np.arange(len(ids)) if alone else np.flatnonzero(side)
        out = []
        for i in range(len(ids)) if alone else np.flatnonzero(side == 0):
            others = right[right > i] if alone else right
            others = others[component[others] != component[i]]
            matches = np.zeros(len(others), np.int64)
            for step, least in enumerate(least_matches(threshold)):
                part = slice(step * BATCH, (step + 1) * BATCH)
                matches += (signatures[others, part] == signatures[i, part]).sum(1)
                others, matches = others[matches >= least], matches[matches >= least]
            if not len(others):
                continue
            own = shingles(i)
            each = [shingles(j) for j in others]
            sizes = np.array([len(x) for x in each])
            every = np.concatenate(each)
            at = np.minimum(np.searchsorted(own, every), len(own) - 1)
            common = np.add.reduceat((own[at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
            # Rounded so that a threshold like 0.8 holds where the ratio is exactly 4 to 5.
            similar = common >= np.round(threshold * (len(own) + sizes - common), 9)
            for j in others[similar]:
                if component[j] != component[i]:
                    out.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        a, b = np.array(out, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return compare
