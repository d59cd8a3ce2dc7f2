"""Encoders against the libraries whose vocabularies they use; the store against an exact round trip."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from revstream.llm import byte_bpe as B, token_store as S
from revstream.session import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n x", "x\t y　 z\x1c w \x85 v", "it's we'll 'S 12 345", "<|endoftext|> ok",
       "ééé 日本語 🙂🙂", "ab" * 3000, "q" * 4001, " " * 500 + "x", "!?" * 700 + "\n" * 99, "word " * 3000]


def texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    return docs.unionByName(spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id long, text string"))


def test_bpe_equals_the_library(spark, data_root):
    rank_file = B.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, rank_file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=B.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = texts(spark, data_root).withColumn("ids", B.encode_text("text", rank_file))
    for row in df.withColumn("back", B.decode_ids("ids", rank_file)).collect():
        assert row.ids == library.encode_ordinary(row.text or ""), row.doc_id
        assert bytes(row.back) == (row.text or "").encode()


def test_merges_on_random_vocabularies():
    """Ranks in no sensible order, where a merge can bring up a pair of lower rank."""
    rng = random.Random(4)
    for _ in range(300):
        tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(25)}
        order = [b"a", b"b", b"c", *rng.sample(sorted(tokens), len(tokens))]
        ranks = {token: i for i, token in enumerate(order)}
        piece = bytes(rng.choices(b"abc", k=rng.randint(1, 30)))
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while piece not in ranks:
            pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if piece not in ranks:
            packed = B.merge_ranks([b"a", piece, b"cab"], B.Vocabulary(ranks))[1]
            assert np.frombuffer(packed, np.int32).tolist() == [ranks[p] for p in parts]


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_store_round_trip(spark, data_root, monkeypatch, block_bytes):
    monkeypatch.setattr(S, "BLOCK_BYTES", block_bytes)
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    library = Tokenizer.from_str(tokenizer_json)
    library.encode_special_tokens = True
    df, path = texts(spark, data_root), new_run_dir(spark, "test_store")
    S.write_token_store(df, path, tokenizer_json, end_id=2)
    want, start = {}, 0
    for row in df.orderBy("doc_id").collect():
        want[row.doc_id] = (start, library.encode(row.text or "", add_special_tokens=False).ids + [2])
        start += len(want[row.doc_id][1])
    got = {r.id: (r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in S.read_token_store(spark, path).collect()}
    assert got == want
    for i in (-3, 0, 57):
        assert S.read_document(spark, path, i) == want[i][1]
    assert S.read_document(spark, path, 10**9) is None


def test_store_of_no_documents(spark):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = new_run_dir(spark, "test_store")
    S.write_token_store(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_json, end_id=2)
    assert S.read_token_store(spark, path).count() == 0
