import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import encode_tokens
from feewise.llm.bpe import Pieces, TokenCodec, Vocabulary, encode, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "re", "ve", "ll", " ", "  ", "\n", "\t", "a", "Z", "é", "ß", "1", "²", "!", "\x00", "　", " ", "😀", "中文", "\x1c", " '", "'s", "\r\n"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_and_bytes_equal_a_reference_encoder(ranks):
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(3)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 30))) for _ in range(3000)] + [None, "", "x" * 5000, "ab " * 400_000]
    vocabulary = Vocabulary(ranks)
    for text, packed in zip(texts, encode(texts, Pieces(ranks)), strict=True):
        ids = np.frombuffer(packed, "<u4")
        assert ids.tolist() == reference.encode_ordinary(text or "")
        assert vocabulary.decode(ids, vocabulary.ends(ids)) == (text or "").encode()


def test_both_ways_of_merging_agree(ranks):
    pieces, rnd = Pieces(ranks), random.Random(4)
    for _ in range(500):
        data = "".join(rnd.choices("abenrst", k=rnd.randint(1, 40))).encode()
        assert pieces.merge(data) == pieces.merge_long(data)


def test_columns_round_trip(spark, documents, ranks):
    texts = ["Two words.", None, "", "naïve 中文 😀"]
    codec = TokenCodec(spark, ranks)
    rows = documents(texts).withColumn("e", codec.encode("text")).select("text", "e.*")
    got = {r[0]: bytes(r[1]) for r in rows.select("text", codec.decode("token_ids", "token_ends")).collect()}
    assert got == {t: (t or "").encode() for t in texts}
    assert documents([]).select(codec.encode("text")).count() == 0


def test_checksums_are_those_of_the_reference(spark, documents, ranks):
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["Two words.", None, "", "naïve 中文 😀", "some  words\n and more " * 40_000]
    for row in documents(texts).select("text", TokenCodec(spark, ranks).checksums("text").alias("s")).select("text", "s.*").collect():
        ids = np.array(reference.encode_ordinary(row["text"] or ""), "<u4")
        sums = [hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), (row["text"] or "").encode())]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [len(ids), *sums]


def test_tokens_take_the_place_of_columns_with_their_names(spark, documents):
    docs = documents(["Two words.", None]).withColumns({name: F.lit(1) for name in ("tokens", "token_ids", "n_tokens", "doc")})
    got = encode_tokens(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["tokens"], r["doc"], r["n_tokens"]) for r in got] == [(1, 1, 3), (1, 1, 0)]
