"""Encoding by token ranks against the tiktoken library."""

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from anomalog.llm import word_bpe
from anomalog.llm.queries import word_token_ids

RANKS = word_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
LIBRARY = tiktoken.Encoding("own", pat_str=word_bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})

TEXTS = [
    None, "", " ", "\n\n \t x  y", "I'll we've can't'S 'd", "Grüße, señor! 你好 🎉🎉 ​\x00", "a\x1c\x1d b\x85c\xa0d  e　",
    "1234 ５６ Ⅷ ½x", "<|endoftext|>", "=" * 5000, "a" * 20_000, "ab" * 9_999 + "é" * 999, " " * 3000 + "z", "the the the The", "éte �",
]


def encoded(spark, texts, **settings):
    docs = spark.createDataFrame([(i, t, [1], "x") for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>, n string")
    rows = word_bpe.encode_by_words(docs, RANKS, **settings)
    return {r.doc_id: (r.ids, bytes(r.own)) for r in rows.withColumn("own", word_bpe.decoded_bytes(F.col("ids"), RANKS)).collect()}


@pytest.mark.parametrize("common", [0, 9, 200_000])
def test_odd_texts(spark, common):
    want = {i: (LIBRARY.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS)}
    assert encoded(spark, TEXTS, common=common) == want


def test_no_rows(spark):
    assert encoded(spark, []) == {}


def test_random_words_merge_like_the_library():
    rng = random.Random(3)
    for _ in range(3000):
        word = "".join(rng.choice("etaoinshrlä") for _ in range(rng.randint(1, 90)))
        assert word_bpe.merged_bytes(word.encode(), RANKS) == LIBRARY.encode_ordinary(word)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_tables(spark, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], name)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    source = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = word_token_ids(spark, tables).collect()
    assert len(rows) == len(source)
    for r in rows:
        ids = LIBRARY.encode_ordinary(source[r.doc_id])
        assert tuple(r)[1:] == (len(ids), sha(" ".join(map(str, ids)).encode()), sha(source[r.doc_id].encode()))
