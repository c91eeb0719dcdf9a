"""Byte-level BPE over the distinct words of a corpus, by a table of token ranks.

The rank file lists every token's bytes with its rank, which is also its id. A
word is encoded by merging, again and again, the leftmost neighbours that form
the token of lowest rank. The distinct words of the corpus are counted, and the
most common ones are merged by Spark itself: higher-order functions fold the
merges over the array of a word's bytes, with the ranks as a literal map. What
they give goes to every task, where it covers most of every text. Words beyond
that bounded dictionary, and words too long for a fold that takes quadratic
time, are merged with a heap in the task that meets them.

Bytes are written as text in which character n stands for byte n (ISO-8859-1),
because Spark's map keys and arrays of pieces are easiest to handle as text.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.llm.storage import prepare_workers, written
from anomalog.llm.words import slices

# Where texts are cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Most words that are merged once and sent to every task, and their most bytes.
# They bound memory only: all other words are merged where they stand.
COMMON_WORDS = 200_000
COMMON_BYTES = 64

# Words that a worker remembers beside the common ones.
REMEMBERED_WORDS = 100_000

# Texts are cut in groups of about this many bytes.
GROUP_BYTES = 1 << 21

# The rank map is split by a checksum, since Spark searches a map from its start.
MAP_PARTS = 8192

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """The tokens of a rank file: base64 text and rank on every line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(word: Column, ranks: Ranks) -> Column:
    """The tokens of a word, both written as one character for each byte."""
    parts: list[dict[str, int]] = [{} for _ in range(MAP_PARTS)]
    for token, rank in ranks.items():
        text = token.decode("latin-1")
        parts[zlib.crc32(text.encode()) % MAP_PARTS][text] = rank
    table = F.from_json(F.lit(json.dumps(parts, ensure_ascii=False)), "array<map<string,int>>")

    def rank_of(token: Column) -> Column:
        return F.try_element_at(F.get(table, (F.crc32(token) % MAP_PARTS).cast("int")), token)

    def merge(tokens: Column, _: Column) -> Column:
        # The last token has no right neighbour and so no rank.
        pairs = F.transform(tokens, lambda token, i: rank_of(F.concat(token, F.get(tokens, i + 1))))
        first = _bound(pairs, lambda ranked: F.array_position(ranked, F.array_min(ranked)).cast("int"))
        joined = lambda i: F.concat(
            F.slice(tokens, F.lit(1), i - 1), F.array(F.concat(F.get(tokens, i - 1), F.get(tokens, i))), F.slice(tokens, i + 2, F.size(tokens))
        )
        return _bound(first, lambda i: F.when(i > 0, joined(i)).otherwise(tokens))

    return F.aggregate(F.sequence(F.lit(1), F.length(word)), F.split(word, ""), merge)


def merged_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Token ids of a word: a short one by looking through its pairs, a long one with a heap."""
    return (_merged_short if len(word) <= COMMON_BYTES else _merged_long)(word, ranks)


def _merged_short(word: bytes, ranks: Ranks) -> list[int]:
    get, none = ranks.get, len(ranks) + 256
    cuts = list(range(len(word) + 1))
    pairs = [get(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = get(word[cuts[i] : cuts[i + 2]], none)
        if i:
            pairs[i - 1] = get(word[cuts[i - 1] : cuts[i + 1]], none)
    return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merged_long(word: bytes, ranks: Ranks) -> list[int]:
    size = len(word)
    end = list(range(1, size + 1))  # of the token that starts here; 0 inside a token
    before = list(range(-1, size))  # start of the token before the one that starts here
    pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapify(pairs)

    def offer(start: int, stop: int) -> None:
        rank = ranks.get(word[start:stop])
        if rank is not None:
            heappush(pairs, (rank, start, stop))

    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of the two tokens has grown since
        end[start], end[middle], before[stop] = stop, 0, start
        if stop < size:
            offer(start, end[stop])
        if start:
            offer(before[start], stop)
    return [ranks[word[i : end[i]]] for i in range(size) if end[i]]


def count_words(docs: DataFrame) -> DataFrame:
    """word, n: runs of letters, with the space before them, and how often they occur.

    Only words that repeat within a group of texts are counted there: the
    others are not common enough to be worth merging ahead.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = re.compile(r" ?[^\W\d_]+").findall
        for batch in batches:
            for part in slices(batch, "text", 4 * GROUP_BYTES):
                words = Counter()
                for text in part["text"].to_pylist():
                    words.update(letters(text or ""))
                again = {word: n for word, n in words.items() if n > 1}
                yield pa.record_batch([pa.array(again.keys(), pa.string()), pa.array(again.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(words: DataFrame, ranks: Ranks, most: int) -> dict[str, bytes]:
    """Ids of up to ``most`` of the most frequent words, packed as 32-bit integers."""
    words = words.where(F.octet_length("word") <= COMMON_BYTES)
    # The least count that lets no more than ``most`` words through.
    counts = words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most).collect()
    total, least = 0, None
    for row in counts:
        total += row.words
        if total > most:
            break
        least = row.n
    if least is None:
        return {}
    as_bytes = F.decode(F.encode("word", "UTF-8"), "ISO-8859-1")
    tokens = words.where(F.col("n") >= least).select("word", merged(as_bytes, ranks).alias("tokens"))
    ids = lambda row: np.array([ranks[token.encode("latin-1")] for token in row.tokens], dtype="<i4").tobytes()
    return {row.word: ids(row) for row in tokens.toLocalIterator()}


def encode_by_words(docs: DataFrame, ranks: Ranks, common: int = COMMON_WORDS) -> DataFrame:
    """doc_id and ids: the token ids of every text, an array of integers.

    ``ranks`` must hold every single byte. A null text counts as empty and has
    no ids. Repeated rows give repeated results; columns other than doc_id and
    text are ignored. ``common`` bounds the dictionary and changes no result.
    """
    prepare_workers(docs.sparkSession)
    known = common_words(written(count_words(docs), "bpe-words"), ranks, common)
    shared = docs.sparkSession.sparkContext.broadcast((known, ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_ids, own_ranks = shared.value
        cut = regex.compile(PATTERN).findall

        class Remembered(dict):
            def __missing__(self, word: str) -> bytes:
                ids = common_ids.get(word)
                if ids is None:
                    ids = np.array(merged_bytes(word.encode(), own_ranks), dtype="<i4").tobytes()
                self[word] = ids
                return ids

        remembered = Remembered()
        for batch in batches:
            for part in slices(batch, "text", GROUP_BYTES):
                if len(remembered) > REMEMBERED_WORDS:
                    remembered.clear()
                packed = [b"".join(map(remembered.__getitem__, cut(text or ""))) for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))
                yield pa.record_batch([part["doc_id"], ids], ["doc_id", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids array<int>")


def decoded_bytes(ids: Column, ranks: Ranks) -> Column:
    """The bytes that an array of ids stands for: the tokens' bytes one after the other."""
    tokens = [""] * (1 + max(ranks.values()))
    for token, rank in ranks.items():
        tokens[rank] = token.decode("latin-1")
    table = F.from_json(F.lit(json.dumps(tokens, ensure_ascii=False)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")
