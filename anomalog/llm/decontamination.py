"""Find benchmark passages in documents, also where words were substituted.

Fixed masks pick some word positions of a short window and ignore the others,
so two windows that differ only at ignored positions share a hash. Such a hit
fixes an alignment of document and benchmark item, which is then compared word
by word; a substituted word costs a point, it does not end the match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.llm.storage import prepare_workers
from anomalog.llm.words import hashed_texts, mixed

# Word positions that each mask compares; gaps are ignored positions.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7), (0, 1, 4, 6, 8))

# Matched words less substituted words that prove a leak: half of the item,
# within these bounds. An item with fewer words than the lower one has to match
# completely.
LEAST_SCORE, MOST_SCORE = 8, 12

# Benchmark text sent to the executors at a time. A larger benchmark is
# searched for in several passes over the documents.
BLOCK_BYTES = 8 << 20

_FACTORS = np.random.default_rng(10).integers(0, 1 << 62, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 22


def least_score(n_words: int) -> int:
    """The score that proves a leak of an item of ``n_words``."""
    return min(n_words, MOST_SCORE, max(LEAST_SCORE, n_words // 2))


def masked_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """One hash for each window of the mask's span, of its compared positions only."""
    count = max(0, len(words) - mask[-1])
    total = np.zeros(count, dtype=np.uint64)
    for factor, offset in zip(_FACTORS, mask):
        total += words[offset : offset + count] * factor
    return mixed(total)


class SeedIndex:
    """Sorted masked hashes of benchmark items."""

    def __init__(self, items: pa.Table) -> None:
        """``items``: columns item_id and text."""
        self.item_ids = items["item_id"].combine_chunks()
        self.items = list(hashed_texts(items["text"]))
        self.seeds = []
        for mask in MASKS:
            hashes = [masked_hashes(item, mask) for item in self.items]
            keys = np.concatenate([np.empty(0, np.uint64), *hashes])
            items = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
            places = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h in hashes)])
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
            seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((mask, keys[order], items[order], places[order], seen))

    def alignments(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, document position of the item's first word) of every seed hit."""
        found: set[tuple[int, int]] = set()
        for mask, keys, items, places, seen in self.seeds:
            hashes = masked_hashes(words, mask)
            at = np.flatnonzero(seen[hashes >> np.uint64(64 - _FILTER_BITS)])
            first, last = np.searchsorted(keys, hashes[at]), np.searchsorted(keys, hashes[at], side="right")
            for i in np.flatnonzero(last > first):
                hit = slice(first[i], last[i])
                found.update(zip(items[hit].tolist(), (at[i] - places[hit]).tolist()))
        return found

    def leaks(self, words: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """item -> (score, first word, end word) of its best overlap, where that proves a leak."""
        best: dict[int, tuple[int, int, int]] = {}
        for item, start in sorted(self.alignments(words)):
            own = self.items[item]
            low, high = max(0, start), min(len(words), start + len(own))
            points = np.where(words[low:high] == own[low - start : high - start], 1, -1)
            sums = np.concatenate([[0], np.cumsum(points)])
            gains = sums - np.minimum.accumulate(sums)
            end = int(np.argmax(gains))
            score = int(gains[end])
            if score >= least_score(len(own)) and score > best.get(item, (0,))[0]:
                begin = int(np.argmin(sums[: end + 1]))
                best[item] = (score, low + begin, low + end)
        return best


def benchmark_blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """The benchmark's items in blocks of a bounded size."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        yield SeedIndex(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents, a row for each document and item.

    Returns doc_id, item_id, first_word and end_word (the overlap's word
    positions in the document, end exclusive) and score (matched less
    substituted words). Items of five to seven words are found where they stand
    complete. Null and empty texts match nothing, nor do items of fewer than
    five words, which ordinary text holds by chance. Repeated documents and items
    give repeated rows. Other columns of either table are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, first_word int, end_word int, score int"
    found = spark.createDataFrame([], schema)
    for index in benchmark_blocks(benchmark):
        sent = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = sent.value
            for batch in batches:
                rows = [
                    (row, item, first, end, score)
                    for row, words in enumerate(hashed_texts(batch["text"]))
                    for item, (score, first, end) in index.leaks(words).items()
                ]
                row, item, first, end, score = (pa.array(c, pa.int32()) for c in (zip(*rows) if rows else [[]] * 5))
                columns = [batch["doc_id"].take(row), index.item_ids.take(item), first, end, score]
                yield pa.record_batch(columns, ["doc_id", "item_id", "first_word", "end_word", "score"])

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark passage, with all their columns."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked_id")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("_leaked_id"), "left_anti")
