"""Words and word hashes of texts, the same for every operator that compares texts.

A word is a run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``); A-Z count as a-z. UTF-8 keeps ASCII bytes out of
longer characters, so both rules can be applied to bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Text hashed at a time: bounds the working arrays and keeps them in cache.
SLICE_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD_BYTE = np.ones(256, dtype=bool)
_IS_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_POSITION_FACTORS = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest slice needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            one = np.ones(1, dtype=np.uint64)
            size = max(n, SLICE_BYTES)
            self.up = np.concatenate([one, np.multiply.accumulate(np.full(size, _BASE))])
            self.down = np.concatenate([one, np.multiply.accumulate(np.full(size, _BASE_INVERSE))])
        return self.up[:n], self.down


_POWERS = _Powers()


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``size`` bytes, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends, row = np.cumsum(lengths, dtype=np.int64), 0
    while row < len(ends):
        end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + size, side="right")))
        yield batch.slice(row, end - row)
        row = end


def _hash_slice(data: np.ndarray, starts_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and the index of the first word of each text."""
    in_word = _IS_WORD_BYTE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[starts_at] = True
    before = np.concatenate([[False], in_word[:-1]]) & ~cut[:-1]
    after = np.concatenate([in_word[1:], [False]]) & ~cut[1:]
    first = np.flatnonzero(in_word & ~before)
    last = np.flatnonzero(in_word & ~after) + 1
    up, down = _POWERS.upto(len(data))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[data] * up)])
    return mixed((sums[last] - sums[first]) * down[first]), np.searchsorted(first, starts_at)


def hashed_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words in order; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        own = offsets[row : end + 1]
        hashes, first = _hash_slice(data[own[0] : own[-1]], own[:-1] - own[0])
        bounds = np.append(first, len(hashes))
        for i in range(end - row):
            yield hashes[bounds[i] : bounds[i + 1]]
        row = end


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of every run of ``size`` words; of the whole text if it has fewer, none if it has no word."""
    taken = min(size, len(words))
    if not taken:
        return words
    count = len(words) - taken + 1
    total = np.full(count, taken, dtype=np.uint64)
    for i in range(taken):
        total += words[i : i + count] * _POSITION_FACTORS[i]
    return mixed(total)
