"""Find passages of a text that repeat with a fixed period, and collapse them.

A run is a longest stretch of words in which words ``period`` apart are equal,
at least LEAST_WORDS words and three periods long. Runs are found with string
synchronising sets. At the scale t = 4, 8, 16, ... a position belongs to the
set if the hash of its t words, or of the t words t further on, is the least
among those between; equal surroundings thus select equal positions, and every
t positions hold a selected one. A run repeats its selected positions one
period later, so the distance to the next selected position with the same
context proposes a period. Inside passages of period t or less nearly every
position would be selected; they are left out, because the runs of such small
periods are known by then. Periods below 16 are found by comparing the text
with itself.

Every selected position is compared through hashes of 2, 4, 8, ... words, so a
proposed period is extended to its whole run in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from anomalog.llm.storage import prepare_workers
from anomalog.llm.words import mixed, slices

LEAST_WORDS = 24
LEAST_REPEATS = 3

# Periods below four times the first scale are compared directly.
FIRST_SCALE = 4

# Texts are searched together in groups of about this many bytes.
GROUP_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * _FACTOR + right)


class _Windows:
    """Hashes of every 1, 2, 4, ... neighbouring words."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.levels = [mixed(words.astype(np.uint64) + _FACTOR)]
        size = 1
        while 2 * size <= longest:
            last = self.levels[-1]
            self.levels.append(_joined(last[:-size], last[size:]))
            size *= 2

    def of(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each position in ``at``."""
        level = min(size.bit_length(), len(self.levels)) - 1
        hashes = self.levels[level]
        return _joined(hashes[at], hashes[at + size - (1 << level)])

    def common(self, a: np.ndarray, b: np.ndarray, direction: int) -> np.ndarray:
        """How many words are equal after (1) or before (-1) positions a < b."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            hashes, size = self.levels[level], 1 << level
            left, right = (a, b) if direction > 0 else (a - size, b - size)
            inside = (left >= 0) & (right < len(hashes))
            equal = inside & (hashes[np.where(inside, left, 0)] == hashes[np.where(inside, right, 0)])
            step = np.where(equal, size, 0)
            total += step
            a += direction * step
            b += direction * step
        return total


def _small_periods(words: np.ndarray) -> list[np.ndarray]:
    """Runs (start, end, period) of all periods below four first scales."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    for period in range(1, min(4 * FIRST_SCALE, len(words))):
        equal = np.zeros(len(words) - period + 2, dtype=np.int8)
        np.equal(words[period:], words[:-period], out=equal[1:-1].view(bool))
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= max(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([start[long], end[long], np.full(long.sum(), period)], axis=1))
    return found


def _selected(windows: _Windows, scale: int, size: int) -> np.ndarray:
    """The synchronising positions of one scale among the first ``size`` words."""
    own = windows.levels[scale.bit_length() - 1][: size - scale + 1]
    least, width = own, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], own[scale:])
    return np.flatnonzero((least == own[:-scale]) | (least == own[scale:]))


def _outside(at: np.ndarray, context: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose context lies in none of ``runs``."""
    if not len(at) or not len(runs):
        return at
    last = runs[:, 1] - context
    some = last >= runs[:, 0]
    starts, ends = np.sort(runs[some, 0]), np.sort(last[some])
    return at[np.searchsorted(starts, at, side="right") == np.searchsorted(ends, at, side="left")]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs as rows (start, end, smallest period), ordered by start and period.

    ``words`` holds numbered words of several texts, the longest text first,
    each followed by a number that occurs nowhere else; ``lengths`` counts the
    words of each text without that number.
    """
    found = _small_periods(words)
    # The texts that are long enough for a scale lie in front.
    within = lambda scale: int((lengths[lengths >= 4 * LEAST_REPEATS * scale] + 1).sum())
    windows = _Windows(words[: within(FIRST_SCALE)], int(lengths.max(initial=0)))
    scale = FIRST_SCALE
    while size := within(scale):
        at = _selected(windows, scale, size)
        known = np.concatenate(found)
        known = known[known[:, 2] <= scale]
        # For periods of 4 to 5 scales a context of 6 scales is longer than
        # the period and one scale, yet leaves room for its copy, and so on.
        for quotient in range(4, 8):
            context = (quotient + 2) * scale
            own = _outside(at[at + context <= size], context, known)
            keys = windows.of(own, context)
            order = np.argsort(keys, kind="stable")
            keys, own = keys[order], own[order]
            again = keys[1:] == keys[:-1]
            if quotient == 4:
                # Longer contexts can only recur where this one does or was left out.
                recurs = np.zeros(len(own), dtype=bool)
                recurs[:-1] |= again
                recurs[1:] |= again
                at = np.union1d(own[recurs], np.setdiff1d(at, own, assume_unique=True))
            first, second = own[:-1][again], own[1:][again]
            period = second - first
            fits = (period >= quotient * scale) & (period < (quotient + 1) * scale)
            first, second, period = first[fits], second[fits], period[fits]
            start = first - windows.common(first, second, -1)
            end = second + windows.common(first, second, 1)
            long = end - start >= LEAST_REPEATS * period
            found.append(np.stack([start[long], end[long], period[long]], axis=1))
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch proposed with several periods has the smallest; the others are its multiples.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes | None]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text and its words without the repetitions."""
    cut = [(text or b"").split() for text in texts]
    lengths = np.array([len(words) for words in cut])
    searched = [i for i in np.argsort(-lengths, kind="stable") if lengths[i] >= LEAST_WORDS]
    numbers = _Numbers()
    parts = []
    for i in searched:
        parts.append(np.fromiter(map(numbers.__getitem__, cut[i]), dtype=np.int64, count=lengths[i]))
        parts.append(np.array([-1 - i]))
    runs: list[list[dict]] = [[] for _ in texts]
    if searched:
        first = np.concatenate([[0], np.cumsum(lengths[searched] + 1)])
        for start, end, period in find_runs(np.concatenate(parts), lengths[searched]).tolist():
            place = int(np.searchsorted(first, start, side="right")) - 1
            runs[searched[place]].append({"start": start - int(first[place]), "length": end - start, "period": period})
    for i, own in enumerate(runs):
        if own:
            kept = np.ones(lengths[i], dtype=bool)
            for run in own:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            cut[i] = [word for word, keep in zip(cut[i], kept) if keep]
    return runs, [b" ".join(words) for words in cut]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, text and runs: every text with each of its runs cut to one period.

    ``runs`` is an array of (start, length, period) in words from 0, ordered by
    start and period. Words are runs of characters other than ASCII white
    space and count as equal only if all their bytes are; in the new text they
    are joined by single spaces. A null or empty text has no runs and gives an
    empty text. Repeated rows give repeated results; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", GROUP_BYTES):
                runs, texts = _search(part["text"].cast(pa.binary()).to_pylist())
                columns = [part["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(runs, RUN_TYPE)]
                yield pa.record_batch(columns, ["doc_id", "text", "runs"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, text string, runs array<struct<start:bigint,length:bigint,period:bigint>>"
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)
