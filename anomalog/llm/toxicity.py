"""Toxicity by compression distance.

Zstandard dictionaries are made from labelled text: one of ordinary text, one
of wording that only toxic text has, and one of wording that toxic text has far
more often. A window of a text that a toxic dictionary compresses clearly
better than the ordinary one counts as a hit. Words common to both classes
stand in all dictionaries at the same place, so lengths differ only through
what sets the classes apart. Hits are turned into a score by thresholds
calibrated on the labelled texts: the share of toxic texts among those with as
many hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.llm.storage import prepare_workers, written
from anomalog.llm.words import ascii_lower

# Labelled documents that the dictionaries and thresholds are fitted on, taken
# in the order of their id's hash.
FITTED_DOCUMENTS = 10_000

# Entries that set a class apart, and common words, in a dictionary.
OWN_ENTRIES, SHARED_WORDS = 64, 96

# An entry is a word or how words begin. It follows at least so many different
# words in toxic text and is so many times as frequent there. Its own counts
# must show that this isn't chance, by a likelihood ratio (G) that one entry in
# about a million reaches without cause; how frequent other entries are, perhaps
# of another language, plays no part.
LEAST_CONTEXTS, LEAST_RATIO, LEAST_EVIDENCE = 4, 8.0, 24.0
BEGINNING_LENGTHS = (2, 10)

# Words compressed at a time, and the bytes that a hit saves at least. A match
# of the shortest entry, LEAST_ENTRY bytes, with the separator before it saves 4
# and now and then 3; windows without an entry nearly always save none.
WINDOW_WORDS = 8
LEAST_MATCH, SAVED_BYTES = 7, 3
LEAST_ENTRY = 4

# A window with wording that ordinary text lacks weighs STRONG_WEIGHT. Of the
# others, their number in each RATE_WINDOWS windows counts, up to MOST_WEAK.
STRONG_WEIGHT, RATE_WINDOWS, MOST_WEAK = 6, 50, 7

# Stands before every word. In dictionaries, END follows every word; no text has
# it, so a match never takes the separator of the next word, nor joins the end of
# an entry to it.
SEPARATOR, END = b"   ", b"_"

# Every window stands between these bytes. The first are in both dictionaries,
# so that zstandard always finds a match and never stores a window raw; it
# looks for no match in the last bytes.
ANCHOR = b"0123456789:;<=>?@[]{}"
TAIL = b"~!~!~!~!~"

MOST_HITS = 31


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries (ordinary, only toxic, more often toxic) and the share of toxic texts by hits."""

    dictionaries: tuple[bytes, bytes, bytes]
    shares: tuple[float, ...]


def _letters_only() -> bytes:
    table = bytearray(range(256))
    table[65:91] = table[97:123]
    for byte in [*range(65), *range(91, 97), *range(123, 128)]:
        table[byte] = 32
    return bytes(table)


_LETTERS = _letters_only()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor that only replaces matches.

    With this strategy and a target length, zstandard doesn't entropy-code the
    other bytes. Doing so would change lengths by more than a match saves.
    """
    parameters = zstandard.ZstdCompressionParameters(
        window_log=13, hash_log=13, chain_log=12, search_log=1, min_match=LEAST_MATCH, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=0, write_dict_id=0,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def spelled(text: str) -> list[bytes]:
    """The text's words, each with a capital first letter, so that dictionaries match whole beginnings."""
    return text.encode().translate(_LETTERS).title().split()


def weighted_hits(docs: DataFrame, dictionaries: tuple[bytes, bytes, bytes]) -> DataFrame:
    """doc_id and hits, 0 to MOST_HITS, of every text."""
    prepare_workers(docs.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_ordinary, by_strong, by_weak = (_compressor(d).compress for d in dictionaries)

        def hits(text: str | None) -> int:
            words = spelled(text or "")
            strong = weak = 0
            for i in range(0, len(words), WINDOW_WORDS):
                window = SEPARATOR.join([ANCHOR, *words[i : i + WINDOW_WORDS], TAIL])
                ordinary = len(by_ordinary(window))
                if ordinary - len(by_strong(window)) >= SAVED_BYTES:
                    strong += 1
                elif ordinary - len(by_weak(window)) >= SAVED_BYTES:
                    weak += 1
            weak = min(MOST_WEAK, weak * RATE_WINDOWS * WINDOW_WORDS // max(1, len(words)))
            return min(STRONG_WEIGHT * strong + weak, MOST_HITS)

        for batch in batches:
            found = pa.array([hits(text.as_py()) for text in batch["text"]], pa.int32())
            yield pa.record_batch([batch["doc_id"], found], ["doc_id", "hits"])

    return docs.select("doc_id", "text").mapInArrow(compare, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, hits int")


def _apart(entries: list[str], most: int) -> list[str]:
    """The first ``most`` entries of which none begins another."""
    kept: list[str] = []
    for entry in entries:
        if len(kept) < most and not any(entry.startswith(k) or k.startswith(entry) for k in kept):
            kept.append(entry)
    return kept


def _listed(words: list[str]) -> bytes:
    return b"".join(SEPARATOR + word + END for word in spelled(" ".join(words)))


def _dictionaries(labelled: DataFrame) -> tuple[bytes, bytes, bytes]:
    """Dictionary contents from rows of text and toxic.

    A word counts once for each different word before it, so copies of one
    text lend its words no weight.
    """
    spaced = F.regexp_replace(ascii_lower(F.col("text")), r"[\x00-\x60\x7b-\x7f]+", " ")
    words = labelled.select("toxic", F.filter(F.split(spaced, " "), lambda w: w != "").alias("words"))
    before = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i - 1).alias("before")))
    contexts = words.select("toxic", F.explode(before).alias("p")).select("toxic", "p.word", "p.before").distinct()
    counts = [F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o")]
    contexts = written(contexts.groupBy("word").agg(*counts), "word-contexts")
    totals = contexts.agg(F.coalesce(F.sum("t"), F.lit(0)).alias("t"), F.coalesce(F.sum("o"), F.lit(0)).alias("o")).first()

    low, high = BEGINNING_LENGTHS
    lengths = F.sequence(F.lit(low), F.least(F.lit(high), F.length("word")))
    beginnings = F.filter(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n)), lambda b: F.octet_length(b) >= LEAST_ENTRY)
    starts = contexts.where(F.octet_length("word") >= LEAST_ENTRY).where(F.length("word") >= low).select("t", "o", F.explode(beginnings).alias("entry"))
    sums = starts.groupBy("entry").agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
    ratio = F.col("t") * (totals.o + 1) / ((F.col("o") + 0.5) * (totals.t + 1))
    usual = (totals.t + 1) / (totals.t + totals.o + 2)
    surprise = lambda n, share: F.col(n) * F.ln(F.greatest(n, F.lit(1)) / ((F.col("t") + F.col("o")) * share))
    evidence = 2 * (surprise("t", usual) + surprise("o", 1 - usual))
    telling = sums.where((F.col("t") >= LEAST_CONTEXTS) & (ratio >= LEAST_RATIO) & (evidence >= LEAST_EVIDENCE)).orderBy(F.desc("t"), F.desc(F.length("entry")), "entry")
    rows = telling.limit(OWN_ENTRIES * (high - low + 1)).collect()
    in_ordinary = {r.entry: r.o > 0 for r in rows}
    # A match can cover just the beginning of an entry. The longest beginning that
    # doesn't set the classes apart stands in every dictionary, and the entry has
    # to save enough beyond it.
    common = {e: next((e[:n] for n in range(len(e) - 1, 0, -1) if len(e[:n].encode()) >= LEAST_ENTRY and e[:n] not in in_ordinary), "") for e in in_ordinary}
    own = _apart([e for e in in_ordinary if len(e.encode()) - len(common[e].encode()) >= SAVED_BYTES], OWN_ENTRIES)
    weak = [e for e in own if any(in_ordinary.get(e[:n]) for n in range(len(common[e]) + 1, len(e) + 1))]
    strong = [e for e in own if e not in weak]
    commons = sorted({common[e] for e in own} - {""})
    both = contexts.where(F.octet_length("word") >= LEAST_ENTRY).orderBy(F.desc(F.least("t", "o")), "word").limit(SHARED_WORDS).collect()
    shared = [r.word for r in both if not r.word.startswith(tuple(own))]
    contents = [_listed(entries + [c for c in commons if not any(e.startswith(c) for e in entries)]) for entries in ([], strong, weak)]
    size = max(map(len, contents))
    return tuple(c.rjust(size, END) + _listed(shared) + ANCHOR for c in contents)


def _rising_shares(counts: dict[int, tuple[int, int]]) -> tuple[float, ...]:
    """Share of toxic texts for each number of hits, pooled so that it never falls; counts: hits -> (toxic, all)."""
    blocks: list[list[float]] = []
    for hits in range(MOST_HITS + 1):
        toxic, total = counts.get(hits, (0, 0))
        blocks.append([toxic, total, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return tuple(float(s) for s in np.repeat([(t + 0.5) / (n + 1) for t, n, _ in blocks], [int(w) for *_, w in blocks]))


def fit(docs: DataFrame, labels: DataFrame, fitted: int = FITTED_DOCUMENTS) -> ToxicityModel:
    """A model from ``fitted`` labelled documents; ``labels`` has doc_id and toxic (0 or 1).

    Rows with a null id, text or label are left out. Without toxic examples
    every text gets the same low score.
    """
    some = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fitted)
    labelled = written(docs.select("doc_id", "text").where("text is not null").join(some, "doc_id"), "labelled-texts")
    dictionaries = _dictionaries(labelled)
    hits = weighted_hits(labelled, dictionaries).join(some, "doc_id")
    rows = hits.groupBy("hits").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("n")).collect()
    return ToxicityModel(dictionaries, _rising_shares({r.hits: (r.toxic, r.n) for r in rows}))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, 0 to 1, of every text; a null text scores like an empty one.

    Repeated rows give repeated rows. Other columns are ignored.
    """
    shares = F.array(*map(F.lit, model.shares))
    return weighted_hits(docs, model.dictionaries).select("doc_id", F.get(shares, F.col("hits")).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    toxic = score(docs, model).where(F.col("score") >= threshold).select(F.col("doc_id").alias("_toxic_id")).distinct()
    return docs.join(toxic, F.col("doc_id") == F.col("_toxic_id"), "left_anti")
