"""Runs of repeated passages against a direct comparison at every period."""

import random

import numpy as np
import pytest

from anomalog.llm.periodic_runs import _search, collapse_runs


def direct(words):
    """Every longest stretch of each period, kept where no smaller period explains it."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(rng):
    """Made-up words: pieces that repeat with random periods, some nested, among random words."""
    words = []
    for _ in range(rng.randint(1, 5)):
        kind = rng.choice("abc" if rng.random() < 0.5 else "abcdefghijklmnop")
        alphabet = "ab" if kind < "c" else "abcdefgh"
        unit = [rng.choice(alphabet) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 16, 17, 23, 31, 40, 64, 90]))]
        if rng.random() < 0.3:
            unit = unit[:3] * rng.randint(2, 12) + unit[3:6]
        n = int(len(unit) * rng.choice([1, 2, 2.9, 3, 3.1, 4, 7.5]))
        words += [unit[i % len(unit)] for i in range(n)] + [rng.choice("xyzab") for _ in range(rng.randint(0, 6))]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_a_direct_comparison(seed):
    rng = random.Random(seed)
    cut = [repetitive(rng) for _ in range(150)]
    runs, texts = _search([" ".join(words).encode() for words in cut])
    for words, own, text in zip(cut, runs, texts):
        want = direct(words)
        assert [(r["start"], r["length"], r["period"]) for r in own] == want, words
        assert text.decode() == collapsed(words, want)


def test_odd_rows(spark):
    texts = [None, "", " \n\t", "one", "a " * 23, "a\x0b" * 24, "A a " * 12, "é 🎉 x\n" * 12, "w " * 200_000, "x" * 300_000]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(None, "b " * 30, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n long")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()}
    assert got[0] == got[1] == got[2] == ([], "") and got[3] == ([], "one")
    assert got[4] == ([], " ".join("a" * 23)) and got[5] == ([(0, 24, 1)], "a")
    assert got[6] == ([(0, 24, 2)], "A a") and got[7] == ([(0, 24, 2)], "é 🎉 x")
    assert got[8] == ([(0, 200_000, 1)], "w") and got[9] == ([], texts[9]) and got[None] == ([(0, 30, 1)], "b")
    assert collapse_runs(docs).count() == 12 and collapse_runs(docs.limit(0)).count() == 0


def test_long_periods_in_a_long_text():
    rng = np.random.default_rng(5)
    unit = rng.integers(0, 50, 7001)
    words = np.concatenate([rng.integers(0, 50, 999), np.tile(unit, 4)[:21_500], rng.integers(50, 99, 5000)]).astype(str)
    (runs,), _ = _search([" ".join(words).encode()])
    assert max(runs, key=lambda r: r["length"])["period"] == 7001


def test_a_text_that_is_one_run():
    runs, texts = _search([b"a b " * 40, b"c " * 60])
    assert runs == [[{"start": 0, "length": 80, "period": 2}], [{"start": 0, "length": 60, "period": 1}]] and texts == [b"a b", b"c"]
    assert _search([b"c " * 60]) == ([runs[1]], [b"c"])
