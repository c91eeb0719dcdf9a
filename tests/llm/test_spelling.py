"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from anomalog.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def variants(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n long")
    return {tuple(r) for r in spelling_variants(docs, **settings).select("word", "n", "n_near", "form", "form_n", "root").collect()}


@pytest.mark.parametrize("min_chars", [1, 6])
def test_variants_equal_a_comparison_of_all_pairs(spark, min_chars):
    """Words made up for the test: edits of edits of a few stems, with very different counts."""
    rng = random.Random(min_chars)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 12))) for _ in range(40)] + ["banana", "bananana", "aaaaaaa"]
    for _ in range(400):
        word, i = rng.choice(words), rng.randint(0, 12)
        words.append(rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abé") + word[i:], word[:i] + "b" + word[i + 1 :]]) or "a")
    text = [w for w in words for _ in range(rng.choice([1, 5, 5, 25, 26, 130, 700]))]
    rng.shuffle(text)
    counts = Counter(w for w in text if len(w) >= min_chars)
    want = plain_variants({w: n for w, n in counts.items() if n >= 5})
    assert len({row[5] for row in want if row[3]}) > 3
    assert variants(spark, [(i, " ".join(text[i::7]), "clash", 1) for i in range(7)], min_chars=min_chars) == want


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "x", 1), (None, "Straße STRAßE strasse", "x", 1)] * 5 + [(3, "z" * 300_000 + " 12 \n", "x", 1)] * 5
    assert variants(spark, rows) == {("straße", 10, 0, None, None, "straße"), ("strasse", 5, 0, None, None, "strasse"), ("z" * 300_000, 5, 0, None, None, "z" * 300_000)}
    assert variants(spark, []) == set()
