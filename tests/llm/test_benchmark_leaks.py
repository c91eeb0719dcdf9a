"""Benchmark passages in documents against a comparison at every position."""

import random

from anomalog.llm.decontamination import find_leaks, least_score


def plain_leaks(docs, items):
    found = set()
    for doc, text in docs.items():
        words = (text or "").lower().split()
        for item, passage in items.items():
            own = (passage or "").lower().split()
            best = 0
            for start in range(1 - len(own), len(words)):
                score = 0
                for i, word in enumerate(own):
                    if 0 <= start + i < len(words):
                        score = max(0, score + (1 if words[start + i] == word else -1))
                        best = max(best, score)
            if len(own) >= 5 and best >= least_score(len(own)):
                found.add((doc, item, best))
    return found


def test_leaks_equal_a_comparison_at_every_position(spark):
    rng = random.Random(6)
    sentence = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    items = {i: " ".join(sentence(n)) for i, n in enumerate([3, 4, 5, 6, 7, 8, 9, 15, 16, 24, 40, 90])}
    items[50], items[51] = items[3], None
    docs = {0: None, 1: "", 2: "a b"}
    for passage in [p for p in items.values() if p] * 6:
        copy = passage.split()
        for place in range(len(copy)):
            if rng.random() < 0.08:
                copy[place] = "Other"
        first = rng.choice([0, 0, len(copy) // 3])
        docs[len(docs)] = " ".join([*sentence(rng.randint(0, 60)), *copy[first:], *sentence(rng.randint(0, 60))]).upper()
    got = find_leaks(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in got} == plain_leaks(docs, items)
    assert len(got) == len({(r.doc_id, r.item_id) for r in got})
    assert {2, 3, 4} <= {r.item_id for r in got} and not {0, 1} & {r.item_id for r in got}
