"""Near-duplicate groups against an exact comparison of all pairs."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from anomalog.llm import near_dedup
from anomalog.llm.queries import near_duplicate_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def exact_groups(texts):
    sets = {doc: shingle_set(text) for doc, text in texts.items()}
    group = {doc: doc for doc in sets}

    def top(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    holders = defaultdict(list)
    for doc, own in sorted(sets.items()):
        shared = defaultdict(int)
        for shingle in own:
            for other in holders[shingle]:
                shared[other] += 1
            holders[shingle].append(doc)
        for other, both in shared.items():
            if 100 * both >= 75 * (len(own) + len(sets[other]) - both):
                low, high = sorted((top(doc), top(other)))
                group[high] = low
    return {doc: (len(sets[doc]), top(doc)) for doc in sets}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_groups_of_a_whole_table(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    source = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == exact_groups(source)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_edited_copies_chains_and_odd_rows(spark):
    chance = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    edited = []
    for _ in range(80):
        copy = list(words)
        for place in chance.sample(range(120), chance.randint(0, 5)):
            copy[place] = f"x{chance.random()}"
        edited.append(" ".join(copy))
    chain = [" ".join(f"c{i}" for i in range(5 * k, 5 * k + 60)) for k in range(40)]
    texts = [None, "", " \n", "one", "ONE", "one two", *edited, "Ä b", "ä b", *chain, "long " * 30000, "a b c d e", "a  b\nc d E", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == exact_groups(dict(enumerate(texts)))
    kept = near_dedup.first_of_each_group(docs)
    assert kept.count() == len({r.component_id for r in rows}) and set(kept.columns) == set(docs.columns)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_registers_merge_and_agree_as_often_as_sets_are_similar():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = near_dedup.sketch(hashes[:2000]), near_dedup.sketch(hashes[500:])
    assert (np.minimum(a, b) == near_dedup.sketch(hashes)).all()
    assert abs((a == b).mean() - 0.5) < 0.12
