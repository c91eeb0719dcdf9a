"""Personal data against plain patterns; the addresses and numbers are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from anomalog.llm import pii
from anomalog.llm.queries import personal_data

PLAIN = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and pii.passes_luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
)


def plain_spans(text):
    return sorted(
        (m.start(), rank, m.end())
        for rank, (_, pattern, holds) in enumerate(PLAIN)
        for m in re.finditer(pattern, text or "")
        if holds(m[0], re.sub("[^0-9]", "", m[0]))
    )


def test_patterns_on_random_texts():
    chance = random.Random(8)
    parts = ["a", "b.c", "@", ".", "-", "+", "1", "12", "255", "256", "0001", " ", "(", ")", "4111111111111111", "x@y.z", "1.2.3.4", "+1 (974) 555-3436", "%", "é", "\n"]
    for _ in range(30000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 14)))
        assert pii.pattern_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    source = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in personal_data(spark, folder).collect():
        spans = plain_spans(source[row.doc_id])
        joined = ",".join(f"{pii.KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(k == i for _, k, _ in spans) for i in range(4))
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))


def test_repeated_numbers_get_the_same_label(spark):
    calls = [f"please call +1 (97{i % 10}) 555-{1000 + i} before noon, room {i} is free" for i in range(300)]
    texts = [*calls, "call +1 (974) 555-3436 now\nor later " + "word " * 500 + "555-3436 again", "in 2020 we had 12 of 30", None, "", "9" * 100000, "@" * 5000]
    texts.append("call +1 (974) 555-3436 now" + "\nor later 555-3436 again" * 20)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    field = pii.fit(docs)
    found = {r.doc_id: r.spans for r in pii.find_personal_data(docs, field).collect()}
    assert [texts[300][s.start : s.end] for s in found[300] if s.added] == ["555-3436"]
    assert {s.kind for s in found[300]} == {"phone"}
    assert [texts[306][s.start : s.end] for s in found[306] if s.added] == ["555-3436"] * 20
    assert all(found[i] == [] for i in range(301, 306))
    assert pii.find_personal_data(docs.limit(0), pii.fit(docs.limit(0))).count() == 0


def test_fitting_texts_are_the_first_by_hash_however_rare_they_are(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 97 = 0, concat('call ', id), 'no clue') as text").repartition(16)
    wanted = docs.where("doc_id % 97 = 0").orderBy(F.xxhash64("doc_id")).limit(50).collect()
    assert pii.fitting_texts(docs, 50) == [r.text for r in wanted]
    assert len(pii.fitting_texts(docs, 1000)) == 207 and pii.fitting_texts(docs.limit(0)) == []
