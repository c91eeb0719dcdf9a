"""Families of anomalies against a comparison of all pairs."""

import random
import re
from anomalog.operators import families as operator
from anomalog.operators.families import known_families, text_families


def linked(a, b):
    return bool(a) and 5 * len(a & b) >= 3 * len(a | b)


def plain_families(texts):
    sets = {text: set(re.findall(r"\w+|[^\w\s]", text.lower())) for text in texts}
    family = {text: text for text in texts}
    for text in sorted(texts):
        joined = {family[other] for other in sets if other == text or linked(sets[text], sets[other])}
        family = {other: min(joined) if own in joined else own for other, own in family.items()}
    return family


def test_chains_copies_and_texts_without_tokens(spark):
    # Made-up messages: a chain of small changes, many variants of one message, and odd texts.
    chain = [" ".join(f"w{i}" for i in range(k, k + 8)) for k in range(0, 30)]
    variants = [f"disk {i} of the store is full now" for i in range(60)]
    odd = ["", " ", "a b", "B  a", "a, b", "one", "lone words here", "disk of nothing", None, "one"]
    texts = chain + variants + odd
    got = {r.text: r.family for r in text_families(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == plain_families(set(texts) - {None})
    assert text_families(spark.createDataFrame([], "text string")).count() == 0


def test_long_texts_that_only_meet_need_no_comparison(spark, monkeypatch):
    # Made-up traces that share some of their rare tokens with every other; only the last two are alike.
    draw = random.Random(5)
    traces = [" ".join(draw.sample([f"f{i}" for i in range(400)], 60)) for _ in range(40)]
    traces.append(traces[-1] + " and more")
    compare, pairs = operator.linked, []
    monkeypatch.setattr(operator, "linked", lambda met, sets: pairs.append(met.count()) or compare(met, sets))
    got = {r.text: r.family for r in text_families(spark.createDataFrame([(t,) for t in traces], "text string")).collect()}
    assert got == plain_families(traces) and len(set(got.values())) == 40
    assert sum(pairs) == 1


def test_new_texts_join_known_families(spark):
    known = spark.createDataFrame([("disk 1 is full", "disk 1 is full"), ("disk 2 is full", "disk 1 is full"), ("", "")], "text string, family string")
    new = spark.createDataFrame([("disk 2 is full",), ("DISK 7 is full",), ("",), (" ",), ("something else",), (None,)], "text string")
    got = {r.text: r.family for r in known_families(new, known).collect()}
    assert got == {"disk 2 is full": "disk 1 is full", "DISK 7 is full": "disk 1 is full", "": "", " ": None, "something else": None}
