"""Masking, duration parsing and number formatting agree with Python's own."""

import math
import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from anomalog.functions.keys import split_bucket, stable_row_id
from anomalog.functions.text import compose_text, normalize_message, parse_duration, with_python_float_text


MASK_CASES = [
    ("from 10.0.0.1:80", "from [IP]:80"),
    ("999.999.999.999", "[IP]"),
    ("1.2.3.4.5", "[IP].5"),
    ("1234.1.1.1", "1234.1.1.1"),
    ("v1.2.3.4", "v1.2.3.4"),
    ("User7 user7 User7x _User7 User", "[USER] user7 User7x _User7 User"),
    ("User1.2.3.4.5", "[USER].[IP]"),
    ("яUser7", "яUser7"),
    ("User٧", "[USER]"),
    ("\u00e9User7", "\u00e9User7"),
    ("e\u0301User7", "e\u0301[USER]"),
    (None, "None"),
]


def _normalize(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m string")
    return [r.n for r in df.select(normalize_message(F.col("m")).alias("n")).collect()]


def test_mask_edge_cases(spark):
    got = _normalize(spark, [c for c, _ in MASK_CASES])
    assert got == [e for _, e in MASK_CASES]


DURATIONS = {
    "28ms": 28.0, "28": 28.0, "28 ms": 28.0, "1e3ms": 1000.0, "-5ms": -5.0, " 7.5 ": 7.5, "1.": 1.0, ".5ms": 0.5, "1_000ms": 1000.0, "٣ms": 3.0,
    "2s": 0.0, "28MS": 0.0, "28msms": 0.0, "ms": 0.0, "n/a": 0.0, "28d": 0.0, "0x1p3": 0.0, "28ms ": 0.0, "": 0.0, None: 0.0,
    "inf": math.inf, "-Infinity": -math.inf, "1e400ms": math.inf, "28.3ms": float(np.float32(28.3)),
}


def test_duration_edge_cases(spark):
    df = spark.createDataFrame([(v,) for v in DURATIONS], "t string")
    assert {r.t: r.v for r in df.select("t", parse_duration(F.col("t")).alias("v")).collect()} == DURATIONS
    assert math.isnan(spark.createDataFrame([("nan",)], "t string").select(parse_duration(F.col("t"))).first()[0])


text_chars = st.sampled_from(list("0123456789.Userms _-+eE:/x٣я́ ") + ["User", "1.2.3.4", "nan", "inf"])


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(text_chars, max_size=12).map("".join), min_size=1, max_size=30))
def test_masking_leaves_nothing_to_mask_and_changes_nothing_else(spark, values):
    once = _normalize(spark, values)
    assert _normalize(spark, once) == once
    for value, masked in zip(values, once):
        kept = re.split(r"\[IP\]|\[USER\]", masked)
        assert re.fullmatch(".*?".join(map(re.escape, kept)), value, re.S)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(width=32, allow_nan=False), min_size=1, max_size=40))
def test_a_written_duration_reads_back(spark, values):
    df = spark.createDataFrame([(i, f"{v!r}ms") for i, v in enumerate(values)], "i int, t string")
    assert [r.v for r in df.select("i", parse_duration(F.col("t")).alias("v")).orderBy("i").collect()] == values


@pytest.mark.parametrize("value", [28.0, 28.299999237060547, -5.0, 1000.0, 1e16, 1e15, 1e-5, 1e-4, 0.0, -0.0,
                                   123456789.0, 3.4028234663852886e38, float("inf"), float("nan"), 1.401298464324817e-45, 1e-300])
def test_float_text_matches_repr(spark, value):
    df = spark.createDataFrame([(value,)], "v double")
    got = with_python_float_text(df, "v", "s").collect()[0].s
    assert got == repr(value)


@settings(max_examples=50, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(width=32, allow_nan=False, allow_infinity=False, max_value=999999986991104.0, min_value=-999999986991104.0), min_size=1, max_size=40))
def test_float_text_matches_repr_for_single_precision(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r.s for r in with_python_float_text(df, "v", "s").collect()]
    assert got == [repr(float(v)) for v in values]


def test_composed_text(spark):
    df = spark.createDataFrame([("ERROR", "ServiceB", "denied [USER]", "28.0")], "l string, s string, m string, t string")
    row = df.select(
        compose_text(F.col("l"), F.col("s"), F.col("m"), F.col("t")).alias("a"),
        compose_text(F.col("l"), F.col("s"), F.col("m")).alias("b"),
    ).collect()[0]
    assert row.a == "LOGLEVEL=ERROR SERVICE=ServiceB TIME=28.0 TEXT=denied [USER]"
    assert row.b == "LOGLEVEL=ERROR SERVICE=ServiceB TEXT=denied [USER]"


def test_split_bucket_matches_md5(spark):
    import hashlib

    ids = [0, 1, 7, 42, 123456789, 2**40]
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    got = [r.b for r in df.select(split_bucket(F.col("k")).alias("b")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_stable_row_ids_are_distinct_and_repeatable(spark):
    rows = [(f"uploads/f{f}.csv", n) for f in range(20) for n in range(1, 50)]
    df = spark.createDataFrame(rows, "file_name string, line_no int")
    a = df.select("file_name", "line_no", stable_row_id(F.col("file_name"), F.col("line_no")).alias("id"))
    b = df.repartition(7).orderBy(F.rand(3)).select(
        "file_name", "line_no", stable_row_id(F.col("file_name"), F.col("line_no")).alias("id")
    )
    got_a = {(r.file_name, r.line_no): r.id for r in a.collect()}
    got_b = {(r.file_name, r.line_no): r.id for r in b.collect()}
    assert got_a == got_b
    assert len(set(got_a.values())) == len(rows)
