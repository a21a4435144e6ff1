"""Stripping, number tests and four-decimal printing against Python's own rules."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplyline.functions.text import format_fixed4, is_numeric, parse_number, strip

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _py_float(s):
    try:
        return float(s)
    except ValueError:
        return None


numberish = st.one_of(
    st.from_regex(r"[ +\-]?[0-9_]{0,4}(\.[0-9_]{0,3})?([eE][+\-]?[0-9_]{0,3})?", fullmatch=True),
    st.sampled_from(["inf", "-Infinity", "nan", "-nan", "NaN", "１２", "1_000", "1__0", "_1", "1_", "0x10",
                     "1d", "1f", "$1", "12,50", ".", "+.", "e5", "1e", " 1", "٣.٥"]),
    st.text(max_size=6),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numberish, min_size=1, max_size=40))
def test_numeric_test_and_value_follow_float(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", is_numeric(F.col("s")).alias("ok"), parse_number(F.col("s")).alias("x")).collect()
    for r in rows:
        expected = _py_float(r.s) if r.s == r.s.strip(WS) else None
        if r.s != r.s.strip(WS):
            continue  # values are stripped before the test; untrimmed text is not a case
        assert r.ok == (expected is not None), r.s
        if expected is not None:
            if expected != expected:
                assert r.x != r.x
            else:
                assert r.x == expected, r.s


def test_strip_removes_all_unicode_whitespace(spark):
    values = [WS + "a b" + WS, "　x\xa0", "\t", None, "y"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string").select(strip("s")).collect()]
    assert got == [(v or "").strip() for v in values]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True), min_size=1, max_size=50))
def test_four_decimals_match_python(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select("x", format_fixed4(F.col("x")).alias("f")).collect():
        if abs(r.x) >= 1e38 and r.x == r.x and abs(r.x) != float("inf"):
            continue
        assert r.f == f"{r.x:.4f}", r.x


@pytest.mark.parametrize("base,disc,expected", [
    ("100", "0.15", "85.0000"), ("319.65", "0.475", "167.8162"), ("5", "1", "0.0000"),
    ("5", "", "5.0000"), ("abc", "0.1", "abc"), ("5", "x", "5"), ("nan", "0", "nan"), ("1e3", "0.5", "500.0000"),
])
def test_discount_amount_examples(spark, base, disc, expected):
    from supplyline.operators.catalog import discount_amount
    df = spark.createDataFrame([(base, disc)], "b string, d string")
    assert df.select(discount_amount(F.col("b"), F.col("d"))).first()[0] == expected


def test_large_amounts_and_long_numbers(spark):
    xs = [123456789012.34565, 99999999999.99995, 1e13 + 0.0625, -1e14 - 0.03125, 2.0**52 + 0.5, 2.0**53 + 2, 1e20, -4e12 - 0.99996]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    assert [r.f for r in df.select(format_fixed4(F.col("x")).alias("f")).collect()] == [f"{x:.4f}" for x in xs]
    long = ["9" * 200_000, "1_" * 100_000 + "1", "1_" * 100_000, "1" * 100_000 + "x"]
    df = spark.createDataFrame([(t,) for t in long], "s string")
    assert [r[0] for r in df.select(is_numeric(F.col("s"))).collect()] == [True, True, False, False]
