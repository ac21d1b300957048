import datetime as dt

import pytest
from pyspark.sql import functions as F

from pacekeep.functions.cleaning import (
    clean_numeric,
    lap_number,
    parse_pace,
    parse_sheet_date,
    round_half_away,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.5", 12.5),
        ("  7 \t", 7.0),
        ("-3.25", -3.25),
        ("+.5", 0.5),
        ("5.", 5.0),
        ("1e3", 1000.0),
        ("", None),
        ("   ", None),
        ("#REF!", None),
        ("#VALUE!", None),
        ("NaN", None),
        ("1,618", None),
        ("1_000", None),
        ("1d", None),
        (None, None),
    ],
)
def test_clean_numeric(spark, text, expected):
    assert _one(spark, clean_numeric, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("8", 480),
        ("8.4", 520),
        ("8.46", 526),
        ("8.75", 555),
        (" 5.3 ", 330),
        ("8.461", None),
        ("8:46", None),
        ("", None),
        ("#VALUE!", None),
        (None, None),
    ],
)
def test_parse_pace(spark, text, expected):
    assert _one(spark, parse_pace, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-05-01", dt.date(2026, 5, 1)),
        (" 2026/05/01 ", dt.date(2026, 5, 1)),
        ("2026-02-30", None),
        ("2026-5-1", None),
        ("2026/05-01", None),
        ("#REF!", None),
        ("Date", None),
        (None, None),
    ],
)
def test_parse_sheet_date(spark, text, expected):
    assert _one(spark, parse_sheet_date, text) == expected


@pytest.mark.parametrize("text, expected", [("1", 1), (" 10 ", 10), ("x", None), ("2.0", None), (None, None)])
def test_lap_number(spark, text, expected):
    assert _one(spark, lap_number, text) == expected


@pytest.mark.parametrize(
    "value, digits, expected",
    [(1.005, 2, 1.0), (5.005, 2, 5.01), (2.5, 0, 3.0), (-2.5, 0, -3.0), (12.0012, 2, 12.0), (0.285, 2, 0.28)],
)
def test_round_half_away_scales_before_rounding(spark, value, digits, expected):
    got = _one(spark, lambda c: round_half_away(c, digits), value, "v double")
    assert got == pytest.approx(expected, abs=1e-12)


def test_column_helpers_clean_several_columns(spark):
    from pacekeep.operators.staging import clean_numeric_columns, parse_pace_columns

    df = spark.createDataFrame([(" 12 ", "#REF!", "8.4", "8:40")], "a string, b string, p string, q string")
    row = parse_pace_columns(clean_numeric_columns(df, ["a", "b"]), ["p", "q"]).first()
    assert (row["a"], row["b"], row["p"], row["q"]) == (12.0, None, 520, None)


def _python_number(text):
    import re

    if text is None:
        return None
    t = text.strip(" \t")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def _python_pace(text):
    import re

    if text is None:
        return None
    t = text.strip(" \t")
    if not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", t):
        return None
    minutes, _, frac = t.partition(".")
    value = int(minutes) * 60 + int((frac + "00")[:2])
    return value if value < 2**31 else None


def test_cleaners_agree_with_a_plain_reading_on_random_text(spark):
    import random

    rnd = random.Random(7)
    alphabet = list("0123456789") * 3 + list(".eE+- \t,:#") + ["NaN", "REF!", "x"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 7))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", clean_numeric("v").alias("n"), parse_pace("v").alias("p")).collect()
    for row in got:
        want_n = _python_number(row["v"])
        assert (row["n"] is None and want_n is None) or row["n"] == want_n, row
        assert row["p"] == _python_pace(row["v"]), row
