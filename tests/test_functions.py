"""Cleaning expressions and exact rounding."""

import pytest
from pyspark.sql import functions as F

from govlens.functions import (
    blank_to_null,
    half_up_div,
    half_up_pct,
    logical_table_key,
    parse_count,
    parse_flag,
    title_label,
    trim_spaces,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("true", True), (" true ", True), ("\ttrue\n", True), ("Y", True), ("yes", True), ("1", True), ("T", True),
        ("false", False), ("N", False), ("no", False), ("0", False), ("f", False),
        ("on", None), ("1.0", None), ("maybe", None), ("", None), ("N/A", None), (None, None),
        (" true", None),
    ],
)
def test_parse_flag(spark, raw, expected):
    assert one(spark, parse_flag, raw) is expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("42", 42), (" 42 ", 42), ("\t7", 7), ("+7", 7), ("-1", -1), ("007", 7),
        ("12.0", None), ("1e3", None), ("1,204", None), ("", None), ("  ", None), (None, None),
        ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
        (" 12", None),
    ],
)
def test_parse_count(spark, raw, expected):
    assert one(spark, parse_count, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        (" highly CONFIDENTIAL ", "Highly Confidential"),
        ("öffentlich", "Öffentlich"),
        ("non-public", "Non-public"),
        ("secret  data", "Secret  Data"),
        ("  ", None),
        ("", None),
        (None, None),
    ],
)
def test_title_label(spark, raw, expected):
    assert one(spark, title_label, raw) == expected


def test_trimming_keeps_tabs_and_no_break_spaces(spark):
    assert one(spark, trim_spaces, "\tx ") == "\tx"
    assert one(spark, trim_spaces, "x  ") == "x "
    assert one(spark, trim_spaces, "   ") == ""
    assert one(spark, blank_to_null, "   ") is None
    assert one(spark, blank_to_null, " a ") == "a"


@pytest.mark.parametrize(
    "names,key",
    [
        (("s", None, "c", "t"), "s.unknown_database.c.t"),
        (("s", "", "c", "t"), "s..c.t"),
        (("s", "d", "c", None), "s.d.c"),
        ((None, None, None, None), "unknown_system.unknown_database.unknown_schema"),
        ((" s ", " d", "c ", " t "), "s.d.c.t"),
    ],
)
def test_logical_table_key(spark, names, key):
    df = spark.createDataFrame([names], "a string, b string, c string, d string")
    assert df.select(logical_table_key("a", "b", "c", "d").alias("k")).first()["k"] == key


@pytest.mark.parametrize(
    "num,den,expected",
    [(1, 2, 1), (3, 2, 2), (5, 2, 3), (1, 3, 0), (2, 3, 1), (0, 5, 0), (7, 0, None), (10**17, 3, 33333333333333333)],
)
def test_half_up_div(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "a long, b long")
    assert df.select(half_up_div("a", "b").alias("q")).first()["q"] == expected


def test_half_up_pct_rounds_exact_ties_up(spark):
    # 3 of 16 is 18.75%; 1 of 8 is 12.5%; 1 of 800 is 0.125%.
    df = spark.createDataFrame([(3, 16), (1, 8), (1, 800)], "a long, b long")
    out = [r[0] for r in df.select(half_up_pct("a", "b", 1)).collect()]
    assert out == [18.8, 12.5, 0.1]
    out2 = [r[0] for r in df.select(half_up_pct("a", "b", 2)).collect()]
    assert out2 == [18.75, 12.5, 0.13]
