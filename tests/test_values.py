"""Text conversions give the same values with ANSI mode on and off."""

import pytest

from lakeforge.functions.values import (
    code_prefix, decimal_comma, filter_equals, int_of_text, lenient_int, parse_decimal_comma, replace_columns,
    with_constant,
)

CASES = [
    # text, decimal comma, lenient int (month rule), integer text
    ("0000001234,56", 1234.56, None, None),
    (" 12,5 ", 12.5, None, None),
    ("-0,5", -0.5, None, None),
    (",5", 0.5, None, None),
    ("1.234,56", None, None, None),
    ("1.234", 1.234, 1, None),
    ("1.9", 1.9, 1, None),
    ("7.0", 7.0, 7, None),
    (" 7.0 ", 7.0, 7, None),
    ("03", 3.0, 3, 3),
    ("1_000", None, None, None),
    ("3000000000", 3.0e9, None, None),
    ("{ñ cls}", None, None, None),
    ("", None, None, None),
    ("abc", None, None, None),
    (None, None, None, None),
    (" 12 ", 12.0, 12, 12),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "v string")
        got = df.select(decimal_comma("v"), lenient_int("v"), int_of_text("v")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for case, row in zip(CASES, got):
        assert tuple(row) == case[1:], case


def test_code_prefix(spark):
    df = spark.createDataFrame([("355030",), ("7",), ("-123",), (None,), ("abc",), ("012345",)], "v string")
    assert [r[0] for r in df.select(code_prefix("v")).collect()] == [35, 7, -1, None, None, 1]


def test_filter_equals_coerces_the_literal(spark):
    df = spark.createDataFrame([(1,), (2,)], "Row bigint")
    assert [r.Row for r in filter_equals(df, "Row", "2").collect()] == [2]


def test_whole_table_conversions(spark):
    df = spark.createDataFrame([("1,5", "7.0"), (None, "x")], "pay string, month string")
    df = with_constant(parse_decimal_comma(df, ["pay"]), "ano", "2020", "int")
    df = replace_columns(df, {"mes": lenient_int("month")}, drop=["month"])
    assert df.dtypes == [("pay", "double"), ("ano", "int"), ("mes", "int")]
    assert [tuple(r) for r in df.collect()] == [(1.5, 2020, 7), (None, 2020, None)]
