"""Scalar helpers: rounding at exact halves, text parsing without matches, dates, bins and units."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright import functions as tw


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr.alias("out")).collect()[0]["out"]


@pytest.mark.parametrize("num,den,expected", [
    (1, 8, 0.13),        # 0.125: a true half goes away from zero
    (201, 200, 1.01),    # 1.005 exactly, although the double 1.005 is below the half
    (-1, 8, -0.13),
    (2, 3, 0.67),
    (10, 4, 2.5),
    (7, 0, None),
])
def test_ratio_rounded_half_up_is_exact(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n BIGINT, d BIGINT")
    assert df.select(tw.ratio_rounded_half_up("n", "d").alias("r")).collect()[0]["r"] == expected


def test_round_half_even(spark):
    assert _one(spark, tw.round_half_even("v", 2), 0.125, "DOUBLE") == 0.12
    assert _one(spark, tw.round_half_even("v", 0), 2.5, "DOUBLE") == 2.0


def test_nan_becomes_null(spark):
    assert _one(spark, tw.nan_to_null("v"), float("nan"), "DOUBLE") is None
    assert _one(spark, tw.nan_to_null("v"), 1.5, "DOUBLE") == 1.5


@pytest.mark.parametrize("text,expected", [
    ("7.5h", 7.5), ("8 H", 8.0), ("6.25", 6.25), ("7 hours", 7.0), ("~6.5h", 6.5), ("n/a", None), (None, None),
    ("-3h", 3.0),
])
def test_extract_number(spark, text, expected):
    assert _one(spark, tw.extract_number("v"), text, "STRING") == expected


def test_capitalize_first_only_touches_the_first_character(spark):
    assert _one(spark, tw.capitalize_first("v"), "mandarin CHINESE", "STRING") == "Mandarin chinese"
    assert _one(spark, tw.capitalize_first("v"), "", "STRING") == ""


@pytest.mark.parametrize("text,expected", [
    ("2025-01-15", dt.date(2025, 1, 15)), ("2025-02-30", None), ("31/01/2025", None), ("pending", None),
    ("", None), (" 2025-01-15", None), ("20250115", None), ("2025-1-5", None), (None, None),
])
def test_lenient_iso_dates(spark, text, expected):
    assert _one(spark, tw.try_parse_date("v"), text, "STRING") == expected
    sentinel = _one(spark, tw.parse_date_or_sentinel("v"), text, "STRING")
    assert sentinel == (expected or dt.date(1900, 1, 1))


def test_strict_dates_fail_on_junk(spark):
    with pytest.raises(Exception):
        _one(spark, tw.parse_date("v"), "2024-13-45", "STRING")
    with pytest.raises(Exception):
        _one(spark, tw.parse_date_two_digit_year("v"), "1998-01-01", "STRING")


def test_two_digit_year_pivot(spark):
    assert _one(spark, tw.parse_date_two_digit_year("v"), "01-02-68", "STRING") == dt.date(2068, 2, 1)
    assert _one(spark, tw.parse_date_two_digit_year("v"), "01-02-69", "STRING") == dt.date(1969, 2, 1)


def test_date_from_month_abbreviation_any_case(spark):
    df = spark.createDataFrame([("MAY", 3), ("dec", 31)], "m STRING, d BIGINT")
    got = [r[0] for r in df.select(tw.date_from_parts(2022, "m", "d")).collect()]
    assert got == [dt.date(2022, 5, 3), dt.date(2022, 12, 31)]


def test_month_helpers(spark):
    assert _one(spark, tw.month_label("v"), dt.date(2025, 3, 9), "DATE") == "2025-03"
    assert _one(spark, tw.month_start("v"), dt.date(2025, 3, 9), "DATE") == dt.date(2025, 3, 1)


def test_flags_treat_null_as_false(spark):
    assert _one(spark, tw.flag_equals("v", "yes"), None, "STRING") is False
    assert _one(spark, tw.flag_equals("v", "yes"), "yes", "STRING") is True
    assert _one(spark, tw.flag_equals("v", "yes"), "YES", "STRING") is False


def test_milligram_conversion(spark):
    df = spark.createDataFrame([(500.0, "MG"), (500.0, "Milligrams"), (2.0, "g"), (3.0, None)],
                               "a DOUBLE, u STRING")
    assert [r[0] for r in df.select(tw.convert_milligrams("a", "u")).collect()] == [0.5, 0.5, 2.0, 3.0]


def test_price_rating_and_duration_parsers(spark):
    assert _one(spark, tw.clean_price("v"), "1,234.00", "STRING") == 1234.0
    assert _one(spark, tw.clean_price("v"), "Free", "STRING") == 0.0
    assert _one(spark, tw.rating_stars("v"), "4 out of 5 stars12 ratings", "STRING") == 4.0
    assert _one(spark, tw.rating_count("v"), "4 out of 5 stars1,212 ratings", "STRING") == 1212.0
    assert _one(spark, tw.duration_minutes("v"), "3 hrs", "STRING") == 180
    assert _one(spark, tw.duration_minutes("v"), "12 mins", "STRING") == 12
    assert _one(spark, tw.duration_minutes("v"), "Less than 1 minute", "STRING") == 1


def test_concat_and_slice(spark):
    df = spark.createDataFrame([("2024-05", 7, None)], "p STRING, n INT, x STRING")
    row = df.select(tw.slice_text("p", 1, 4), tw.slice_text("p", -2, 2), tw.concat_text("p", "n"),
                    tw.concat_text("p", "x")).collect()[0]
    assert tuple(row) == ("2024", "05", "2024-05-7", None)


def test_nested_first_values_keep_document_order(spark):
    schema = "m MAP<STRING, STRING>, c MAP<STRING, STRUCT<name: STRING>>, a ARRAY<STRING>"
    df = spark.createDataFrame([('{"m": {"zz": "first", "aa": "second"}, "c": {"B": {"name": "bee"}}, "a": []}',)],
                               "j STRING").select(F.from_json("j", schema).alias("r")).select("r.*")
    row = df.select(tw.map_first_value("m"), tw.map_first_value("c", "name"), tw.array_first("a")).collect()[0]
    assert tuple(row) == ("first", "bee", None)


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(v,) for v in (17.0, 17.5, 25.0, 65.0, 66.0, None)], "v DOUBLE")
    expr = tw.bin_right_closed("v", [17, 25, 35, 45, 55, 65], ["18-25", "26-35", "36-45", "46-55", "56-65"],
                               below="Under 18", above="Over 65", missing="Unknown")
    assert [r[0] for r in df.select(expr).collect()] == ["Under 18", "18-25", "18-25", "56-65", "Over 65",
                                                           "Unknown"]


def test_exact_rounding_agrees_with_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9)), min_size=1, max_size=30))
    def check(pairs):
        df = spark.createDataFrame(pairs, "n BIGINT, d BIGINT")
        got = [r[0] for r in df.select(tw.ratio_rounded_half_up("n", "d")).collect()]
        want = [float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
        assert got == want

    check()
