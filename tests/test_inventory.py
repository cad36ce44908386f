"""Each generic operator on small made-up rows, including the NULL cases that trip SQL and pandas apart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators import aggregates, clean, select, windows
from tablewright.sources.database import read_sql_table, save_table
from tablewright.sources.files import read_csv_table, write_csv


def _df(spark):
    rows = [  # made-up people
        (1, "ann", 30, 1.5, "a.b", dt.datetime(2024, 1, 1, 9, 15)),
        (2, "bob", None, float("nan"), "unknown", dt.datetime(2024, 1, 1, 10, 5)),
        (3, None, 40, None, "c", dt.datetime(2024, 2, 3, 9, 45)),
    ]
    return spark.createDataFrame(rows, "id BIGINT, name STRING, age BIGINT, score DOUBLE, tag STRING, ts TIMESTAMP_NTZ")


def test_projection_helpers(spark):
    df = _df(spark)
    assert select.select_columns(df, ["tag", "id"]).columns == ["tag", "id"]
    assert select.rename_columns(df, {"name": "person", "absent": "x"}).columns[1] == "person"
    assert "score" not in select.drop_columns(df, ["score"]).columns
    assert select.select_by_type(df).columns == ["id", "age", "score"]
    assert select.select_by_type(df, numeric=False).columns == ["name", "tag", "ts"]
    assert select.derive_columns(df, {"twice": F.col("id") * 2}).collect()[2]["twice"] == 6
    parts = select.split_table(df, "id", {"who": ["name"], "what": ["tag", "score"]})
    assert parts["who"].columns == ["id", "name"] and parts["what"].count() == 3


def test_filters_keep_sql_and_pandas_semantics_apart(spark):
    df = _df(spark)
    assert sorted(r.id for r in select.where_not_equal(df, "name", "ann").collect()) == [2, 3]  # NULL kept
    assert [r.id for r in select.where_in(df, "tag", ["c", "C"]).collect()] == [3]
    assert [r.id for r in select.where_contains(df, "tag", r"\.", regex=True).collect()] == [1]
    assert [r.id for r in select.where_contains(df, "tag", "know", regex=False).collect()] == [2]
    assert [r.id for r in select.where_null(df, "name").collect()] == [3]


def test_sorting_puts_nulls_last(spark):
    df = _df(spark)
    assert [r.id for r in select.sort_rows(df, [("age", False)]).collect()] == [3, 1, 2]
    assert [r.id for r in select.sort_rows(df, ["name"]).collect()] == [1, 2, 3]
    assert [r.id for r in select.limit_rows(df, 2, ["id"]).collect()] == [1, 2]


def test_cleaning_helpers(spark):
    df = _df(spark)
    filled = clean.fill_constant(df, {"name": "Unknown", "age": 0})
    assert [r.name for r in filled.collect()] == ["ann", "bob", "Unknown"]
    assert filled.schema["age"].dataType == df.schema["age"].dataType
    assert [r.tag for r in clean.sentinel_to_null(df, "tag", "unknown").collect()] == ["a.b", None, "c"]
    assert [r.score for r in clean.nan_to_null_columns(df).collect()] == [1.5, None, None]
    assert clean.drop_nulls(df, ["name", "age"]).count() == 1
    cast = clean.cast_types(df, {"age": "double", "id": "string"})
    assert cast.schema["age"].dataType.simpleString() == "double" and cast.collect()[0]["id"] == "1"
    levels = clean.category_levels(df, "tag")
    coded = clean.with_category_codes(df, "tag", levels)
    assert sorted((r.tag, r.code) for r in coded.collect()) == [("a.b", 0), ("c", 1), ("unknown", 2)]


def test_aggregate_helpers(spark):
    df = _df(spark)
    one = aggregates.global_summary(df, {"n": F.count(F.lit(1)), "users": F.count_distinct("name")}).collect()[0]
    assert (one.n, one.users) == (3, 2)
    assert [tuple(r) for r in aggregates.group_count(df, [F.to_date("ts").alias("d")], "n").collect()][0][1] == 2
    assert aggregates.group_count(df, ["name"], drop_null_keys=True).count() == 2
    errors = aggregates.filtered_count(df, F.col("age") >= 35, ["tag"], "n")
    assert [tuple(r) for r in errors.collect()] == [("c", 1)]
    means = aggregates.group_mean_rounded(df, [F.lit(1).alias("k")], "age", "m").collect()[0]
    assert means.m == 35.0
    even = aggregates.group_mean_rounded(df, [F.lit(1).alias("k")], "score", "m", half_even=True).collect()[0]
    assert even.m is not None  # NaN is not skipped by avg: callers turn NaN into NULL first
    hourly = {r.request_hour: r.n for r in aggregates.by_hour(df, "ts", {"n": F.count(F.lit(1))}).collect()}
    assert hourly == {9: 2, 10: 1}
    monthly = {r.month: r.n for r in aggregates.by_month(df, "ts", {"n": F.count(F.lit(1))}).collect()}
    assert monthly == {dt.date(2024, 1, 1): 2, dt.date(2024, 2, 1): 1}
    assert aggregates.distinct_values(df, "name").count() == 3
    assert aggregates.mean_rounded_double("score") is not None


def test_previous_in_order_over_a_small_table(spark):
    months = spark.createDataFrame([(dt.date(2024, 1, 1), 5), (dt.date(2024, 3, 1), 7)], "m DATE, total BIGINT")
    got = windows.previous_in_order(months, [F.col("m")], {"prev": "total"}).orderBy("m").collect()
    assert [r.prev for r in got] == [None, 5]


def test_csv_table_and_catalog_table(spark, scratch):
    df = _df(spark).drop("ts")
    write_csv(df, f"{scratch}/people.csv")
    read_csv_table(spark, f"{scratch}/people.csv", "people_csv", df.schema)
    assert spark.sql("SELECT count(*) FROM people_csv WHERE name IS NULL").collect()[0][0] == 1
    save_table(df, "people_table", f"{scratch}/people_table")
    assert read_sql_table(spark, "people_table").count() == 3


def test_threshold_filter(spark):
    df = spark.createDataFrame([(399,), (400,), (None,), (500,)], "s INT")
    assert sorted(r.s for r in select.where_compare(df, "s", ">=", 400).collect()) == [400, 500]
    assert [r.s for r in select.where_compare(df, "s", ">", 499).collect()] == [500]
    with pytest.raises(ValueError):
        select.where_compare(df, "s", "!~", 1)
