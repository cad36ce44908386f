"""Supplement merge and health profiles against expected-result SQL, plus banding and NaN traps."""

from __future__ import annotations

import pytest

from tablewright.jobs import supplements
from tablewright.operators.profile import describe_numeric, histogram
from tests.conftest import assert_matches_sql

CASES = [
    (supplements.daily_merge_query, supplements.DAILY_MERGE_SQL),
    (supplements.required_check_query, supplements.REQUIRED_CHECK_SQL),
    (supplements.experiment_outcomes_query, supplements.EXPERIMENT_OUTCOMES_SQL),
    (supplements.dose_effect_query, supplements.DOSE_EFFECT_SQL),
    (supplements.null_counts_query, supplements.NULL_COUNTS_SQL),
    (supplements.describe_readings_query, supplements.DESCRIBE_READINGS_SQL),
    (supplements.histogram_readings_query, supplements.HISTOGRAM_READINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_supplements_match_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_supplements_match_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_age_bands_are_right_closed(spark):
    ages = [17.0, 17.5, 18.0, 25.0, 65.0, 66.0, None]
    health = spark.createDataFrame([(f"u{i}", "2024-01-01", 1.0, 1.0, "7h", 1.0) for i in range(len(ages))],
                                   supplements.HEALTH_SCHEMA)
    profiles = spark.createDataFrame([(f"u{i}", f"u{i}@example.test", a) for i, a in enumerate(ages)],
                                     supplements.PROFILES_SCHEMA)
    usage = spark.createDataFrame([], supplements.USAGE_SCHEMA)
    experiments = spark.createDataFrame([], supplements.EXPERIMENTS_SCHEMA)
    got = {r.user_id: r.user_age_group for r in supplements.merge_daily(health, usage, experiments, profiles).collect()}
    assert [got[f"u{i}"] for i in range(len(ages))] == [
        "Under 18", "18-25", "18-25", "18-25", "56-65", "Over 65", "Unknown"]


def test_malformed_date_fails(spark):
    health = spark.createDataFrame([("u", "2024-13-45", 1.0, 1.0, "7h", 1.0)], supplements.HEALTH_SCHEMA)
    empty = {n: spark.createDataFrame([], s) for n, s in (("u", supplements.USAGE_SCHEMA),
                                                          ("e", supplements.EXPERIMENTS_SCHEMA),
                                                          ("p", supplements.PROFILES_SCHEMA))}
    with pytest.raises(Exception):
        supplements.merge_daily(health, empty["u"], empty["e"], empty["p"]).collect()


def test_quartiles_interpolate_and_histogram_counts_add_up(spark):
    rows = [(float(v), 5.0) for v in (1, 2, 3, 4)] + [(float("nan"), 5.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "x DOUBLE, k DOUBLE")
    d = {r.column_name: r for r in describe_numeric(df, ["x", "k"]).collect()}
    assert (d["x"].p25, d["x"].p50, d["x"].p75) == (1.75, 2.5, 3.25)
    assert d["x"]["count"] == 4 and d["k"]["std"] == 0.0
    h = histogram(df, ["x", "k"], 100).collect()
    assert sum(r["count"] for r in h if r.column_name == "x") == 4
    k = [r for r in h if r.column_name == "k"]
    assert len(k) == 1 and k[0].bin == 51 and k[0].bin_start == 5.0 and k[0]["count"] == 6
    top = [r for r in h if r.column_name == "x" and r.bin == 100]
    assert top and top[0]["count"] == 1
