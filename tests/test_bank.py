"""Bank campaign tables against expected-result SQL; outcome model quality on held-out clients."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.jobs import bank
from tests.conftest import assert_matches_sql

CASES = [
    (bank.client_table_query, bank.CLIENT_TABLE_SQL),
    (bank.campaign_table_query, bank.CAMPAIGN_TABLE_SQL),
    (bank.economics_table_query, bank.ECONOMICS_TABLE_SQL),
    (bank.success_by_month_query, bank.SUCCESS_BY_MONTH_SQL),
    (bank.text_profile_query, bank.TEXT_PROFILE_SQL),
    (bank.category_counts_query, bank.CATEGORY_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_bank_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_bank_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def _raw(spark, rows):
    return spark.createDataFrame(rows, bank.CAMPAIGN_SCHEMA)


def test_labels_flags_and_dates(spark):
    rows = [  # made-up clients
        (1, 30, "admin.", "single", "basic.9y", "unknown", "yes", "MAY", 3, 100, 1, 0, "success", 93.0, 1.0, "yes"),
        (2, 40, "unknown", "married", "unknown", "no", None, "dec", 31, 50, 2, 1, "nonexistent", 94.0, 2.0, "no"),
    ]
    raw = _raw(spark, rows)
    clients = {r.client_id: r for r in bank.client_table(raw).collect()}
    assert clients[1].job == "admin_" and clients[1].education == "basic_9y"
    assert clients[2].job == "unknown" and clients[2].education is None
    assert clients[1].credit_default is False and clients[1].mortgage is True and clients[2].mortgage is False
    camp = {r.client_id: r for r in bank.campaign_table(raw).collect()}
    assert camp[1].last_contact_date == dt.date(2022, 5, 3) and camp[2].last_contact_date == dt.date(2022, 12, 31)
    assert camp[1].previous_outcome is True and camp[2].campaign_outcome is False


def test_impossible_date_fails(spark):
    rows = [(1, 30, "a", "s", "b", "no", "no", "feb", 30, 1, 1, 0, "failure", 1.0, 1.0, "no")]
    with pytest.raises(Exception):
        bank.campaign_table(_raw(spark, rows)).collect()


def test_outcome_model_held_out_quality(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = bank.outcome_model_query(spark, sf001)
    raw = bank.load_campaign(spark, f"{sf001}/bank_marketing.parquet")
    _, held = bank.holdout_split(raw)
    assert scored.count() == held.count()
    labelled = scored.join(bank.with_label(held).select("client_id", "label"), "client_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.75
    stats = labelled.groupBy().avg("probability", "label").collect()[0]
    assert abs(stats[0] - stats[1]) <= 0.03


def test_run_split_checks_shapes(spark, sf0001, scratch):
    checks = bank.run_split(spark, f"{sf0001}/bank_marketing.parquet", scratch).collect()
    assert len(checks) == 3 and all(r.ok for r in checks)
