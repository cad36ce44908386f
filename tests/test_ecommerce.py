"""E-commerce cleaning and summaries against expected-result SQL, plus step-order traps."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tablewright.jobs import ecommerce
from tests.conftest import assert_matches_sql

CASES = [
    (ecommerce.clean_orders_query, ecommerce.CLEAN_ORDERS_SQL),
    (ecommerce.sales_by_customer_query, ecommerce.SALES_BY_CUSTOMER_SQL),
    (ecommerce.quantity_by_product_query, ecommerce.QUANTITY_BY_PRODUCT_SQL),
    (ecommerce.sales_by_month_query, ecommerce.SALES_BY_MONTH_SQL),
    (ecommerce.profile_columns_query, ecommerce.PROFILE_COLUMNS_SQL),
    (ecommerce.products_bought_together_query, ecommerce.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (ecommerce.problem_orders_query, ecommerce.PROBLEM_ORDERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_ecommerce_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_ecommerce_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_impute_before_dedup_and_sentinel_dates(spark):
    rows = [  # made-up order lines: a duplicate that shifts the category mean, bad dates
        (1, "C1", "p", "A", 1, 100.0, "2025-01-05", "ES"),
        (1, "C1", "p", "A", 1, 100.0, "2025-01-05", "ES"),
        (2, "C2", "q", "A", 2, 400.0, "2025-02-30", "ES"),
        (3, "C3", "r", "A", 3, None, "31/01/2025", "ES"),
        (4, None, "s", "A", 1, 9999.0, "2025-01-06", "ES"),
        (5, "C5", "t", "B", 1, None, " 2025-01-07", "FR"),
        (6, "C6", "u", "B", 1, None, None, "FR"),
    ]
    raw = spark.createDataFrame(rows, ecommerce.ORDERS_SCHEMA)
    clean = {r.order_id: r for r in ecommerce.clean_orders(raw).collect()}
    assert sorted(clean) == [1, 2, 3, 5, 6]
    assert clean[3].unit_price == 200.0  # (100 + 100 + 400) / 3: the duplicate counts
    assert clean[5].unit_price is None and clean[5].total_sales is None
    assert clean[1].order_date == dt.date(2025, 1, 5)
    assert {clean[i].order_date for i in (2, 3, 5, 6)} == {dt.date(1900, 1, 1)}
    months = {r.order_month: r.total_sales for r in ecommerce.sales_by_month(ecommerce.clean_orders(raw)).collect()}
    assert months == {"2025-01": 100.0}
    cust = {r.customer_id: r.total_sales for r in ecommerce.sales_by_customer(ecommerce.clean_orders(raw)).collect()}
    assert cust["C5"] == 0.0 and cust["C3"] == 600.0


def test_written_output_audit_matches(spark, sf001):
    row = ecommerce.written_output_audit_query(spark, sf001).collect()[0]
    assert row.matches and row.missing_rows == 0 and row.extra_rows == 0


def test_audit_fails_when_output_absent(spark, sf0001, scratch):
    clean = ecommerce.clean_orders_query(spark, sf0001)
    with pytest.raises(FileNotFoundError):
        from tablewright.sources.files import audit_written

        audit_written(spark, clean, os.path.join(scratch, "never-written"))


def test_footprint_counts_files_and_bytes(spark, sf0001):
    rows = {r.dataset: r for r in ecommerce.dataset_footprint_query(spark, sf0001).collect()}
    assert set(rows) == {"csv", "parquet"}
    assert all(r.files > 0 and r.bytes > 0 for r in rows.values())


def test_run_etl_writes_outputs(spark, sf0001, scratch):
    result = ecommerce.run_etl(spark, f"{sf0001}/ecommerce_orders.parquet", scratch)
    assert result["audit"].collect()[0].matches
    for name in ("clean_orders.csv", "clean_orders.parquet", "top_customers.csv", "top_products.csv",
                 "sales_by_month.csv"):
        assert os.path.isdir(os.path.join(scratch, name))
