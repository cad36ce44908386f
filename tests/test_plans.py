"""Physical plans stay on the fast path: JVM-side, no cartesian joins, filters and pruning at the scan."""

from __future__ import annotations

import pytest

from tablewright.jobs import audiobooks, bank, ecommerce, hr, logs, sales, supplements
from tablewright.plans.checks import cartesian_products, plan_text, pushed_filters, python_evaluations

QUERIES = [
    logs.summary_query, logs.endpoint_rank_gap_query, logs.user_sessions_query, logs.late_rows_query,
    logs.latency_percentiles_query, sales.purchase_number_query, sales.running_total_query,
    sales.next_purchase_query, sales.customer_ranking_query, sales.category_product_rank_query,
    sales.vs_category_avg_query, hr.employee_department_salary_query, hr.department_payroll_query,
    ecommerce.clean_orders_query, audiobooks.clean_query, audiobooks.duplicate_listing_groups_query,
    supplements.daily_merge_query, supplements.describe_readings_query, bank.text_profile_query,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_cartesian_product(spark, sf0001, query):
    df = query(spark, sf0001)
    assert python_evaluations(df) == 0
    assert cartesian_products(df) == 0


def test_error_filter_reaches_the_scan(spark, sf0001):
    df = logs.errors_by_endpoint_query(spark, sf0001)
    assert any("GreaterThanOrEqual(status_code,400)" in f for f in pushed_filters(df))


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(logs.requests_by_method_query(spark, sf0001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("user_agent" not in s and "endpoint" not in s for s in schemas)


def test_customer_sequences_do_not_window_whole_customers(spark, sf0001):
    text = plan_text(sales.purchase_number_query(spark, sf0001))
    assert "_ck" in text and "Exchange SinglePartition" not in text


def test_global_customer_rank_does_not_sort_all_customers_in_one_task(spark, sf0001):
    text = plan_text(sales.customer_ranking_query(spark, sf0001))
    windows_on_one_partition = [line for line in text.splitlines() if "Exchange SinglePartition" in line]
    # only the carry window over per-bucket totals (a few hundred rows) is global
    assert len(windows_on_one_partition) <= 1
