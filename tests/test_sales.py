"""Shop-sales window reports against expected-result SQL, plus tie, NULL and skew cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.jobs import sales
from tests.conftest import assert_matches_sql

CASES = [
    (sales.purchase_number_query, sales.PURCHASE_NUMBER_SQL),
    (sales.previous_purchase_query, sales.PREVIOUS_PURCHASE_SQL),
    (sales.next_purchase_query, sales.NEXT_PURCHASE_SQL),
    (sales.running_total_query, sales.RUNNING_TOTAL_SQL),
    (sales.customer_ranking_query, sales.CUSTOMER_RANKING_SQL),
    (sales.category_product_rank_query, sales.CATEGORY_PRODUCT_RANK_SQL),
    (sales.vs_category_avg_query, sales.VS_CATEGORY_AVG_SQL),
    (sales.monthly_change_query, sales.MONTHLY_CHANGE_SQL),
    (sales.customer_monthly_query, sales.CUSTOMER_MONTHLY_SQL),
    (sales.customer_segments_query, sales.CUSTOMER_SEGMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_sales_report_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_sales_report_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def _orders(spark, rows):
    return spark.createDataFrame(rows, sales.ORDERS_SCHEMA)


D = dt.date


def test_sequences_cross_date_chunks_and_same_day_orders(spark):
    rows = [  # made-up orders: two on one date, a NULL sale, a later date
        (3, "C1", "Ann", D(2024, 1, 5), "x", "p3", 30),
        (1, "C1", "Ann", D(2024, 1, 5), "x", "p1", 10),
        (2, "C1", "Ann ", D(2024, 1, 7), "x", "p2", None),
        (4, "C1", "Ann", D(2024, 2, 1), "x", "p4", 5),
        (5, "C2", "Bob", D(2024, 1, 1), "y", "p5", None),
    ]
    df = _orders(spark, rows)
    num = {r.order_id: r.purchase_number for r in sales.purchase_number(df).collect()}
    assert num == {1: 1, 3: 2, 2: 3, 4: 4, 5: 1}
    run = {r.order_id: r.running_total_sales for r in sales.running_total(df).collect()}
    assert run == {1: 10, 3: 40, 2: 40, 4: 45, 5: None}
    prev = {r.order_id: (r.previous_sales, r.sales_difference) for r in sales.previous_purchase(df).collect()}
    assert prev == {1: (None, None), 3: (10, 20), 2: (30, None), 4: (None, None), 5: (None, None)}
    nxt = {r.order_id: (r.next_order_date, r.next_product) for r in sales.next_purchase(df).collect()}
    assert nxt[1] == (D(2024, 1, 5), "p3") and nxt[2] == (D(2024, 2, 1), "p4") and nxt[4] == (None, None)


def test_rank_ties_and_nulls(spark):
    rows = [  # made-up customers with tied totals and an all-NULL total
        (1, "A", "a", D(2024, 1, 1), "x", "p", 50),
        (2, "B", "b", D(2024, 1, 1), "x", "p", 50),
        (3, "C", "c", D(2024, 1, 1), "x", "p", 20),
        (4, "D", "d", D(2024, 1, 1), "y", "p", None),
        (5, "E", "e", D(2024, 1, 1), "y", "p", 70),
    ]
    ranks = {r.customer_id: r.sales_rank for r in sales.customer_ranking(_orders(spark, rows)).collect()}
    assert ranks == {"E": 1, "A": 2, "B": 2, "C": 4, "D": 5}
    dense = {r.sales: r.product_rank_in_category
             for r in sales.category_product_rank(_orders(spark, rows)).collect() if r.category == "y"}
    assert dense == {None: 2, 70: 1}


def test_running_total_last_equals_customer_total(spark, sf001):
    df = sales.load_orders(spark, f"{sf001}/shop_orders.parquet")
    last = {r.customer_id: r for r in sales.running_total(df).collect()}
    totals = {r.customer_id: r[1] for r in df.groupBy("customer_id").sum("sales").collect()}
    ordered = sorted(sales.purchase_number(df).collect(), key=lambda r: (r.customer_id, r.purchase_number))
    final = {}
    for r in ordered:
        final[r.customer_id] = r.order_id
    run = {r.order_id: r.running_total_sales for r in sales.running_total(df).collect()}
    for cust, oid in final.items():
        assert run[oid] == totals[cust]
    assert last


def test_results_survive_repartition(spark, sf001):
    df = sales.load_orders(spark, f"{sf001}/shop_orders.parquet")
    a = sorted(tuple(r) for r in sales.purchase_number(df).collect())
    b = sorted(tuple(r) for r in sales.purchase_number(df.repartition(3)).collect())
    assert a == b


def test_run_window_reports_writes_eight_outputs(spark, sf0001, scratch):
    import os

    written = sales.run_window_reports(spark, f"{sf0001}/shop_orders.parquet", scratch)
    assert sorted(written) == sorted(sales.REPORTS) and len(written) == 8
    assert all(os.path.isdir(p) for p in written.values())


def test_large_chunks_are_split_without_changing_results(spark):
    from tablewright.operators.windows import ordered_within_groups

    rows = [(i, "HOT", "Big", D(2024, 3, 1), "x", "p", 10 * (i % 7)) for i in range(1, 301)]  # made-up busy day
    rows += [(1000 + i, "C2", "Small", D(2024, 3, 1 + i % 3), "x", "p", i) for i in range(20)]
    df = _orders(spark, rows)
    whole = ordered_within_groups(df, ["customer_id"], "order_date", ["order_id"], number="n",
                                  running_sum=("sales", "run"), previous={"prev": "sales"},
                                  following={"next": "order_id"}, max_chunk_rows=10**9)
    split = ordered_within_groups(df, ["customer_id"], "order_date", ["order_id"], number="n",
                                  running_sum=("sales", "run"), previous={"prev": "sales"},
                                  following={"next": "order_id"}, max_chunk_rows=7, split_sample=1.0)
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in split.collect())
    hot = sorted((r.order_id, r.n, r.next) for r in split.collect() if r.customer_id == "HOT")
    assert [h[1] for h in hot] == list(range(1, 301)) and hot[0][2] == 2 and hot[-1][2] is None
