"""Customer and category analysis of shop orders with window functions.

Eight window reports: each customer's purchase number, previous and next
purchase and running total; customers ranked by total sales; order rows
densely ranked within their category; each order against its category mean;
and the month-over-month change of total sales. A ninth report gives each
customer's monthly totals with their change.

Orders of one customer are ordered by ``order_date`` then ``order_id`` (the
tie-breaker for several orders on one date). Per-customer sequences use
:func:`~tablewright.operators.windows.ordered_within_groups` chunked by order
date, so a customer with a large share of all orders is spread over many
tasks; rankings go through distinct values
(:func:`~tablewright.operators.windows.rank_by_value`), and the global
customer ranking is bucketed by value range instead of running in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.operators.joins import small_side
from tablewright.operators.windows import ordered_within_groups, rank_by_value, with_group_mean
from tablewright.plans.reports import run_reports
from tablewright.plans.workspace import scratch_dir
from tablewright.sources.files import read_parquet

# Declared schema of the shop orders table.
ORDERS_SCHEMA = ("order_id BIGINT, customer_id STRING, customer_name STRING, order_date DATE, "
                 "category STRING, product STRING, sales BIGINT")

_ORDER_COLUMNS = ["customer_id", "customer_name", "order_id", "order_date", "product", "sales"]


def load_orders(spark: SparkSession, path: str, view: str = "shop_orders") -> DataFrame:
    """Read the orders with their declared schema and register them as a named view."""
    df = read_parquet(spark, path, ORDERS_SCHEMA)
    df.createOrReplaceTempView(view)
    return df


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_orders(spark, f"{tables_dir}/shop_orders.parquet")


def purchase_number(orders: DataFrame) -> DataFrame:
    """1, 2, 3... per customer in (order_date, order_id) order."""
    out = ordered_within_groups(orders, ["customer_id"], "order_date", ["order_id"], number="purchase_number")
    return out.select(*_ORDER_COLUMNS, "purchase_number")


def previous_purchase(orders: DataFrame) -> DataFrame:
    """Each order's sales against the same customer's previous order."""
    out = ordered_within_groups(orders, ["customer_id"], "order_date", ["order_id"],
                                previous={"previous_sales": "sales"})
    return out.select(*_ORDER_COLUMNS, "previous_sales",
                      (F.col("sales") - F.col("previous_sales")).alias("sales_difference"))


def next_purchase(orders: DataFrame) -> DataFrame:
    """Each order with the date and product of the customer's next order."""
    out = ordered_within_groups(orders, ["customer_id"], "order_date", ["order_id"],
                                following={"next_order_date": "order_date", "next_product": "product"})
    return out.select(*_ORDER_COLUMNS, "next_order_date", "next_product")


def running_total(orders: DataFrame) -> DataFrame:
    """Cumulative non-NULL sales per customer, row by row in order sequence."""
    out = ordered_within_groups(orders, ["customer_id"], "order_date", ["order_id"],
                                running_sum=("sales", "running_total_sales"))
    return out.select(*_ORDER_COLUMNS, "running_total_sales")


def customer_ranking(orders: DataFrame) -> DataFrame:
    """Totals per (customer_id, customer_name) ranked largest first; ties share a rank."""
    totals = orders.groupBy("customer_id", "customer_name").agg(F.sum("sales").alias("total_sales"))
    ranked = rank_by_value(totals, "total_sales", out="sales_rank")
    return ranked.select("customer_id", "customer_name", "total_sales", "sales_rank")


def category_product_rank(orders: DataFrame) -> DataFrame:
    """Dense rank of every order row's sales within its category, largest first."""
    ranked = rank_by_value(orders, "sales", keys=["category"], dense=True, out="product_rank_in_category")
    return ranked.select("category", "product", "sales", "product_rank_in_category")


def vs_category_avg(orders: DataFrame) -> DataFrame:
    """Each order's sales against its category's mean (both rounded half away from zero)."""
    out = with_group_mean(orders, ["category"], "sales", "avg_sales_category", "difference_vs_category_avg")
    return (out.select("order_id", "category", "product", "sales", "avg_sales_category",
                       "difference_vs_category_avg")
            .orderBy(F.col("category").asc_nulls_last(), F.col("sales").desc_nulls_last(), "order_id"))


def monthly_change(orders: DataFrame) -> DataFrame:
    """Total per calendar month and the change from the previous month present.

    The window runs over one row per month.
    """
    months = orders.groupBy(month_start("order_date").alias("sales_month")).agg(F.sum("sales").alias("total_sales"))
    w = Window.orderBy("sales_month")
    return (months.withColumn("previous_month_sales", F.lag("total_sales").over(w))
            .withColumn("monthly_sales_difference", F.col("total_sales") - F.col("previous_month_sales"))
            .orderBy("sales_month"))


def customer_monthly(orders: DataFrame) -> DataFrame:
    """Each customer's total per month and the change from their previous month present.

    The window runs over one row per customer and month, so even the busiest
    customer contributes only a row per month.
    """
    months = orders.groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.sum("sales").alias("total_sales"))
    w = Window.partitionBy("customer_id").orderBy("month")
    return (months.withColumn("previous_total", F.lag("total_sales").over(w))
            .withColumn("change", F.col("total_sales") - F.col("previous_total")))


# Scores of a customer run from 1 (worst) to this.
SCORES = 5


def customer_segments(orders: DataFrame) -> DataFrame:
    """Customers scored by how recently, how often and for how much they buy, with the scores joined to a segment.

    A score is 1 plus five times the share of customers who do strictly worse,
    cut to a whole number, so equal customers always get equal scores. The one
    row per customer is written once, as each score ranks all customers anew.
    """
    spark = orders.sparkSession
    latest = orders.agg(F.max("order_date")).first()[0]
    path = f"{scratch_dir(spark, 'customer-activity')}/customers"
    orders.groupBy("customer_id").agg(
        F.date_diff(F.lit(latest).cast("date"), F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales")).write.parquet(path)
    scored = spark.read.parquet(path)
    n = scored.count()
    for score, value, worst_is_high in (("recency_score", "recency_days", True), ("orders_score", "orders", False),
                                        ("sales_score", "total_sales", False)):
        ranked = rank_by_value(scored, value, descending=worst_is_high, out="_worse")
        scored = ranked.withColumn(score, (F.expr(f"({SCORES} * (_worse - 1L)) div {max(n, 1)}L") + 1).cast("int")).drop("_worse")
    return scored.withColumn("segment", F.concat("recency_score", "orders_score", "sales_score"))


def customer_segments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segments(_orders(spark, tables_dir))


CUSTOMER_SEGMENTS_SQL = """
WITH c AS (
    SELECT customer_id, ((SELECT max(order_date) FROM shop_orders) - max(order_date))::INT AS recency_days,
           count(*)::BIGINT AS orders, coalesce(sum(sales), 0)::BIGINT AS total_sales
    FROM shop_orders GROUP BY customer_id
), s AS (
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS orders_score,
           (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS sales_score
    FROM c
)
SELECT *, concat(recency_score, orders_score, sales_score) AS segment FROM s
"""


# Report name -> builder for the eight window outputs.
REPORTS = {
    "purchase_number": purchase_number,
    "customer_ranking": customer_ranking,
    "category_product_rank": category_product_rank,
    "previous_purchase": previous_purchase,
    "next_purchase": next_purchase,
    "running_total": running_total,
    "vs_category_avg": vs_category_avg,
    "monthly_change": monthly_change,
}


def run_window_reports(spark: SparkSession, orders_path: str, out_dir: str) -> dict[str, str]:
    """Entry point: read the orders once and write all eight window reports as CSV folders."""
    return run_reports(load_orders(spark, orders_path), REPORTS, out_dir)


def purchase_number_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_number(_orders(spark, tables_dir))


def previous_purchase_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_purchase(_orders(spark, tables_dir))


def next_purchase_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_purchase(_orders(spark, tables_dir))


def running_total_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_total(_orders(spark, tables_dir))


def customer_ranking_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_ranking(_orders(spark, tables_dir))


def category_product_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_product_rank(_orders(spark, tables_dir))


def vs_category_avg_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vs_category_avg(_orders(spark, tables_dir))


def monthly_change_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_change(_orders(spark, tables_dir))


def customer_monthly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_monthly(_orders(spark, tables_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB dialect)

_W = "PARTITION BY customer_id ORDER BY order_date, order_id"
_COLS = "customer_id, customer_name, order_id, order_date, product, sales"

def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers who order again, by month of their first order and months since then."""
    month = F.trunc("order_date", "month")
    monthly = orders.groupBy("customer_id", month.alias("month")).agg(F.sum("sales").alias("sales"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = (monthly.join(first, "customer_id")
              .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")))
    return active.join(small_side(sizes), "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_sales")


def cohort_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(spark.read.parquet(f"{tables_dir}/shop_orders.parquet"))


COHORT_RETENTION_SQL = """
WITH f AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM shop_orders GROUP BY 1),
n AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, date_diff('month', f.cohort_month, o.order_date)::INT AS months_since, n.cohort_size,
       count(DISTINCT o.customer_id)::BIGINT AS active_customers,
       count(DISTINCT o.customer_id) / n.cohort_size AS retention, sum(o.sales)::BIGINT AS total_sales
FROM shop_orders o JOIN f USING (customer_id) JOIN n ON n.cohort_month = f.cohort_month GROUP BY 1, 2, 3
"""

PURCHASE_NUMBER_SQL = f"""
SELECT {_COLS}, (row_number() OVER ({_W}))::INT AS purchase_number FROM shop_orders
"""

PREVIOUS_PURCHASE_SQL = f"""
SELECT {_COLS}, lag(sales) OVER ({_W}) AS previous_sales, sales - lag(sales) OVER ({_W}) AS sales_difference
FROM shop_orders
"""

NEXT_PURCHASE_SQL = f"""
SELECT {_COLS}, lead(order_date) OVER ({_W}) AS next_order_date, lead(product) OVER ({_W}) AS next_product
FROM shop_orders
"""

RUNNING_TOTAL_SQL = f"""
SELECT {_COLS}, (sum(sales) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
       AS running_total_sales
FROM shop_orders
"""

CUSTOMER_RANKING_SQL = """
WITH t AS (SELECT customer_id, customer_name, sum(sales)::BIGINT AS total_sales FROM shop_orders GROUP BY 1, 2)
SELECT *, (rank() OVER (ORDER BY total_sales DESC NULLS LAST))::INT AS sales_rank FROM t
"""

CATEGORY_PRODUCT_RANK_SQL = """
SELECT category, product, sales,
       (dense_rank() OVER (PARTITION BY category ORDER BY sales DESC NULLS LAST))::INT AS product_rank_in_category
FROM shop_orders
"""

VS_CATEGORY_AVG_SQL = """
WITH s AS (
  SELECT order_id, category, product, sales,
         sum(sales) OVER (PARTITION BY category) AS s, count(sales) OVER (PARTITION BY category) AS n
  FROM shop_orders),
d AS (SELECT *, sales * n - s AS a FROM s)
SELECT order_id, category, product, sales,
       CASE WHEN n > 0 THEN ((200 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_sales_category,
       CASE WHEN a >= 0 THEN ((200 * a + n) // (2 * n))::DOUBLE / 100
            ELSE -(((-200 * a + n) // (2 * n))::DOUBLE) / 100 END AS difference_vs_category_avg
FROM d ORDER BY category, sales DESC
"""

MONTHLY_CHANGE_SQL = """
WITH m AS (SELECT date_trunc('month', order_date)::DATE AS sales_month, sum(sales)::BIGINT AS total_sales
           FROM shop_orders GROUP BY 1)
SELECT *, lag(total_sales) OVER (ORDER BY sales_month) AS previous_month_sales,
       total_sales - lag(total_sales) OVER (ORDER BY sales_month) AS monthly_sales_difference
FROM m ORDER BY sales_month
"""

CUSTOMER_MONTHLY_SQL = """
WITH m AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(sales)::BIGINT AS total_sales
           FROM shop_orders GROUP BY 1, 2)
SELECT *, lag(total_sales) OVER (PARTITION BY customer_id ORDER BY month) AS previous_total,
       total_sales - lag(total_sales) OVER (PARTITION BY customer_id ORDER BY month) AS change
FROM m
"""
