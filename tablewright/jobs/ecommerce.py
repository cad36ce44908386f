"""E-commerce order-line ETL: profile, clean, summarise and write.

Cleaning runs in a fixed order, because each step changes what the next one
sees: drop lines without a customer; fill a missing unit price with the mean
price of its category over the remaining lines (duplicates included); parse
the order date strictly as ``yyyy-MM-dd``, anything else becoming the
1900-01-01 sentinel; remove exact duplicate rows; add the line total. Three
summaries follow: sales per customer, units per product and sales per month
(sentinel dates excluded).

:func:`run_etl` is the entry point: it profiles the raw table, cleans it,
writes the cleaned orders as CSV and Parquet, compares the bytes of the two
copies and writes the three summaries as CSV.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import SENTINEL_DATE, month_label, parse_date_or_sentinel, try_parse_date
from tablewright.operators.clean import dedup_rows, drop_nulls, impute_group_mean
from tablewright.operators.profile import duplicate_surplus, profile_columns, profile_nulls
from tablewright.operators.select import where_not_equal
from tablewright.sources.files import (
    audit_written,
    footprint,
    read_parquet,
    write_csv,
    write_parquet,
)

# Declared schema of the raw order-line export.
ORDERS_SCHEMA = ("order_id BIGINT, customer_id STRING, product STRING, category STRING, quantity BIGINT, "
                 "unit_price DOUBLE, order_date STRING, country STRING")

# Schema of the cleaned order lines.
CLEAN_SCHEMA = ("order_id BIGINT, customer_id STRING, product STRING, category STRING, quantity BIGINT, "
                "unit_price DOUBLE, order_date DATE, country STRING, total_sales DOUBLE")


def load_orders(spark: SparkSession, path: str, view: str = "ecommerce_orders") -> DataFrame:
    """Read the raw export with its declared schema and register it as a named view."""
    df = read_parquet(spark, path, ORDERS_SCHEMA)
    df.createOrReplaceTempView(view)
    return df


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_orders(spark, f"{tables_dir}/ecommerce_orders.parquet")


def clean_orders(raw: DataFrame, sentinel: dt.date = SENTINEL_DATE) -> DataFrame:
    """The cleaning steps, in order (see the module description)."""
    with_customer = drop_nulls(raw, ["customer_id"])
    priced = impute_group_mean(with_customer, ["category"], "unit_price")
    dated = priced.withColumn("order_date", parse_date_or_sentinel("order_date", sentinel))
    return dedup_rows(dated).withColumn("total_sales", F.col("quantity") * F.col("unit_price"))


def sales_by_customer(clean: DataFrame) -> DataFrame:
    """Total sales per customer (NULL totals skipped, 0 when all NULL), largest first."""
    return (clean.groupBy("customer_id").agg(F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), "customer_id"))


def quantity_by_product(clean: DataFrame) -> DataFrame:
    """Units sold per product, most first."""
    return (clean.groupBy("product").agg(F.sum("quantity").alias("quantity"))
            .orderBy(F.col("quantity").desc(), "product"))


def sales_by_month(clean: DataFrame, sentinel: dt.date = SENTINEL_DATE) -> DataFrame:
    """Total sales per ``yyyy-MM`` month, sentinel dates excluded."""
    dated = where_not_equal(clean, "order_date", sentinel)
    return (dated.groupBy(month_label("order_date").alias("order_month"))
            .agg(F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("total_sales"))
            .orderBy("order_month"))


def problem_orders(raw: DataFrame) -> DataFrame:
    """Orders that cleaning drops, repairs or merges: one row per order and problem.

    ``value`` holds the text of an invalid date, ``copies`` the rows of the order.
    """
    bad_date = F.when(try_parse_date("order_date").isNull(), F.col("order_date"))
    orders = raw.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_or(F.col("customer_id").isNull()).alias("missing_customer"),
        F.bool_or(F.col("unit_price").isNull()).alias("missing_price"),
        F.bool_or(F.col("order_date").isNull()).alias("missing_date"),
        F.min(bad_date).alias("bad_date"))
    found = {"missing_customer": F.col("missing_customer"), "missing_price": F.col("missing_price"),
             "missing_date": F.col("missing_date"), "invalid_date": F.col("bad_date").isNotNull(),
             "repeated_order": F.col("copies") > 1}
    problems = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in found.items()]))
    return (orders.withColumn("problem", F.explode(problems))
            .select("order_id", "problem", F.when(F.col("problem") == "invalid_date", F.col("bad_date")).alias("value"),
                    "copies"))


def raw_profile(raw: DataFrame) -> dict[str, DataFrame]:
    """Shape and types, NULLs per column and duplicate rows of the raw export."""
    return {
        "columns": profile_columns(raw),
        "nulls": profile_nulls(raw),
        "duplicates": duplicate_surplus(raw, {"all": raw.columns}),
    }


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products that the same customers bought, with the lift over chance.

    Each customer counts once per product, so a pair costs no more than the row
    it adds to the result, and pairs are counted in every task before the shuffle.
    """
    bought = orders.where("customer_id IS NOT NULL").select("customer_id", "product").distinct()
    n = bought.agg(F.count_distinct("customer_id")).first()[0]
    bought = bought.where("product IS NOT NULL")
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("customers"))
    a, b = (bought.select("customer_id", F.col("product").alias(f"product_{side}")) for side in "ab")
    pairs = (a.join(b, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("customers_both")))
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("product").alias(f"product_{side}"),
                                         F.col("customers").alias(f"customers_{side}")), f"product_{side}")
    both, one, other = (F.col(f"customers_{c}").cast("double") for c in ("both", "a", "b"))
    return pairs.select("product_a", "product_b", "customers_a", "customers_b", "customers_both",
                        (both * n / (one * other)).alias("lift"))


def products_bought_together_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(_orders(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product FROM ecommerce_orders WHERE customer_id IS NOT NULL AND product IS NOT NULL),
c AS (SELECT product, count(*) AS customers FROM b GROUP BY product),
p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS customers_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product < y.product GROUP BY ALL)
SELECT product_a, product_b, ca.customers AS customers_a, cb.customers AS customers_b, customers_both,
       customers_both * (SELECT count(DISTINCT customer_id) FROM ecommerce_orders)::DOUBLE / (ca.customers * cb.customers) AS lift
FROM p JOIN c ca ON ca.product = product_a JOIN c cb ON cb.product = product_b
"""


def run_etl(spark: SparkSession, orders_path: str, out_dir: str) -> dict[str, DataFrame]:
    """Entry point: profile, clean, write clean orders (CSV and Parquet) and three summaries.

    Returns the profile tables, the byte comparison of the two clean copies and
    the audit of the CSV copy against the cleaned data.
    """
    raw = load_orders(spark, orders_path)
    profile = {k: v.cache() for k, v in raw_profile(raw).items()}
    for table in profile.values():
        table.count()
    clean = clean_orders(raw).persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir.rstrip("/")
    try:
        write_csv(clean, f"{base}/clean_orders.csv")
        write_parquet(clean, f"{base}/clean_orders.parquet")
        write_csv(sales_by_customer(clean), f"{base}/top_customers.csv")
        write_csv(quantity_by_product(clean), f"{base}/top_products.csv")
        write_csv(sales_by_month(clean), f"{base}/sales_by_month.csv")
        audit = audit_written(spark, clean, f"{base}/clean_orders.csv")
    finally:
        clean.unpersist()
    sizes = footprint(spark, {"csv": f"{base}/clean_orders.csv", "parquet": f"{base}/clean_orders.parquet"})
    return {**{f"profile_{k}": v for k, v in profile.items()}, "footprint": sizes, "audit": audit}


def clean_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_orders(_orders(spark, tables_dir))


def sales_by_customer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_customer(clean_orders(_orders(spark, tables_dir)))


def quantity_by_product_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantity_by_product(clean_orders(_orders(spark, tables_dir)))


def sales_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_month(clean_orders(_orders(spark, tables_dir)))


def problem_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return problem_orders(_orders(spark, tables_dir))


def profile_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, types and non-NULL counts of the raw order export."""
    return profile_columns(_orders(spark, tables_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB dialect)

CLEAN_ORDERS_SQL = """
WITH c AS (SELECT * FROM ecommerce_orders WHERE customer_id IS NOT NULL),
m AS (SELECT category, avg(unit_price) AS mp FROM c GROUP BY category),
f AS (
  SELECT c.order_id, c.customer_id, c.product, c.category, c.quantity,
         coalesce(c.unit_price, m.mp) AS unit_price,
         coalesce(CASE WHEN regexp_full_match(c.order_date, '\\d{4}-\\d{2}-\\d{2}')
                       THEN try_strptime(c.order_date, '%Y-%m-%d')::DATE END, DATE '1900-01-01') AS order_date,
         c.country
  FROM c LEFT JOIN m ON c.category = m.category),
d AS (SELECT DISTINCT * FROM f)
SELECT *, quantity * unit_price AS total_sales FROM d
"""

SALES_BY_CUSTOMER_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT customer_id, coalesce(sum(total_sales), 0.0) AS total_sales FROM clean GROUP BY 1 ORDER BY 2 DESC
"""

QUANTITY_BY_PRODUCT_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT product, sum(quantity)::BIGINT AS quantity FROM clean GROUP BY 1 ORDER BY 2 DESC
"""

SALES_BY_MONTH_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT strftime(order_date, '%Y-%m') AS order_month, coalesce(sum(total_sales), 0.0) AS total_sales
FROM clean WHERE order_date <> DATE '1900-01-01' GROUP BY 1 ORDER BY 1
"""


PROBLEM_ORDERS_SQL = r"""
WITH r AS (
  SELECT *, order_date IS NOT NULL AND NOT (regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
                                            AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL) AS bad,
         count(*) OVER (PARTITION BY order_id) AS copies
  FROM ecommerce_orders)
SELECT DISTINCT order_id, 'missing_customer' AS problem, NULL::VARCHAR AS value, copies FROM r WHERE customer_id IS NULL
UNION ALL SELECT DISTINCT order_id, 'missing_price', NULL, copies FROM r WHERE unit_price IS NULL
UNION ALL SELECT DISTINCT order_id, 'missing_date', NULL, copies FROM r WHERE order_date IS NULL
UNION ALL SELECT order_id, 'invalid_date', min(order_date), min(copies) FROM r WHERE bad GROUP BY order_id
UNION ALL SELECT DISTINCT order_id, 'repeated_order', NULL, copies FROM r WHERE copies > 1
"""


def _profile_columns_sql(schema: str, table: str) -> str:
    """SQL for the column profile of ``table`` with a declared ``schema``."""
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    counts = ", ".join(f"count({name}) AS c{i}" for i, (name, _) in enumerate(fields))
    rows = " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{name}' AS column_name, '{typ.lower()}' AS data_type, c{i} AS non_null"
        f" FROM c" for i, (name, typ) in enumerate(fields))
    return (f"WITH c AS (SELECT count(*) AS n, {counts} FROM {table}), p AS ({rows}) "
            f"SELECT position::INT AS position, column_name, data_type, non_null::BIGINT AS non_null, "
            f"(SELECT n FROM c)::BIGINT AS row_count FROM p")


PROFILE_COLUMNS_SQL = _profile_columns_sql(ORDERS_SCHEMA, "ecommerce_orders")


# ---------------------------------------------------------------- written outputs

def written_output_audit(spark: SparkSession, clean: DataFrame, out_path: str) -> DataFrame:
    """Write the cleaned orders as CSV to ``out_path`` (a new folder) and reconcile the copy."""
    write_csv(clean, out_path)
    return audit_written(spark, clean, out_path)


def written_output_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tablewright.plans.workspace import scratch_dir

    clean = clean_orders(_orders(spark, tables_dir))
    return written_output_audit(spark, clean, scratch_dir(spark, "clean-orders-csv"))


def dataset_footprint(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned orders as CSV and as Parquet under ``out_dir``; files and bytes of each."""
    base = out_dir.rstrip("/")
    write_csv(clean, f"{base}/clean_orders.csv")
    write_parquet(clean, f"{base}/clean_orders.parquet")
    return footprint(spark, {"csv": f"{base}/clean_orders.csv", "parquet": f"{base}/clean_orders.parquet"})


def dataset_footprint_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tablewright.plans.workspace import scratch_dir

    clean = clean_orders(_orders(spark, tables_dir))
    return dataset_footprint(spark, clean, scratch_dir(spark, "clean-orders-footprint"))

WRITTEN_OUTPUT_AUDIT_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT count(*)::BIGINT AS source_rows, count(*)::BIGINT AS written_rows, 9::INT AS source_columns,
       9::INT AS written_columns, 0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows, true AS matches
FROM clean
"""
