"""Retail weekly store sales.

Weekly sales rows (read from a database table) are joined to per-row store
extras (read from Parquet) on ``index``. Every NULL in a numeric column is
filled with that column's mean over the joined rows -- before any filtering,
so the means see every row -- then the month is derived from the date and
only big weeks (``Weekly_Sales > 10000``) are kept, as seven columns. The mean
weekly sales per month of year follows, rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numbers import round_half_even
from tablewright.operators.clean import impute_mean
from tablewright.operators.select import where_compare
from tablewright.sources.database import read_sql_table
from tablewright.sources.files import read_parquet, shape_of, write_csv

# Threshold of a "big" week.
BIG_WEEK = 10000

CLEAN_COLUMNS = ["Store_ID", "Month", "Dept", "IsHoliday", "Weekly_Sales", "CPI", "Unemployment"]


def clean_sales(sales: DataFrame, extra: DataFrame, threshold: float = BIG_WEEK) -> DataFrame:
    """Join, fill every numeric column with its mean, derive ``Month``, keep big weeks, seven columns.

    Filled columns are doubles, store numbers included, so no mean is rounded.
    Only the holiday flag stays an integer.
    """
    joined = sales.join(extra, "index", "inner")
    numeric = [f.name for f in joined.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != "index"]
    filled = (impute_mean(joined, numeric).withColumn("Month", F.month("Date").cast("int"))
              .withColumn("IsHoliday", F.col("IsHoliday").cast("bigint")))
    return where_compare(filled, "Weekly_Sales", ">", threshold).select(*CLEAN_COLUMNS)


def avg_sales_by_month(clean: DataFrame) -> DataFrame:
    """Mean weekly sales per month of year (all years pooled), halves to even; NULL months left out."""
    return (clean.where(F.col("Month").isNotNull()).groupBy("Month")
            .agg(round_half_even(F.avg("Weekly_Sales"), 2).alias("Avg_Sales")).orderBy("Month"))


def run_retail(spark: SparkSession, sales_table: str, extra_path: str, out_dir: str) -> DataFrame:
    """Entry point: read sales from the database table and extras from Parquet, write both outputs as CSV.

    Returns the re-read shape of each written output (each must exist).
    """
    sales = read_sql_table(spark, sales_table)
    extra = read_parquet(spark, extra_path)
    clean = clean_sales(sales, extra).cache()
    base = out_dir.rstrip("/")
    try:
        write_csv(clean, f"{base}/clean_data.csv")
        write_csv(avg_sales_by_month(clean), f"{base}/agg_data.csv")
    finally:
        clean.unpersist()
    shapes = [shape_of(spark, f"{base}/{n}.csv", None).withColumn("output", F.lit(n))
              for n in ("clean_data", "agg_data")]
    return shapes[0].unionByName(shapes[1])
