"""Electricity sales and capability ETL.

Monthly sales rows lose those without a price, keep only the residential and
transportation sectors, split the ``yyyy-MM`` period into text year and month
and keep five columns. The nested capability documents are flattened into one
dotted column per leaf (lists kept whole). Inputs are read and outputs written
by file suffix (CSV or Parquet). A yearly report compares mean prices and generating
capacity with the year before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import slice_text
from tablewright.operators.clean import drop_nulls
from tablewright.operators.select import where_in
from tablewright.sources.files import read_by_suffix, read_json_flatten, write_by_suffix

# Declared schema of the monthly sales file.
SALES_SCHEMA = ("period STRING, stateid STRING, stateDescription STRING, sectorid STRING, sectorName STRING, "
                "price DOUBLE, `price-units` STRING")

# Sectors whose sales are kept.
SECTORS = ["residential", "transportation"]


def transform_sales(raw: DataFrame, sectors: list[str] = SECTORS) -> DataFrame:
    """Priced rows of the chosen sectors as ``year, month, stateid, price, price-units``."""
    kept = where_in(drop_nulls(raw, ["price"]), "sectorName", sectors)
    return kept.select(
        slice_text("period", 1, 4).alias("year"),
        slice_text("period", -2, 2).alias("month"),
        "stateid", "price", F.col("`price-units`").alias("price-units"))


def yearly_changes(sales: DataFrame, capability: DataFrame, sectors: list[str] = SECTORS) -> DataFrame:
    """Mean price per state and sector, and capacity per state and energy source, by year.

    ``previous_value`` is that of the calendar year before, NULL where it has no row.
    """
    year = slice_text("period", 1, 4).try_cast("int").alias("year")
    prices = (where_in(drop_nulls(sales, ["price"]), "sectorName", sectors)
              .groupBy(F.lit("price").alias("measure"), "stateid", F.col("sectorName").alias("category"), year)
              .agg(F.avg("price").alias("value")))
    capacity = (capability.where(F.col("energySource.capability").isNotNull())
                .groupBy(F.lit("capability").alias("measure"), F.col("stateId").alias("stateid"),
                         F.col("energySource.description").alias("category"), year)
                .agg(F.sum("energySource.capability").alias("value")))
    year_before = Window.partitionBy("measure", "stateid", "category").orderBy("year").rangeBetween(-1, -1)
    return (prices.unionByName(capacity)
            .withColumn("previous_value", F.first("value").over(year_before))
            .withColumn("change", F.col("value") - F.col("previous_value")))


def yearly_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_changes(spark.read.parquet(f"{tables_dir}/electricity_sales.parquet"),
                          spark.read.parquet(f"{tables_dir}/electricity_capability.parquet"))


YEARLY_CHANGES_SQL = """
WITH v AS (
  SELECT 'price' AS measure, stateid, sectorName AS category, left(period, 4)::INT AS year, avg(price) AS value
  FROM electricity_sales WHERE price IS NOT NULL AND sectorName IN ('residential', 'transportation') GROUP BY ALL
  UNION ALL
  SELECT 'capability', stateId, energySource.description, left(period, 4)::INT, sum(energySource.capability)
  FROM electricity_capability WHERE energySource.capability IS NOT NULL GROUP BY ALL)
SELECT v.*, p.value AS previous_value, v.value - p.value AS change
FROM v LEFT JOIN v p ON p.measure = v.measure AND p.stateid = v.stateid
  AND p.category IS NOT DISTINCT FROM v.category AND p.year = v.year - 1
"""


def run_energy(spark: SparkSession, sales_path: str, capability_path: str, sales_out: str,
               capability_out: str) -> None:
    """Entry point: transform the sales file and flatten the capability documents, writing both by suffix."""
    write_by_suffix(transform_sales(read_by_suffix(spark, sales_path, SALES_SCHEMA)), sales_out)
    write_by_suffix(read_json_flatten(spark, capability_path), capability_out)
