"""Relational tables: the session catalog and JDBC databases read in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> str:
    """Store ``df`` as a catalog table named ``name`` whose files live at ``path``."""
    df.write.mode(mode).option("path", path).saveAsTable(name)
    return name


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table; its files are split across tasks like any file scan."""
    return spark.table(name)


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """Smallest and largest value of a numeric column, computed inside the database (None when empty)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    lo, hi = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return None if lo is None else (int(lo), int(hi))


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table in ``num_partitions`` parallel range slices of ``partition_column``.

    The bounds only shape the slices: the first and last slice are open-ended,
    so every row is read exactly once.
    """
    bounds = jdbc_bounds(spark, url, table, partition_column, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=properties or {})


def read_sql_table(spark: SparkSession, table: str, url: str | None = None, partition_column: str | None = None,
                   num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """A whole table from the catalog, or from a JDBC database when ``url`` is given."""
    if url is None:
        return read_table(spark, table)
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return read_jdbc_table(spark, url, table, partition_column, num_partitions, properties)
