"""Smartphone table preparation and the data behind price scatter plots.

Preparation keeps seven columns, drops phones without a battery capacity or
an operating system (a missing rating alone keeps the row) and rescales the
price by 1/100. The input file's suffix picks the reader. A null check on the
output reports any NULL outside ``avg_rating``. Scatter plots of price against
a variable, one per OS, are reduced to two-dimensional bin counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.clean import drop_nulls
from tablewright.operators.profile import check_not_null, scatter_bins
from tablewright.operators.select import derive_columns, select_columns
from tablewright.sources.files import read_by_suffix

LOGGER = logging.getLogger(__name__)

# Columns of the prepared table, in order.
PHONE_COLUMNS = ["brand_name", "os", "price", "avg_rating", "processor_speed", "battery_capacity", "screen_size"]

# Declared schema of the phone table.
PHONE_SCHEMA = ("brand_name STRING, os STRING, price DOUBLE, avg_rating DOUBLE, processor_speed DOUBLE, "
                "battery_capacity DOUBLE, screen_size DOUBLE")


def prepare(phones: DataFrame, price_divisor: float = 100.0) -> DataFrame:
    """Seven columns, rows with battery capacity and OS only, price divided by ``price_divisor``."""
    kept = drop_nulls(select_columns(phones, PHONE_COLUMNS), ["battery_capacity", "os"])
    return derive_columns(kept, {"price": F.col("price") / price_divisor})


def required_check(prepared: DataFrame) -> DataFrame:
    """NULLs per required column (all but ``avg_rating``) of the prepared table, and whether the column passes."""
    return check_not_null(prepared, [c for c in PHONE_COLUMNS if c != "avg_rating"])


def prepare_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.csv`` or ``.parquet`` phone file (other suffixes fail), prepare it and check it.

    NULLs in required columns are logged as a warning; no row is dropped for them.
    """
    prepared = prepare(read_by_suffix(spark, path, PHONE_SCHEMA))
    for row in required_check(prepared).where("not passed").collect():  # one row per column at most
        LOGGER.warning("column %s of %s holds %d NULL values", row["column_name"], path, row["violations"])
    return prepared


def price_scatter_bins(prepared: DataFrame, x: str = "battery_capacity", bins: int = 20) -> DataFrame:
    """Counts and mean price per (os, x bin, price bin) over equal-width bins of ``x`` and price."""
    return scatter_bins(prepared, "os", x, "price", bins, avg_out="avg_price")
