"""Grouped and global aggregates.

All of these plan as a partial aggregate before the shuffle and a final one
after it, so a hot key is combined map-side. SQL semantics are the default: a
NULL key forms its own group and an all-NULL sum is NULL. Options give the
pandas behaviour (NULL keys dropped, empty sums 0) where a report needs it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import ratio_rounded_half_up, round_half_even


def global_summary(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row of named measures over the whole table (count, distinct counts, min, max...)."""
    return df.agg(*[expr.alias(name) for name, expr in measures.items()])


def group_count(df: DataFrame, keys: Sequence[str | Column], out: str = "total_requests",
                drop_null_keys: bool = False) -> DataFrame:
    """Rows per key, largest first."""
    if drop_null_keys:
        df = df.dropna(subset=[k for k in keys if isinstance(k, str)])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).orderBy(F.col(out).desc())


def filtered_count(df: DataFrame, condition: Column, keys: Sequence[str], out: str) -> DataFrame:
    """Rows meeting ``condition`` per key; keys without such rows are absent (not zero)."""
    return df.where(condition).groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).orderBy(F.col(out).desc())


def group_sum(df: DataFrame, keys: Sequence[str | Column], column: str, out: str,
              drop_null_keys: bool = False, empty_as_zero: bool = False) -> DataFrame:
    """Sum per key. ``empty_as_zero`` turns an all-NULL group's sum into 0."""
    if drop_null_keys:
        df = df.dropna(subset=[k for k in keys if isinstance(k, str)])
    total = F.sum(column)
    if empty_as_zero:
        total = F.coalesce(total, F.lit(0).cast(df.schema[column].dataType))
    return df.groupBy(*keys).agg(total.alias(out))


def group_mean_rounded(df: DataFrame, keys: Sequence[str | Column], column: str, out: str,
                       half_even: bool = False, places: int = 2) -> DataFrame:
    """Mean per key rounded to ``places``: halves to even, or exactly half away from zero.

    Half-away rounding of an integer column uses the exact sum and count, so the
    result never depends on the floating-point form of the mean.
    """
    if half_even:
        return df.groupBy(*keys).agg(round_half_even(F.avg(column), places).alias(out))
    return df.groupBy(*keys).agg(mean_rounded(column, places).alias(out))


def mean_rounded(column: str, places: int = 2) -> Column:
    """Aggregate expression: mean of non-NULL values rounded half away from zero.

    Exact for integral columns (from sum and count); doubles use ``round``.
    """
    return F.when(F.count(column) > 0, ratio_rounded_half_up(F.sum(column), F.count(column), places))


def mean_rounded_double(column: str, places: int = 2) -> Column:
    """Aggregate expression: mean of a floating column rounded half away from zero."""
    return F.round(F.avg(column), places)


def by_hour(df: DataFrame, ts: str, measures: Mapping[str, Column], out: str = "request_hour") -> DataFrame:
    """Measures per hour of day (0-23), all dates pooled."""
    return df.groupBy(F.hour(ts).cast("int").alias(out)).agg(
        *[e.alias(n) for n, e in measures.items()]).orderBy(out)


def by_month(df: DataFrame, date_col: str, measures: Mapping[str, Column], out: str = "month") -> DataFrame:
    """Measures per calendar month (first day of the month)."""
    return df.groupBy(F.trunc(F.col(date_col).cast("date"), "month").alias(out)).agg(
        *[e.alias(n) for n, e in measures.items()])


def long_format(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                value_col: str = "value", value_type: str = "string") -> DataFrame:
    """Unpivot ``columns`` into ``(name_col, value_col)`` pairs, one row per cell."""
    ids: list[str] = []
    return df.select(*[F.col(f"`{c}`").cast(value_type).alias(c) for c in columns]).unpivot(
        ids, list(columns), name_col, value_col)


def value_counts(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                 value_col: str = "value", out: str = "count") -> DataFrame:
    """Frequency of each non-NULL value of each column, largest first within a column."""
    cells = long_format(df, columns, name_col, value_col).where(F.col(value_col).isNotNull())
    return (cells.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(out))
            .orderBy(F.col(name_col), F.col(out).desc(), F.col(value_col)))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included once."""
    return df.select(column).distinct()
