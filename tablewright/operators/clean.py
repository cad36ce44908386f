"""Cleaning and deduplication operators.

Step order matters to the results (a mean taken before deduplication differs
from one taken after), so each operator does one step and jobs chain them in
the documented order with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numbers import nan_to_null
from tablewright.operators.joins import small_side


def drop_nulls(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``subset``."""
    return df.dropna(subset=list(subset))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column (type kept: the literal is cast to it)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()})


def sentinel_to_null(df: DataFrame, column: str, sentinel) -> DataFrame:
    """Turn a whole-value sentinel (``unknown``, ``-``) into NULL."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(sentinel)))


def nan_to_null_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all floating) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in columns})


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs of each column with that column's mean over all rows of ``df``.

    All means come from one aggregate over ``df`` (a single row, read back and
    inlined as constants); imputed columns become doubles so a fractional mean
    is never truncated.
    """
    means = column_means(df, columns)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in columns})


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of each column in one pass (one row comes back to the driver)."""
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def impute_group_mean(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Fill NULLs of ``column`` with the mean of its group.

    A group with no value, or a row with a NULL key, stays NULL. The group means
    are a partial/final aggregate; few groups are sent to every task, so the
    rows are not shuffled by a key of few values.
    """
    means = df.groupBy(*keys).agg(F.avg(column).alias("_group_mean"))
    return (df.join(small_side(means), list(keys), "left")
            .withColumn(column, F.coalesce(F.col(column).cast("double"), F.col("_group_mean")))
            .drop("_group_mean")
            .select(*df.columns))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows; NULL equals NULL."""
    return df.dropDuplicates()


def dedup_keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key combination, the row with the largest ``order_col``.

    Written as an aggregate (``max_by``), so a hot key is combined map-side
    instead of being sorted in one window partition.
    """
    others = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(f"`{c}`") for c in others])
    kept = df.groupBy(*keys).agg(F.max_by(payload, F.col(order_col)).alias("_kept"))
    return kept.select(*keys, *[F.col("_kept").getField(c).alias(c) for c in others]).select(*df.columns)


def duplicate_rows(df: DataFrame, keys: Sequence[str], size_col: str = "group_size") -> DataFrame:
    """Every member of each key group that occurs more than once, with the group size.

    Group sizes come from an aggregate joined back (NULL keys match each other),
    so no window holds a whole hot group.
    """
    sizes = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_col))
             .where(F.col(size_col) > 1))
    s = sizes.alias("s")
    d = df.alias("d")
    cond = None
    for k in keys:
        part = F.col(f"d.`{k}`").eqNullSafe(F.col(f"s.`{k}`"))
        cond = part if cond is None else cond & part
    return d.join(s, cond, "inner").select(*[F.col(f"d.`{c}`") for c in df.columns], F.col(f"s.{size_col}"))


def cast_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strict casts (ANSI mode makes bad values fail)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def category_levels(df: DataFrame, column: str, level_col: str = "level", code_col: str = "code") -> DataFrame:
    """Sorted level table of a categorical column: each distinct non-NULL value and its 0-based code.

    The window runs over the distinct levels only, a small set for a categorical.
    """
    levels = df.select(F.col(column).alias(level_col)).where(F.col(level_col).isNotNull()).distinct()
    w = Window.orderBy(F.col(level_col).asc())
    return levels.withColumn(code_col, (F.row_number().over(w) - 1).cast("int"))


def with_category_codes(df: DataFrame, column: str, levels: DataFrame, level_col: str = "level") -> DataFrame:
    """Attach the level code of ``column``; NULL values get a NULL code."""
    return df.join(levels.withColumnRenamed(level_col, column), column, "left")
