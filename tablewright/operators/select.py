"""Projections, filters, sorting, top-k and repeatable sampling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order (backticks make dotted names literal)."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old -> new mapping; absent names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; absent names are ignored."""
    return df.drop(*columns)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def select_by_type(df: DataFrame, numeric: bool = True) -> DataFrame:
    """Only numeric columns (``numeric=True``) or only the other columns."""
    keep = set(numeric_columns(df))
    cols = [f.name for f in df.schema.fields if (f.name in keep) == numeric]
    return select_columns(df, cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns."""
    return df.withColumns(dict(exprs))


def split_table(df: DataFrame, key: str, parts: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Narrow tables sharing ``key``, one per named column list; no deduplication."""
    return {name: select_columns(df, [key, *cols]) for name, cols in parts.items()}


# Comparison operators accepted by where_compare.
_COMPARISONS = {
    ">": lambda c, v: c > v, ">=": lambda c, v: c >= v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
    "==": lambda c, v: c == v,
}


def where_compare(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Threshold filter (``column op value``); rows where the column is NULL are dropped, as in SQL."""
    if op not in _COMPARISONS:
        raise ValueError(f"unsupported comparison {op!r}; expected one of {sorted(_COMPARISONS)}")
    return df.where(_COMPARISONS[op](F.col(column), F.lit(value)))


def where_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to ``value``; rows where the column is NULL are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def where_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Case-sensitive set membership."""
    return df.where(F.col(column).isin(list(values)))


def where_contains(df: DataFrame, column: str, pattern: str, regex: bool = True) -> DataFrame:
    """Rows whose text matches ``pattern`` anywhere (or contains it literally)."""
    c = F.col(column)
    return df.where(c.rlike(pattern) if regex else c.contains(pattern))


def where_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def sort_rows(df: DataFrame, keys: Sequence[str | tuple[str, bool]]) -> DataFrame:
    """Sort by keys, each a name (ascending) or ``(name, ascending)``; NULLs always last."""
    order: list[Column] = []
    for k in keys:
        name, asc = (k, True) if isinstance(k, str) else k
        order.append(F.col(name).asc_nulls_last() if asc else F.col(name).desc_nulls_last())
    return df.orderBy(*order)


def top_k(df: DataFrame, measure: str, k: int = 10, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest non-NULL ``measure``; ties at the cut are cut.

    Planned as a per-partition top-k followed by one small merge
    (``TakeOrderedAndProject``), never a full sort.
    """
    order = [F.col(measure).desc()] + [F.col(t).asc_nulls_last() for t in tie_breakers]
    return df.where(F.col(measure).isNotNull()).orderBy(*order).limit(k)


def limit_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """First ``n`` rows in an explicit order (a bare ``limit`` is not repeatable)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable for a seed.

    Each row's draw order is a hash of the seed and its values, so the result does
    not depend on partitioning; the selection is a bounded top-n.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    draw = F.xxhash64(F.lit(seed), *cols)
    return (df.withColumn("_draw", draw)
            .orderBy(F.col("_draw"), *[c.asc_nulls_first() for c in cols])
            .limit(n)
            .drop("_draw"))
