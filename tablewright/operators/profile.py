"""Data-quality profiles returned as DataFrames (never printed).

Column-wise statistics are computed by unpivoting the table into
``(column_name, value)`` cells and aggregating per column, so one pass serves
every column and the per-column work is spread over the cluster. Exact
quartiles are found by counting ranks over value-range buckets instead of
gathering a column's values into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numbers import nan_to_null
from tablewright.operators.aggregates import long_format

_UNBOUNDED = Window.unboundedPreceding


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark DDL type, non-NULL count and table row count."""
    spark = df.sparkSession
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    cells = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(f"_nn{i}").alias("non_null"))
                            for i in range(len(fields))])).alias("_c"))
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position INT, column_name STRING, data_type STRING")
    return (cells.select(F.col("_c.position").alias("position"), F.col("_c.non_null").alias("non_null"),
                         F.col("_rows").alias("row_count"))
            .join(meta, "position")
            .select("position", "column_name", "data_type", "non_null", "row_count"))


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (NULL, or NaN in a floating column); empty text is not missing."""
    columns = list(columns or df.columns)
    row = df.agg(*[F.count_if(_is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("null_count"))
        for i, c in enumerate(columns)])).alias("_c")).select("_c.*")


def duplicate_surplus(df: DataFrame, subsets: dict[str, Sequence[str]]) -> DataFrame:
    """Rows minus distinct combinations, per named column subset (NULLs equal each other)."""
    spark = df.sparkSession
    parts = []
    for name, cols in subsets.items():
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg((F.sum("_n") - F.count(F.lit(1))).alias("surplus"))
                     .select(F.lit(name).alias("subset"), F.coalesce("surplus", F.lit(0)).cast("bigint").alias("surplus")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "subset STRING, surplus BIGINT")


def numeric_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` cells of numeric columns as doubles; NULL and NaN dropped."""
    cells = long_format(df, columns, value_type="double")
    return cells.withColumn("value", nan_to_null("value")).where(F.col("value").isNotNull())


def exact_quantiles(cells: DataFrame, probs: Sequence[float], key: str = "column_name",
                    value: str = "value", buckets: int = 64) -> DataFrame:
    """Exact linearly interpolated quantiles per key, as ``(key, prob, quantile)``.

    For ``n`` values and probability ``q`` the position is ``h = (n - 1) q``
    (0-based) and the quantile ``v[floor h] + frac(h) (v[floor h + 1] - v[floor h])``.

    The two needed ranks are found by counting rather than by sorting a column
    in one task: distinct values (with multiplicities) are cut into value-range
    buckets whose bounds come from approximate quantiles; bucket sizes locate
    the bucket holding each needed rank; only those buckets are sorted. Three
    distributed passes run; between them only bucket bounds and sizes (keys x
    buckets rows) and the values at the needed ranks (keys x probs) reach the
    driver.
    """
    spark = cells.sparkSession
    key_type = cells.schema[key].dataType
    distinct = cells.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _quantiles_from_distinct(spark, distinct, key_type, probs, key, value, buckets)
    finally:
        distinct.unpersist()


def _quantiles_from_distinct(spark, distinct: DataFrame, key_type, probs: Sequence[float], key: str, value: str,
                             buckets: int) -> DataFrame:

    fracs = [i / buckets for i in range(1, buckets)]
    bounds = {r[0]: sorted(set(r[1] or [])) for r in distinct.groupBy(key).agg(
        F.percentile_approx(value, fracs, 4 * buckets)).collect()}
    bound_arr = None
    for k, bs in bounds.items():
        arr = F.array(*[F.lit(float(b)) for b in bs]) if bs else F.array().cast("array<double>")
        bound_arr = F.when(F.col(key) == F.lit(k), arr) if bound_arr is None else bound_arr.when(
            F.col(key) == F.lit(k), arr)
    if bound_arr is None:
        return spark.createDataFrame([], T.StructType([T.StructField(key, key_type), T.StructField("prob", T.DoubleType()),
                                                       T.StructField("quantile", T.DoubleType())]))
    bucketed = distinct.withColumn("_b", F.size(F.filter(bound_arr.otherwise(F.array().cast("array<double>")),
                                                        lambda b: b < F.col(value))))

    sizes: dict = {}
    for r in bucketed.groupBy(key, "_b").agg(F.sum("_c").alias("_n")).collect():
        sizes.setdefault(r[0], {})[r[1]] = r[2]
    targets = []  # (key, prob, h, lo_rank, hi_rank)
    wanted: dict = {}  # (key, bucket) -> bucket start rank
    for k, per_bucket in sizes.items():
        starts, total = {}, 0
        for b in sorted(per_bucket):
            starts[b] = total
            total += per_bucket[b]
        for q in probs:
            h = (total - 1) * q
            lo = math.floor(h)
            hi = min(lo + 1, total - 1)
            targets.append((k, float(q), h, lo, hi))
            for rank in (lo, hi):
                b = max(x for x in starts if starts[x] <= rank)
                wanted[(k, b)] = starts[b]

    pick = None
    for (k, b), start in wanted.items():
        part = (F.col(key) == F.lit(k)) & (F.col("_b") == F.lit(b))
        pick = part if pick is None else pick | part
    w = Window.partitionBy(key, "_b").orderBy(value)
    spans = (bucketed.where(pick)
             .withColumn("_before", F.coalesce(F.sum("_c").over(w.rowsBetween(_UNBOUNDED, -1)), F.lit(0))))
    ranks = {(k, r) for k, _, _, lo, hi in targets for r in (lo, hi)}
    hit = None
    for k, r in ranks:
        start_expr = F.lit(0)
        for (kk, b), start in wanted.items():
            if kk == k:
                start_expr = F.when(F.col("_b") == F.lit(b), F.lit(start)).otherwise(start_expr)
        first = start_expr + F.col("_before")
        part = (F.col(key) == F.lit(k)) & (first <= F.lit(r)) & (F.lit(r) < first + F.col("_c"))
        hit = part if hit is None else hit | part
    found = spans.where(hit).select(key, "_b", value, "_before", "_c").collect()

    def value_at(k, rank):
        for row in found:
            if row[0] == k and wanted[(k, row[1])] + row[3] <= rank < wanted[(k, row[1])] + row[3] + row[4]:
                return row[2]
        raise ValueError(f"rank {rank} of {k!r} not located")

    out = []
    for k, q, h, lo, hi in targets:
        v_lo, v_hi = value_at(k, lo), value_at(k, hi)
        out.append((k, q, v_lo + (h - lo) * (v_hi - v_lo)))
    schema = T.StructType([T.StructField(key, key_type), T.StructField("prob", T.DoubleType()),
                           T.StructField("quantile", T.DoubleType())])
    return spark.createDataFrame(out, schema)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column.

    Every requested column gets a row; one without values has count 0 and NULL statistics.
    """
    cells = numeric_cells(df, columns)
    stats = cells.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(cells, [0.25, 0.5, 0.75])
    wide = q.groupBy("column_name").agg(*[
        F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name STRING")
    return (names.join(stats, "column_name", "left").join(wide, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max"))


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest) and its frequency."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = long_format(df, columns).where(F.col("value").isNotNull())
    freq = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_f"))
    best = F.min_by(F.struct("value", "_f"), F.struct((-F.col("_f")).alias("_nf"), F.col("value")))
    return freq.groupBy("column_name").agg(
        F.sum("_f").alias("count"), F.count(F.lit(1)).alias("unique"), best.alias("_top")
    ).select("column_name", "count", "unique", F.col("_top.value").alias("top"), F.col("_top._f").alias("freq"))


def bin_number(value: Column, low: Column, width: Column, bins: int) -> Column:
    """Bin b of ``bins`` that covers [low + (b - 1) * width, low + b * width); the last one also holds its end.

    The division may round a value over a border, so it is compared with the
    borders themselves and moved where needed.
    """
    near = F.floor((value - low) / width) + 1
    exact = (F.when(value < low + (near - 1) * width, near - 1).when(value >= low + near * width, near + 1)
             .otherwise(near))
    return F.greatest(F.lit(1), F.least(exact, F.lit(bins))).cast("int")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 100) -> DataFrame:
    """Equal-width bin counts per numeric column; the last bin also holds the maximum.

    A constant column is widened by 0.5 on each side. Only non-empty bins appear.
    """
    cells = numeric_cells(df, columns)
    ranges = cells.groupBy("column_name").agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = cells.join(F.broadcast(ranges), "column_name").withColumn(
        "bin", bin_number(F.col("value"), F.col("_lo"), F.col("_w"), bins))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(F.broadcast(ranges), "column_name").select(
        "column_name", "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
        "count")


def scatter_bins(df: DataFrame, group: str, x: str, y: str, bins: int = 20,
                 avg_out: str = "avg_y") -> DataFrame:
    """2-D equal-width bin counts of ``(x, y)`` per group, with the mean ``y`` per cell.

    Ranges are taken over all rows in one aggregate (a single row read back);
    a constant axis puts everything in bin 1. A missing value has no bin: its
    row is counted under a NULL bin, not dropped.
    """
    ranges = df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).collect()[0]
    lo_x, hi_x, lo_y, hi_y = (F.lit(v) for v in ranges)

    def bin_of(v: Column, lo: Column, hi: Column) -> Column:
        width = (hi - lo) / bins
        return (F.when(v.isNull(), F.lit(None)).when(hi == lo, F.lit(1))
                .otherwise(bin_number(v, lo, width, bins)).cast("int"))

    return (df.groupBy(F.col(group), bin_of(F.col(x), lo_x, hi_x).alias("x_bin"),
                       bin_of(F.col(y), lo_y, hi_y).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("count"), F.avg(y).alias(avg_out)))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One ``(column_name, violations, passed)`` row per required column; rows are never dropped."""
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_v{i}") for i, c in enumerate(columns)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("violations"))
        for i, c in enumerate(columns)])).alias("_c")).select(
        "_c.column_name", "_c.violations", (F.col("_c.violations") == 0).alias("passed"))


def quality_report(df: DataFrame, code_col: str, category_col: str) -> DataFrame:
    """``(check, subject, value)`` rows: shape, NULLs per column, duplicate codes, rows per category.

    It reports and never rejects rows.
    """
    spark = df.sparkSession
    shape = df.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("row_count").alias("check"), F.lit("").alias("subject"), F.col("value").cast("bigint"))
    ncols = spark.createDataFrame([("column_count", "", len(df.columns))], "check STRING, subject STRING, value BIGINT")
    nulls = profile_nulls(df).select(F.lit("null_count").alias("check"), F.col("column_name").alias("subject"),
                                     F.col("null_count").cast("bigint").alias("value"))
    codes = df.groupBy(code_col).agg(F.count(F.lit(1)).alias("_n")).agg(
        (F.sum("_n") - F.count(F.lit(1))).alias("value")).select(
        F.lit("duplicate_code").alias("check"), F.lit(code_col).alias("subject"),
        F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))
    cats = (df.where(F.col(category_col).isNotNull()).groupBy(category_col).agg(F.count(F.lit(1)).alias("value"))
            .select(F.lit(f"{category_col}_count").alias("check"), F.col(category_col).alias("subject"),
                    F.col("value").cast("bigint")))
    return shape.unionByName(ncols).unionByName(nulls).unionByName(codes).unionByName(cats)
