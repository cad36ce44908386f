"""Window operators that stay balanced when one group is huge.

A plain ``Window.partitionBy(customer)`` puts every row of a customer into one
task, and a window without ``partitionBy`` puts the whole table into one task.
The operators here split that work:

* :func:`ordered_within_groups` (row numbers, running sums, previous and next
  row) windows over ``(group, chunk)`` where ``chunk`` is a coarse, ordered part
  of the sort key (such as the order date). Per-chunk totals are carried across
  chunks by a second window over one row per chunk.
* :func:`rank_by_value` (rank, dense rank) ranks the *distinct values* with
  their multiplicities, then joins the rank back, so a value shared by many rows
  is one row in the window. Without a partition key the distinct values are
  split into value-range buckets from approximate quantiles and each bucket is
  ranked on its own, with the row counts of earlier buckets added.
* :func:`with_group_mean` attaches a group mean through an aggregate joined
  back rather than a window over the whole group.

Keys are wrapped in structs internally so that NULL keys group and join
together (struct equality treats NULL fields as equal) while joins stay plain
equi-joins that reuse the existing hash partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewright.functions.numbers import ratio_rounded_half_up
from tablewright.operators.joins import small_side
from tablewright.plans.workspace import scratch_dir

_UNBOUNDED = Window.unboundedPreceding

# Rows above which one (group, chunk) window partition is split by order ranges.
MAX_CHUNK_ROWS = 2_000_000


def ordered_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    *,
    number: str | None = None,
    running_sum: tuple[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    max_chunk_rows: int = MAX_CHUNK_ROWS,
    split_sample: float = 0.01,
) -> DataFrame:
    """Sequence operations over each group ordered by ``(chunk, *order)``.

    ``order`` must make the order unique within a chunk (e.g. an order id).
    A chunk with more than ``max_chunk_rows`` rows is split further into equal
    ranges of the first order column (when it is numeric), so even one group
    holding a large share of all rows on one chunk value is spread over tasks.

    * ``number``: output name of the 1-based position in the group.
    * ``running_sum``: ``(value, out)``, the sum of non-NULL values of this and all
      earlier rows; NULL while every one of them is NULL.
    * ``previous`` / ``following``: ``{out: source}``, the source column of the row
      just before / after in the group (NULL at the ends).
    """
    previous = dict(previous or {})
    following = dict(following or {})
    gk, ck = "_gk", "_ck"
    base = split_large_chunks(df.withColumn(gk, F.struct(*keys)), gk, chunk, order[0], max_chunk_rows, ck,
                              split_sample)
    w_in = Window.partitionBy(gk, ck).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner: dict[str, Column] = {"_pos": F.row_number().over(w_in)}
    if running_sum:
        inner["_run"] = F.sum(running_sum[0]).over(w_in.rowsBetween(_UNBOUNDED, Window.currentRow))
    for out, src in previous.items():
        inner[f"_prev_{out}"] = F.lag(src).over(w_in)
    for out, src in following.items():
        inner[f"_next_{out}"] = F.lead(src).over(w_in)
    rows = base.withColumns(inner)

    sort_key = F.struct(*[F.col(c) for c in order])
    stats: list[Column] = [F.count(F.lit(1)).alias("_n")]
    if running_sum:
        stats.append(F.sum(running_sum[0]).alias("_s"))
    if previous:
        stats.append(F.max_by(F.struct(*[F.col(s).alias(o) for o, s in previous.items()]), sort_key).alias("_last"))
    if following:
        stats.append(F.min_by(F.struct(*[F.col(s).alias(o) for o, s in following.items()]), sort_key).alias("_first"))
    chunks = rows.groupBy(gk, ck).agg(*stats)

    wc = Window.partitionBy(gk).orderBy(F.col(ck))
    before = wc.rowsBetween(_UNBOUNDED, -1)
    carried: dict[str, Column] = {"_offset": F.coalesce(F.sum("_n").over(before), F.lit(0))}
    if running_sum:
        carried["_base"] = F.sum("_s").over(before)
    if previous:
        carried["_before"] = F.lag("_last").over(wc)
    if following:
        carried["_after"] = F.lead("_first").over(wc)
    chunks = chunks.withColumns(carried).drop("_s", "_last", "_first")

    joined = rows.join(chunks, [gk, ck], "inner")
    out_cols: dict[str, Column] = {}
    if number:
        out_cols[number] = (F.col("_offset") + F.col("_pos")).cast("int")
    if running_sum:
        run, base_sum = F.col("_run"), F.col("_base")
        out_cols[running_sum[1]] = F.when(run.isNull() & base_sum.isNull(), F.lit(None)).otherwise(
            F.coalesce(base_sum, F.lit(0)) + F.coalesce(run, F.lit(0)))
    for out in previous:
        out_cols[out] = F.when(F.col("_pos") == 1, F.col("_before").getField(out)).otherwise(F.col(f"_prev_{out}"))
    for out in following:
        out_cols[out] = F.when(F.col("_pos") == F.col("_n"), F.col("_after").getField(out)).otherwise(
            F.col(f"_next_{out}"))
    result = joined.withColumns(out_cols)
    return result.select(*[F.col(f"`{c}`") for c in df.columns], *[F.col(c) for c in out_cols])


def split_large_chunks(df: DataFrame, group: str, chunk: str, order: str, max_rows: int, out: str,
                       sample_fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Add ``out = struct(chunk, part)``: ``part`` is 0 except in chunks above about ``max_rows`` rows.

    Chunk sizes are estimated from a seeded sample (a cheap scan, not a full
    shuffle); a large chunk is cut into ``ceil(rows / max_rows)`` equal ranges of
    ``order`` (a numeric column), so ``part`` grows with ``order`` and
    ``(chunk, part)`` keeps the sort order. The split only balances work: any
    estimate gives the same results.
    """
    if not isinstance(df.schema[order].dataType, NumericType):
        return df.withColumn(out, F.struct(F.col(chunk).alias("c"), F.lit(0).alias("p")))
    sampled = df.select(group, chunk, order)
    if sample_fraction < 1.0:
        sampled = sampled.sample(False, sample_fraction, seed)
    big = (sampled.groupBy(group, chunk)
           .agg((F.count(F.lit(1)) / F.lit(sample_fraction)).alias("_rows"), F.min(order).alias("_lo"),
                F.max(order).alias("_hi"))
           .where(F.col("_rows") > max_rows)
           .select(F.col(group).alias("_big_group"), F.col(chunk).alias("_big_chunk"), "_lo", "_hi",
                   F.ceil(F.col("_rows") / max(max_rows, 1)).alias("_parts")))
    joined = df.join(big, (F.col(group) == F.col("_big_group")) & F.col(chunk).eqNullSafe(F.col("_big_chunk")),
                     "left")
    span = (F.col("_hi") - F.col("_lo")).cast("double") + 1
    raw = F.floor((F.col(order) - F.col("_lo")).cast("double") * F.col("_parts") / span)
    part = F.when(F.col("_parts").isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.col("_parts") - 1)).cast("bigint")
    return (joined.withColumn(out, F.struct(F.col(chunk).alias("c"), part.alias("p")))
            .drop("_big_group", "_big_chunk", "_lo", "_hi", "_parts"))


def _bucket_expr(value: Column, bounds: Sequence[float]) -> Column:
    """Index of the value-range bucket: the number of bounds strictly below the value."""
    expr = None
    for i, b in enumerate(bounds):
        expr = F.when(value <= F.lit(b), F.lit(i)) if expr is None else expr.when(value <= F.lit(b), F.lit(i))
    return F.lit(len(bounds)) if expr is None else expr.otherwise(F.lit(len(bounds)))


def rank_by_value(
    df: DataFrame,
    value: str,
    *,
    keys: Sequence[str] = (),
    descending: bool = True,
    dense: bool = False,
    out: str = "rank",
    buckets: int = 200,
    max_values: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """SQL ``RANK`` / ``DENSE_RANK`` of ``value`` within ``keys`` (or globally), NULLs last.

    ``rank`` is 1 plus the number of rows with a strictly better value; equal values
    share a rank. ``dense`` is 1 plus the number of distinct better values; NULLs
    get one rank past the last non-NULL rank. Within ``keys``, a group with more
    than ``max_values`` distinct values is split into value ranges ranked side by
    side, so one huge group is not one task.
    """
    v = F.col(value)
    vk = "_vk"
    base = df.withColumn(vk, F.struct(v))
    group_cols = ["_gk"] if keys else []
    if keys:
        base = base.withColumn("_gk", F.struct(*keys))
    distinct = (base.groupBy(*group_cols, vk).agg(F.count(F.lit(1)).alias("_c"))
                .withColumn("_v", F.col(vk).getField(value)))
    order = F.col("_v").desc_nulls_last() if descending else F.col("_v").asc_nulls_last()

    if keys:
        ranked = _rank_keyed(distinct, order, descending, dense, out, max_values)
    else:
        probs = [i / buckets for i in range(1, buckets)]
        raw = distinct.where(F.col("_v").isNotNull()).approxQuantile("_v", probs, 1.0 / (4 * buckets))
        bounds = sorted(set(raw))
        asc_bucket = _bucket_expr(F.col("_v"), bounds)
        bucket = (F.lit(len(bounds)) - asc_bucket) if descending else asc_bucket
        distinct = distinct.withColumn(
            "_b", F.when(F.col("_v").isNull(), F.lit(len(bounds) + 1)).otherwise(bucket).cast("int"))
        per_bucket = distinct.groupBy("_b").agg(F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_vals"))
        wb = Window.orderBy("_b").rowsBetween(_UNBOUNDED, -1)
        per_bucket = per_bucket.select(
            "_b",
            F.coalesce(F.sum("_rows").over(wb), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_vals").over(wb), F.lit(0)).alias("_vals_before"),
        )
        w = Window.partitionBy("_b").orderBy(order)
        within = distinct.withColumns({
            "_in_rows": F.coalesce(F.sum("_c").over(w.rowsBetween(_UNBOUNDED, -1)), F.lit(0)),
            "_in_vals": F.row_number().over(w),
        })
        ranked = within.join(per_bucket, "_b").withColumn(
            out,
            (F.col("_vals_before") + F.col("_in_vals")) if dense else
            (F.col("_rows_before") + F.col("_in_rows") + 1),
        )
    ranked = ranked.select(*group_cols, vk, F.col(out).cast("int").alias(out))
    return base.join(ranked, [*group_cols, vk], "inner").select(*[F.col(f"`{c}`") for c in df.columns], out)


def _rank_keyed(distinct: DataFrame, order: Column, descending: bool, dense: bool, out: str,
                max_values: int) -> DataFrame:
    """Rank distinct ``(_gk, _v, _c)`` rows within ``_gk``, splitting groups with many values by range."""
    stats = (distinct.where(F.col("_v").isNotNull()).groupBy("_gk")
             .agg(F.count(F.lit(1)).alias("_nd"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
             .where(F.col("_nd") > max_values)
             .select(F.col("_gk").alias("_big"), "_lo", "_hi", F.ceil(F.col("_nd") / max(max_values, 1)).alias("_parts")))
    if isinstance(distinct.schema["_v"].dataType, NumericType):
        parted = distinct.join(stats, F.col("_gk") == F.col("_big"), "left")
        span = (F.col("_hi") - F.col("_lo")).cast("double") + 1
        asc_part = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")).cast("double") * F.col("_parts") / span),
                                      F.lit(0)), F.col("_parts") - 1)
        in_order = (F.col("_parts") - 1 - asc_part) if descending else asc_part
        parted = parted.withColumn(
            "_p", F.when(F.col("_v").isNull(), F.coalesce(F.col("_parts"), F.lit(1)))
            .when(F.col("_parts").isNull(), F.lit(0)).otherwise(in_order).cast("bigint"))
    else:
        parted = distinct.withColumn("_p", F.when(F.col("_v").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    w = Window.partitionBy("_gk", "_p").orderBy(order)
    within = parted.withColumns({
        "_in_rows": F.coalesce(F.sum("_c").over(w.rowsBetween(_UNBOUNDED, -1)), F.lit(0)),
        "_in_vals": F.row_number().over(w),
    })
    per_part = within.groupBy("_gk", "_p").agg(F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_vals"))
    wp = Window.partitionBy("_gk").orderBy("_p").rowsBetween(_UNBOUNDED, -1)
    per_part = per_part.select(
        "_gk", "_p",
        F.coalesce(F.sum("_rows").over(wp), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_vals").over(wp), F.lit(0)).alias("_vals_before"))
    return within.join(per_part, ["_gk", "_p"]).withColumn(
        out,
        (F.col("_vals_before") + F.col("_in_vals")) if dense else (F.col("_rows_before") + F.col("_in_rows") + 1))


def with_group_mean(df: DataFrame, keys: Sequence[str], value: str, mean_out: str,
                    diff_out: str | None = None, places: int = 2) -> DataFrame:
    """Attach the group mean of an integer column (rounded half away from zero) and,
    optionally, ``value - mean`` computed from the unrounded mean and then rounded.

    The mean is a partial/final aggregate joined back on the keys; both results
    are exact, derived from the integer sum and count.
    """
    gk = "_gk"
    base = df.withColumn(gk, F.struct(*keys))
    sums = base.groupBy(gk).agg(F.sum(value).alias("_sum"), F.count(value).alias("_cnt"))
    joined = base.join(small_side(sums), gk, "inner")
    cols = {mean_out: F.when(F.col("_cnt") > 0, ratio_rounded_half_up(F.col("_sum"), F.col("_cnt"), places))}
    if diff_out:
        num = F.col(value).cast("decimal(38,0)") * F.col("_cnt") - F.col("_sum")
        cols[diff_out] = F.when(F.col(value).isNotNull() & (F.col("_cnt") > 0),
                                ratio_rounded_half_up(num, F.col("_cnt"), places))
    return joined.withColumns(cols).drop(gk, "_sum", "_cnt")


def previous_in_order(df: DataFrame, order: Sequence[Column], columns: Mapping[str, str],
                      keys: Sequence[str] = ()) -> DataFrame:
    """Previous row's values in an order, for small tables such as one row per month.

    Meant for aggregated inputs whose size is bounded by a calendar or a key
    domain; large inputs belong in :func:`ordered_within_groups`.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumns({out: F.lag(src).over(w) for out, src in columns.items()})


def sessionize(df: DataFrame, key: str, ts: str, gap_minutes: int = 30,
               chunk_unit: str = "day") -> DataFrame:
    """Split each key's events into sessions broken by gaps longer than ``gap_minutes``.

    Returns ``(key, session_number, session_start, session_end, requests)``; a gap of
    exactly ``gap_minutes`` continues the session. Events are counted per
    ``(key, timestamp)`` before they are shuffled and windowed per
    ``(key, chunk_unit of time)``, so a very busy key is spread over many tasks
    and a window partition holds at most one row per distinct instant of one
    chunk. These points are written to the job's scratch folder, as two later
    steps read them.
    Session starts at chunk borders and the count of earlier sessions are carried
    over by a window over one row per chunk.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    gk, ck = "_gk", "_ck"
    keyed = df.select(F.struct(key).alias(gk), F.date_trunc(chunk_unit, F.col(ts)).alias(ck), key, ts)
    points = keyed.groupBy(gk, ck, key, ts).agg(F.count(F.lit(1)).alias("_events"))
    w = Window.partitionBy(gk, ck).orderBy(ts)
    prev = F.lag(ts).over(w)
    rows = points.withColumn("_inner", F.when(prev.isNotNull() & (F.col(ts) > prev + gap), 1).otherwise(0))
    rows = rows.withColumn("_inner_run", F.sum("_inner").over(w.rowsBetween(_UNBOUNDED, Window.currentRow)))
    path = f"{scratch_dir(df.sparkSession, 'session-points')}/points"
    rows.write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    chunks = rows.groupBy(gk, ck).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                      F.sum("_inner").alias("_inner_starts"))
    wc = Window.partitionBy(gk).orderBy(ck)
    prev_last = F.lag("_last").over(wc)
    chunks = chunks.withColumn(
        "_first_start", F.when(prev_last.isNull() | (F.col("_first") > prev_last + gap), 1).otherwise(0))
    chunks = chunks.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_first_start") + F.col("_inner_starts"))
                              .over(wc.rowsBetween(_UNBOUNDED, -1)), F.lit(0)))
    numbered = rows.join(chunks.select(gk, ck, "_first_start", "_offset"), [gk, ck]).withColumn(
        "session_number", (F.col("_offset") + F.col("_first_start") + F.col("_inner_run")).cast("int"))
    return (numbered.groupBy(key, "session_number")
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.sum("_events").cast("bigint").alias("requests")))
