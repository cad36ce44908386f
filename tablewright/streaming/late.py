"""Late-arrival detection over a landed log, as a batch job.

A row is late when its event time is more than ``allowed`` before the largest
event time among rows that arrived strictly earlier -- the watermark a stream
reading the rows in arrival order would have had. Computing it in batch gives
the same split a streaming job would make, independent of micro-batch sizes.

The running maximum over arrival order is computed in two levels so no task
sees the whole table: within each minute of arrival, and
across the per-bucket maxima, a table with one row per bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import truncate_local

_UNBOUNDED = Window.unboundedPreceding


def flag_late_rows(df: DataFrame, event_col: str, arrival_col: str,
                   allowed: dt.timedelta = dt.timedelta(hours=1), flag: str = "is_late") -> DataFrame:
    """``df`` with a boolean ``flag`` column marking late rows (rows are not dropped)."""
    local = df.schema[arrival_col].dataType.simpleString() == "timestamp_ntz"
    minute = truncate_local(arrival_col, 1) if local else F.date_trunc("minute", F.col(arrival_col))
    per_arrival = df.groupBy(arrival_col).agg(F.max(event_col).alias("_mx")).withColumn("_bucket", minute)
    in_bucket = Window.partitionBy("_bucket").orderBy(arrival_col).rowsBetween(_UNBOUNDED, -1)
    per_arrival = per_arrival.withColumn("_in_prev", F.max("_mx").over(in_bucket))
    buckets = per_arrival.groupBy("_bucket").agg(F.max("_mx").alias("_bmx"))
    across = Window.orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    buckets = buckets.select("_bucket", F.max("_bmx").over(across).alias("_bucket_prev"))
    thresholds = (per_arrival.join(buckets, "_bucket")
                  .select(arrival_col, F.greatest("_in_prev", "_bucket_prev").alias("_seen_max")))
    allowed_s = int(allowed.total_seconds())
    joined = df.join(thresholds, arrival_col, "left")
    late = F.coalesce(F.col(event_col) < F.col("_seen_max") - F.expr(f"INTERVAL {allowed_s} SECONDS"), F.lit(False))
    return joined.withColumn(flag, late).drop("_seen_max").select(*df.columns, flag)


def split_late_rows(df: DataFrame, event_col: str, arrival_col: str,
                    allowed: dt.timedelta = dt.timedelta(hours=1)) -> tuple[DataFrame, DataFrame]:
    """``(late, on_time)`` partitions of ``df``; together they are the whole table."""
    flagged = flag_late_rows(df, event_col, arrival_col, allowed, flag="_late")
    return (flagged.where(F.col("_late")).drop("_late"), flagged.where(~F.col("_late")).drop("_late"))
