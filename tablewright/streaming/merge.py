"""Merging a batch into a partitioned Parquet target table, safely replayable.

Without a transactional table format, a merge is done as: read the target
partitions the batch touches, combine them with the batch, write the result to
a staging folder named after the batch, and then replace exactly those
partitions of the target from the staging copy (dynamic partition overwrite).
If the job dies after staging, a replay of the same batch finds the complete
staging copy and only repeats the replacement; if it dies before, nothing in
the target has changed yet. Either way the target ends up the same. A staging
copy is removed by the run that made it once the target has been replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.files import path_exists, remove_path


def merge_partitions(spark: SparkSession, incoming: DataFrame, target_dir: str, partition_col: str,
                     combine: Callable[[DataFrame, DataFrame], DataFrame], stage_dir: str) -> None:
    """Merge ``incoming`` into the target, rewriting only the partitions it touches.

    ``combine(existing, incoming)`` returns the new content of the touched
    partitions; both arguments carry ``partition_col``. The batch is read once,
    also when a staging copy exists, so a stream can commit what it read.
    """
    incoming = incoming.persist()
    try:
        made_here = not path_exists(spark, f"{stage_dir}/_SUCCESS")
        if not incoming.count() and made_here:
            return
        if made_here:
            _stage(spark, incoming, target_dir, partition_col, combine, stage_dir)
        staged = spark.read.parquet(stage_dir)
        (_spread(staged, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(target_dir))
        if made_here:
            remove_path(spark, stage_dir)
    finally:
        incoming.unpersist()


def _spread(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows of a partition side by side, so that files are few; a large partition is written by several tasks."""
    return df.hint("rebalance", F.col(partition_col))


def _stage(spark: SparkSession, incoming: DataFrame, target_dir: str, partition_col: str,
           combine: Callable[[DataFrame, DataFrame], DataFrame], stage_dir: str) -> None:
    """Write the new content of the touched partitions to ``stage_dir``."""
    if path_exists(spark, target_dir):
        touched = incoming.select(partition_col).distinct()
        existing = spark.read.parquet(target_dir).join(touched, partition_col, "left_semi")
    else:
        existing = spark.createDataFrame([], incoming.schema)
    merged = combine(existing.select(*incoming.columns), incoming)
    _spread(merged, partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(stage_dir)


def read_target(spark: SparkSession, target_dir: str, columns: list[str]) -> DataFrame:
    """The current target table with the given columns (partition column dropped unless listed)."""
    return spark.read.parquet(target_dir).select(*[F.col(c) for c in columns])
