"""Spark settings sized for the data a job reads and the cluster it runs on.

The jobs rely on adaptive query execution: shuffles start with enough
partitions that none outgrows an executor core's memory, AQE coalesces the
small ones after each stage, splits skewed join partitions, and turns joins
into broadcasts when a side turns out small. These settings only size those
mechanisms; they change no result.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024

# Bytes of shuffle data one task should handle when memory per core is ample.
SHUFFLE_PARTITION_BYTES = 128 * MIB

# Most shuffle partitions: beyond it partitions grow instead, or shuffle blocks would shrink to a few hundred bytes.
MOST_SHUFFLE_PARTITIONS = 100_000

# Bytes of input one scan task reads.
SCAN_SPLIT_BYTES = 256 * MIB


def cluster_settings(input_bytes: int, executors: int, cores_per_executor: int,
                     executor_memory_gb: float) -> dict[str, str]:
    """SQL settings for a job reading ``input_bytes`` on the given cluster.

    * Shuffle partitions: enough that each holds about 128 MiB (64 MiB when a
      core has under 4 GiB), at least three waves of all cores, rounded up to
      whole waves. Above 100,000 partitions they grow instead (about 1 GiB at
      100 TB).
    * Scan splits of 256 MiB (128 MiB on small-memory cores).
    * AQE coalescing to the same partition size, skew-join splitting of
      partitions five times the median and above 256 MiB, and a broadcast
      threshold well under a core's memory.
    """
    cores = max(1, executors * cores_per_executor)
    per_core_gb = executor_memory_gb / max(1, cores_per_executor)
    part_bytes = SHUFFLE_PARTITION_BYTES if per_core_gb >= 4 else SHUFFLE_PARTITION_BYTES // 2
    scan_bytes = SCAN_SPLIT_BYTES if per_core_gb >= 4 else SCAN_SPLIT_BYTES // 2
    wanted = max(3 * cores, min(MOST_SHUFFLE_PARTITIONS, math.ceil(input_bytes / part_bytes)))
    partitions = math.ceil(wanted / cores) * cores
    broadcast = min(64 * MIB, int(per_core_gb * 1024 * MIB / 32))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(part_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MIB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session (they take effect for the next queries)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
