"""Cluster settings scale with the input and the cluster and keep AQE on."""

from __future__ import annotations

from tablewright.plans.settings import MIB, apply_settings, cluster_settings


def test_hundred_terabytes_on_a_thousand_executors():
    s = cluster_settings(100 * 10**12, executors=1000, cores_per_executor=8, executor_memory_gb=64)
    partitions = int(s["spark.sql.shuffle.partitions"])
    assert partitions % 8000 == 0 and 90_000 <= partitions <= 110_000
    assert s["spark.sql.adaptive.enabled"] == "true" and s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(s["spark.sql.files.maxPartitionBytes"]) == 256 * MIB
    assert int(s["spark.sql.autoBroadcastJoinThreshold"]) <= 64 * MIB


def test_small_input_still_fills_every_core_and_small_cores_get_smaller_partitions():
    s = cluster_settings(10 * MIB, executors=2, cores_per_executor=4, executor_memory_gb=8)
    assert int(s["spark.sql.shuffle.partitions"]) == 24
    assert int(s["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) == 64 * MIB


def test_apply_settings_sets_runtime_confs(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        apply_settings(spark, {"spark.sql.shuffle.partitions": "13"})
        assert spark.conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
