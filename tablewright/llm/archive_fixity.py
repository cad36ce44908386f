"""Fixity audit of archive replicas with Merkle trees over records and offset ranges.

Each record's bytes are hashed. The hashes of the records in one range of
offsets are hashed together in order, then those of ``FAN_OUT`` neighbouring
ranges, and so on up to one root per archive file. Two replicas are compared
from the root down: only below nodes that differ are the children looked at,
so intact archives cost one comparison each, and the damaged records are found
by their offsets.

A replica is a table with archive (file name), offset and payload. Rows without
archive or offset have no place in a file and are left out. A NULL payload
counts as an empty one. Repeated rows count once; different payloads at one
offset are hashed together and show up as a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.plans.workspace import scratch_dir

RANGE_BYTES = 64 * 1024
FAN_OUT = 16
LEVELS = 3


def _together(order: str, digest: str) -> Column:
    """One hash over the digests of a node's children, in order of their place."""
    children = F.array_sort(F.collect_list(F.struct(order, digest)))
    return F.sha2(F.concat_ws("|", F.transform(children, lambda c: F.concat_ws(
        ":", c.getField(order).cast("string"), c.getField(digest)))), 256)


def record_hashes(replica: DataFrame) -> DataFrame:
    """archive, place (the offset) and digest of every record."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    return (replica.where("archive is not null and offset is not null")
            .select("archive", F.col("offset").cast("long").alias("place"), F.sha2(payload, 256).alias("digest"))
            .groupBy("archive", "place").agg(F.array_join(F.array_sort(F.collect_set("digest")), "+").alias("digest")))


def _parent(depth: int) -> Column:
    """Place of the node above, seen from level ``depth`` (0 for records; the level above ``LEVELS`` is the root)."""
    if depth == LEVELS:
        return F.lit(0).cast("long")
    return F.floor(F.col("place") / F.lit(FAN_OUT if depth else RANGE_BYTES)).cast("long")


def level_above(nodes: DataFrame, depth: int) -> DataFrame:
    """archive, place and digest of the parents of the nodes at level ``depth``."""
    return (nodes.withColumn("_up", _parent(depth)).groupBy("archive", "_up")
            .agg(_together("place", "digest").alias("digest")).withColumnRenamed("_up", "place"))


def audit(expected: DataFrame, found: DataFrame) -> DataFrame:
    """archive, offset, status (changed, missing or extra) and both digests of every damaged record."""
    spark = expected.sparkSession
    root = scratch_dir(spark, "fixity")
    trees = []
    for name, replica in (("expected", expected), ("found", found)):
        levels = [record_hashes(replica)]
        for depth in range(LEVELS + 2):
            if depth:
                levels.append(level_above(levels[-1], depth - 1))
            if depth < 2:  # records and their ranges are hashed once and kept; the levels above are small
                levels[depth].write.parquet(f"{root}/{name}-{depth}")
                levels[depth] = spark.read.parquet(f"{root}/{name}-{depth}")
        trees.append(levels)

    damaged = None
    for depth in range(LEVELS + 1, -1, -1):
        sides = [levels[depth] for levels in trees]
        if damaged is not None:
            above = damaged.select("archive", F.col("place").alias("_up"))
            sides = [s.withColumn("_up", _parent(depth)).join(above, ["archive", "_up"], "left_semi").drop("_up")
                     for s in sides]
        # The few nodes that differ are written, so that each level is compared once.
        (sides[0].withColumnRenamed("digest", "expected_digest")
         .join(sides[1].withColumnRenamed("digest", "found_digest"), ["archive", "place"], "full")
         .where("not (expected_digest <=> found_digest)").write.parquet(f"{root}/differing-{depth}"))
        damaged = spark.read.parquet(f"{root}/differing-{depth}")
    status = (F.when(F.col("found_digest").isNull(), "missing").when(F.col("expected_digest").isNull(), "extra")
              .otherwise("changed"))
    return damaged.select("archive", F.col("place").alias("offset"), status.alias("status"), "expected_digest",
                          "found_digest")
