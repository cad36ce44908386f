"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.workspace import scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``edges`` (columns a and b).

    Each step hangs neighbours on the smallest node they know of, first the
    larger ones, then the smaller ones, until nothing moves; paths shorten
    geometrically. Only aggregates and joins on single nodes are used, so a
    node with very many neighbours needs no large group. Steps are written to
    the job's scratch folder, which also cuts the lineage. The edges themselves
    are worked out and written once, as every step reads them several times.
    """
    spark = edges.sparkSession
    root = scratch_dir(spark, "components")
    (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
     .write.parquet(f"{root}/edges"))
    edges = spark.read.parquet(f"{root}/edges")
    step, before = 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        large.write.parquet(f"{root}/{step}-large")
        large = spark.read.parquet(f"{root}/{step}-large")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.*").where("a <> b").distinct())
        small.write.parquet(f"{root}/{step}-small")
        edges = spark.read.parquet(f"{root}/{step}-small")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        step, before = step + 1, now
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
