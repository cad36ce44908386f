"""Totals over whole subtrees of a parent-child table, without a table of all ancestor pairs.

Every row points to its parent and holds the totals of its subtree down to a
certain depth, at first its own values alone. In each round the totals go to
the row pointed to and the pointer moves on to where that row points, so the
depth covered doubles: a chain of a million links takes twenty rounds, each the
size of the table. One parent with very many children is combined before the
shuffle.

Rows whose links form a loop never run out of pointers. They are found by that,
the loop is opened, and its members then share their totals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans.workspace import scratch_dir


class _Rounds:
    """Writes the state of every round to the job's scratch folder, so a lost executor costs one round."""

    def __init__(self, df: DataFrame, name: str) -> None:
        self.spark, self.root, self.n = df.sparkSession, scratch_dir(df.sparkSession, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        df.write.parquet(f"{self.root}/round-{self.n}")
        return self.spark.read.parquet(f"{self.root}/round-{self.n}")


def _double(nodes: DataFrame, rounds: _Rounds, most_rounds: int) -> DataFrame:
    """``nodes`` (node, parent, n, total, depth) with whole-subtree totals; parents are left only where links loop."""
    state = rounds.keep(nodes)
    for k in range(most_rounds):
        moving = state.where(F.col("parent").isNotNull())
        if moving.isEmpty():
            break
        # Whoever is pointed to receives the totals of all who point there, 2**k links below.
        received = moving.groupBy(F.col("parent").alias("_to")).agg(
            F.sum("n").alias("_n"), F.sum("total").alias("_total"), F.max("depth").alias("_depth"))
        targets = (state.join(received, F.col("node") == F.col("_to"))
                   .select(F.col("node").alias("_node"), F.col("parent").alias("_next"), "_n", "_total", "_depth"))
        targets = rounds.keep(targets)
        onward = targets.select(F.col("_node").alias("_at"), F.col("_next").alias("_onward"))
        state = rounds.keep(
            state.join(targets.drop("_next"), F.col("node") == F.col("_node"), "left")
            .join(onward, F.col("parent") == F.col("_at"), "left")
            .select("node", F.col("_onward").alias("parent"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
                    (F.col("total") + F.coalesce("_total", F.lit(0))).alias("total"),
                    F.greatest("depth", F.col("_depth") + F.lit(2 ** k)).alias("depth")))
    return state


def _loop_places(members: DataFrame, rounds: _Rounds, most_rounds: int) -> DataFrame:
    """node, loop (its smallest node) and place (links up to that node) of rows that are all part of loops."""
    state = rounds.keep(members.select("node", F.col("parent").alias("to"), F.col("node").alias("loop")))
    for _ in range(most_rounds):
        there = state.select(F.col("node").alias("_at"), F.col("to").alias("_next"), F.col("loop").alias("_loop"))
        state = rounds.keep(state.join(there, F.col("to") == F.col("_at"))
                            .select("node", F.col("_next").alias("to"), F.least("loop", "_loop").alias("loop")))
    # Opened at its smallest node, a loop is a chain: the links up to the node are what lies above it.
    first = F.col("node") == F.col("loop")
    steps = rounds.keep(members.join(state.select("node", "loop"), "node")
                        .select("node", "loop", F.when(~first, F.col("parent")).alias("to"),
                                F.when(first, 0).otherwise(1).cast("long").alias("place")))
    for _ in range(most_rounds):
        there = steps.select(F.col("node").alias("_at"), F.col("to").alias("_next"), F.col("place").alias("_place"))
        steps = rounds.keep(steps.join(there, F.col("to") == F.col("_at"), "left").select(
            "node", "loop", F.col("_next").alias("to"), (F.col("place") + F.coalesce("_place", F.lit(0))).alias("place")))
    return steps.select("node", "loop", "place")


def subtree_totals(df: DataFrame, key: str, parent_key: str, value: str) -> DataFrame:
    """``key``, direct (children), below (all descendants), depth and total (of ``value`` over the descendants).

    One row per row of ``df`` that has a descendant other than itself. ``key`` is
    unique. A parent that is NULL or not in the table ends a chain, a NULL value
    adds nothing. Where links form a loop, every member has all the others and
    what hangs below them as descendants, never itself, and depth counts the
    links on the way from each of them.
    """
    rounds = _Rounds(df, "subtree-totals")
    own = df.select(F.col(key).alias("node"), F.col(parent_key).alias("parent"),
                    F.coalesce(F.col(value), F.lit(0)).cast("long").alias("own"))
    known = own.select(F.col("node").alias("_known"))
    own = rounds.keep(own.join(known, F.col("parent") == F.col("_known"), "left")
                      .select("node", F.col("_known").alias("parent"), "own"))
    most_rounds = math.ceil(math.log2(max(own.count(), 2))) + 1
    alone = [F.lit(1).cast("long").alias("n"), F.col("own").alias("total"), F.lit(0).cast("long").alias("depth")]
    state = _double(own.select("node", "parent", *alone), rounds, most_rounds)
    stuck = state.where(F.col("parent").isNotNull())
    if not stuck.isEmpty():
        # So many links up, every row that is left points into a loop, and each member of a loop is pointed to.
        looped = rounds.keep(stuck.select(F.col("parent").alias("_in")).distinct())
        opened = own.join(looped, F.col("node") == F.col("_in"), "left")
        parent = F.when(F.col("_in").isNull(), F.col("parent"))
        state = _double(opened.select("node", parent.alias("parent"), *alone), rounds, most_rounds)
        places = _loop_places(own.join(looped, F.col("node") == F.col("_in"), "left_semi"), rounds, most_rounds)
        around = Window.partitionBy("loop")
        upward = around.orderBy("place")
        reach = F.col("depth") + F.col("place")
        # A member is reached from those further from the first node directly, from the others by way of it.
        direct = F.max(reach).over(upward.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        by_way = F.max(reach).over(upward.rowsBetween(Window.unboundedPreceding, -1)) + F.count("*").over(around)
        shared = state.join(places, "node").select(
            "node", F.sum("n").over(around).alias("n"), F.sum("total").over(around).alias("total"),
            (F.greatest(direct, by_way) - F.col("place")).alias("depth"))
        state = (state.join(looped, F.col("node") == F.col("_in"), "left_anti").select("node", "n", "total", "depth")
                 .unionByName(shared))
    children = (own.where("parent is not null and parent <> node").groupBy(F.col("parent").alias("_parent"))
                .agg(F.count("*").alias("direct")))
    return (state.where("n > 1").join(own.select("node", "own"), "node")
            .join(children, F.col("node") == F.col("_parent"))
            .select(F.col("node").alias(key), "direct", (F.col("n") - 1).alias("below"), F.col("depth").cast("int").alias("depth"),
                    (F.col("total") - F.col("own")).alias("total")))
