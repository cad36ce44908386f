"""Join operators: lookups, orphans, childless parents, self joins and hierarchies.

Every join is an equi-join; Catalyst and AQE pick broadcast, shuffled hash or
sort-merge from measured sizes. A broadcast hint is only given through
:func:`small_side`, which proves the row bound first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.workspace import checkpoint_root

# Largest row count a lookup table may have to be broadcast explicitly.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a large
    table, and the larger case falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
            null_safe: bool = False) -> DataFrame:
    """Equi-join on shared key names; ``null_safe`` makes NULL keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        part = F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`"))
        cond = part if cond is None else cond & part
    rest = [c for c in right.columns if c not in keys]
    key_cols = [F.coalesce(F.col(f"_l.`{k}`"), F.col(f"_r.`{k}`")).alias(k) if how in ("full", "outer")
                else F.col(f"_l.`{k}`") for k in keys]
    return l.join(r, cond, how).select(*key_cols, *[F.col(f"_l.`{c}`") for c in left.columns if c not in keys],
                                       *[F.col(f"_r.`{c}`") for c in rest])


def with_null_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Append typed all-NULL columns (the right side of an unmatched outer join)."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in columns.items()})


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
            null_columns: Mapping[str, str] | None = None) -> DataFrame:
    """Child rows whose key is NULL or matches no parent (``left_anti``).

    A NULL key never matches, so it is kept as an orphan.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    out = child.join(keys, F.col(child_key) == F.col("_pk"), "left_anti")
    return with_null_columns(out, null_columns or {})


def childless(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
              null_columns: Mapping[str, str] | None = None) -> DataFrame:
    """Parent rows that no child row refers to (``left_anti`` against the child keys)."""
    refs = child.select(F.col(child_key).alias("_ck")).where(F.col("_ck").isNotNull())
    out = parent.join(refs, F.col(parent_key) == F.col("_ck"), "left_anti")
    return with_null_columns(out, null_columns or {})


def parent_lookup(df: DataFrame, key: str, parent_key: str, fields: Mapping[str, str]) -> DataFrame:
    """Attach fields of each row's parent row (one level up); roots and dangling links get NULL.

    ``fields`` maps a column of the parent row to its output name.
    """
    parents = df.select(F.col(key).alias("_parent"), *[F.col(c).alias(o) for c, o in fields.items()])
    return df.join(parents, F.col(parent_key) == F.col("_parent"), "left").drop("_parent")


def chain_tops(df: DataFrame, key: str, parent_key: str, checkpoint: bool = True) -> DataFrame:
    """Follow parent links to the top of each chain by pointer jumping.

    Returns ``(key, top_id, levels, broken)``: the last row reached, the number of
    steps, and whether the walk ended at a dangling (unknown) parent rather than a
    NULL one. Rows on or leading into a cycle get NULL top and levels, broken true.

    Each round doubles the distance every unresolved pointer covers, so the
    number of distributed joins is logarithmic in the chain depth. Only
    unresolved pointers are joined; lineage is cut with a reliable checkpoint per
    round when ``checkpoint`` is set.
    """
    if checkpoint:
        checkpoint_root(df.sparkSession)
    ids = df.select(F.col(key).alias("_id")).where(F.col("_id").isNotNull())
    base = (df.select(F.col(key).alias("node"), F.col(parent_key).alias("parent"))
            .join(ids, F.col("parent") == F.col("_id"), "left"))
    state = base.select(
        "node",
        F.when(F.col("_id").isNull(), F.col("node")).otherwise(F.col("parent")).alias("nxt"),
        F.when(F.col("_id").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("dist"),
        F.col("_id").isNull().alias("done"),
        F.when(F.col("_id").isNull(), F.col("parent").isNotNull()).alias("broken"),
    )
    total = ids.count()
    max_rounds = math.ceil(math.log2(max(total, 2))) + 1
    for _ in range(max_rounds):
        if checkpoint:
            state = state.checkpoint()
        pending = state.where(~F.col("done"))
        if pending.limit(1).count() == 0:
            break
        target = state.select(F.col("node").alias("_t"), F.col("nxt").alias("_tn"), F.col("dist").alias("_td"),
                              F.col("done").alias("_tdone"), F.col("broken").alias("_tb"))
        advanced = (pending.join(target, F.col("nxt") == F.col("_t"), "inner")
                    .select("node", F.col("_tn").alias("nxt"), (F.col("dist") + F.col("_td")).alias("dist"),
                            F.col("_tdone").alias("done"), F.col("_tb").alias("broken")))
        state = state.where(F.col("done")).unionByName(advanced)
    return state.select(
        F.col("node").alias(key),
        F.when(F.col("done"), F.col("nxt")).alias("top_id"),
        F.when(F.col("done"), F.col("dist")).alias("levels"),
        F.when(F.col("done"), F.col("broken")).otherwise(F.lit(True)).alias("broken"),
    )
