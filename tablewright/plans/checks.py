"""Physical-plan checks used to keep jobs on the fast path.

They read the formatted plan text that ``DataFrame.explain`` prints, so they
work on any session without extra listeners.
"""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan as text."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def python_evaluations(df: DataFrame) -> int:
    """Number of Python UDF / pandas evaluation nodes (the slow path)."""
    return len(re.findall(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan_text(df)))


def single_partition_exchanges(df: DataFrame) -> int:
    """Number of ``Exchange SinglePartition`` nodes (work funnelled into one task)."""
    return len(re.findall(r"Exchange SinglePartition", plan_text(df)))


def cartesian_products(df: DataFrame) -> int:
    """Number of cartesian or nested-loop joins."""
    return len(re.findall(r"(CartesianProduct|BroadcastNestedLoopJoin)", plan_text(df)))


def pushed_filters(df: DataFrame) -> list[str]:
    """``PushedFilters`` entries of the file scans."""
    return re.findall(r"PushedFilters: \[([^\]]*)\]", plan_text(df))
