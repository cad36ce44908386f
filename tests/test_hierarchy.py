"""Subtree totals against walking up from every row."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tablewright.operators.hierarchy import subtree_totals


def walked(rows: list[tuple]) -> dict[int, tuple]:
    """direct, below, depth and total per row, by following every chain to its end or first repetition."""
    parent = {k: p for k, p, _ in rows}
    direct, below = defaultdict(int), defaultdict(list)
    for key, up, value in rows:
        direct[up] += up != key
        seen, steps = {key}, 0
        while up in parent and up not in seen:
            steps += 1
            below[up].append((steps, value or 0))
            seen.add(up)
            up = parent[up]
    return {k: (direct[k], len(b), max(s for s, _ in b), sum(v for _, v in b)) for k, b in below.items()}


def totals(spark, rows: list[tuple]) -> dict[int, tuple]:
    df = spark.createDataFrame(rows, "id long, boss long, pay long")
    return {r.id: (r.direct, r.below, r.depth, r.total) for r in subtree_totals(df, "id", "boss", "pay").collect()}


@pytest.mark.parametrize("loops", [False, True])
def test_made_up_hierarchies(spark, loops):
    pick = random.Random(3)
    rows = []
    for key in range(400):
        # One parent has half of all rows; some parents are missing or unknown.
        up = pick.choice([7, pick.randrange(key) if key else None, None if pick.random() < 0.1 else pick.randrange(key or 1)])
        rows.append((key, None if up is not None and up >= key else 5000 if key % 90 == 89 else up, pick.choice([None, pick.randint(1, 99)])))
    if loops:
        for at, up in ((3, 3), (10, 11), (11, 12), (12, 10), (20, 300)):
            rows[at] = (at, up, 5)
        rows[300] = (300, 20, 1)
        rows += [(600 + k, 600 + (k + 1) % 37, k) for k in range(37)] + [(700 + k, 600 + k, 1) for k in range(0, 37, 5)]
    assert totals(spark, rows) == walked(rows)


def test_a_chain_of_ten_thousand_levels(spark):
    n = 10_000
    got = totals(spark, [(k, k - 1 if k else None, 1) for k in range(n)])
    assert len(got) == n - 1 and all(got[k] == (1, n - 1 - k, n - 1 - k, n - 1 - k) for k in got)


def test_no_rows_and_no_links(spark):
    assert totals(spark, []) == {} and totals(spark, [(1, None, 5), (2, 9, 5)]) == {}
