"""Operators against brute-force answers on small generated rows, plus cleaning and join laws."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tablewright.operators import aggregates, clean, joins, profile, select, windows


def test_global_rank_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    values = [rng.choice([None] + list(range(300))) for _ in range(3000)]  # many ties and some NULLs
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id BIGINT, v BIGINT")
    got = {r.id: (r.rank, r.dense) for r in windows.rank_by_value(df, "v", out="rank", buckets=16)
           .join(windows.rank_by_value(df, "v", dense=True, out="dense", buckets=16).select("id", "dense"), "id")
           .collect()}
    present = sorted({v for v in values if v is not None}, reverse=True)
    for i, v in enumerate(values):
        if v is None:
            expected = (1 + sum(x is not None for x in values), len(present) + 1)
        else:
            expected = (1 + sum(x is not None and x > v for x in values), present.index(v) + 1)
        assert got[i] == expected


def test_ascending_rank_within_groups(spark):
    rows = [(i, "a" if i % 2 else "b", i % 5) for i in range(40)]
    df = spark.createDataFrame(rows, "id BIGINT, g STRING, v BIGINT")
    got = {r.id: r.rank for r in windows.rank_by_value(df, "v", keys=["g"], descending=False).collect()}
    for i, g, v in rows:
        assert got[i] == 1 + sum(1 for _, g2, v2 in rows if g2 == g and v2 < v)


def test_exact_quantiles_match_numpy_with_many_buckets(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=2001).round(2)
    b = rng.integers(0, 5, size=10).astype(float)
    cells = spark.createDataFrame([("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", 4.0)],
                                  "column_name STRING, value DOUBLE")
    got = {(r.column_name, r.prob): r.quantile
           for r in profile.exact_quantiles(cells, [0.1, 0.25, 0.5, 0.75, 0.99], buckets=8).collect()}
    for name, arr in (("a", a), ("b", b), ("c", np.array([4.0]))):
        for q in (0.1, 0.25, 0.5, 0.75, 0.99):
            assert math.isclose(got[(name, q)], float(np.quantile(arr, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_impute_mean_keeps_fractions_on_integer_columns(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x BIGINT")
    assert sorted(r.x for r in clean.impute_mean(df, ["x"]).collect()) == [1.0, 1.5, 2.0]


def test_impute_group_mean_leaves_null_keys_and_empty_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None), (None, None), (None, 5.0)], "k STRING, v DOUBLE")
    got = sorted((r.k or "", r.v if r.v is not None else -1) for r in clean.impute_group_mean(df, ["k"], "v").collect())
    assert got == [("", -1), ("", 5.0), ("a", 1.0), ("a", 1.0), ("b", -1)]


def test_dedup_is_idempotent_and_keep_last_uses_order(spark):
    df = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "y", 3)], "a BIGINT, b STRING, c BIGINT")
    once = clean.dedup_rows(df)
    assert once.count() == 2 and clean.dedup_rows(once).count() == 2
    seq = spark.createDataFrame([("k", 1, "old"), ("k", 9, "new"), (None, 2, "n1"), (None, 3, "n2")],
                                "k STRING, seq BIGINT, v STRING")
    kept = {r.k: r.v for r in clean.dedup_keep_last(seq, ["k"], "seq").collect()}
    assert kept == {"k": "new", None: "n2"}


def test_duplicate_rows_match_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("b", 4), ("b", 5)], "k STRING, id BIGINT")
    got = sorted(r.id for r in clean.duplicate_rows(df, ["k"]).collect())
    assert got == [1, 2, 4, 5]


def test_orphans_plus_matches_are_the_children(spark):
    parents = spark.createDataFrame([(1,), (2,)], "pid BIGINT")
    children = spark.createDataFrame([(10, 1), (11, None), (12, 3), (13, 2)], "cid BIGINT, pid BIGINT")
    orph = joins.orphans(children, parents, "pid", "pid", {"name": "string"})
    assert sorted(r.cid for r in orph.collect()) == [11, 12]
    assert orph.count() + children.join(parents, "pid").count() == children.count()
    assert sorted(r.pid for r in joins.childless(parents, children.where("cid <> 13"), "pid", "pid").collect()) == [2]


def test_null_safe_join_matches_missing_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k STRING, a BIGINT")
    b = spark.createDataFrame([(None, 10), ("x", 20)], "k STRING, b BIGINT")
    assert joins.join_on(a, b, ["k"]).count() == 1
    assert joins.join_on(a, b, ["k"], null_safe=True).count() == 2


def test_small_side_only_broadcasts_bounded_tables(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in joins.small_side(small, 100)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joins.small_side(big, 100)._jdf.queryExecution().analyzed().toString().lower()


def test_value_counts_and_group_helpers(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "x"), (None, "y")], "p STRING, q STRING")
    got = {(r.column_name, r.value): r["count"] for r in aggregates.value_counts(df, ["p", "q"]).collect()}
    assert got == {("p", "a"): 2, ("p", "b"): 1, ("q", "x"): 2, ("q", "y"): 1}
    sums = aggregates.group_sum(spark.createDataFrame([("a", None), (None, 1)], "k STRING, v BIGINT"), ["k"], "v", "s",
                                empty_as_zero=True)
    assert {r.k: r.s for r in sums.collect()} == {"a": 0, None: 1}


def test_top_k_and_sample(spark):
    df = spark.createDataFrame([(i, float(i % 13)) for i in range(100)] + [(100, None)], "id BIGINT, m DOUBLE")
    assert [r.m for r in select.top_k(df, "m", 3, ["id"]).collect()] == [12.0, 12.0, 12.0]
    a = select.sample_rows(df, 7, seed=1).collect()
    assert len(a) == 7 and a == select.sample_rows(df.repartition(4), 7, seed=1).collect()


@pytest.mark.parametrize("n", [1, 2, 5])
def test_describe_std_needs_two_values(spark, n):
    df = spark.createDataFrame([(float(i),) for i in range(n)], "x DOUBLE")
    row = profile.describe_numeric(df, ["x"]).collect()[0]
    assert (row["std"] is None) == (n < 2)


@pytest.mark.parametrize("descending,dense", [(True, True), (True, False), (False, True), (False, False)])
def test_keyed_rank_with_split_groups_matches_brute_force(spark, descending, dense):
    rng = random.Random(11)
    rows = [(i, "hot" if i % 4 else "cold", rng.choice([None] + list(range(60)))) for i in range(600)]
    df = spark.createDataFrame(rows, "id BIGINT, g STRING, v BIGINT")
    got = {r.id: r.r for r in windows.rank_by_value(df, "v", keys=["g"], descending=descending, dense=dense,
                                                    out="r", max_values=5).collect()}
    for i, g, v in rows:
        same = [x for _, g2, x in rows if g2 == g]
        present = sorted({x for x in same if x is not None}, reverse=descending)
        better = (lambda x: x > v) if descending else (lambda x: x < v)
        if v is None:
            expected = len(present) + 1 if dense else 1 + sum(x is not None for x in same)
        else:
            expected = present.index(v) + 1 if dense else 1 + sum(x is not None and better(x) for x in same)
        assert got[i] == expected, (i, g, v)


def test_describe_keeps_a_row_for_an_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, float("nan"))], "x DOUBLE, y DOUBLE")
    rows = {r.column_name: r for r in profile.describe_numeric(df, ["x", "y"]).collect()}
    assert rows["y"]["count"] == 0 and rows["y"]["mean"] is None and rows["x"]["count"] == 2


@pytest.mark.parametrize("seed,max_rows", [(1, 10**9), (2, 3), (3, 1)])
def test_ordered_within_groups_matches_brute_force(spark, seed, max_rows):
    import datetime as dt

    rng = random.Random(seed)
    rows = []
    for i in range(400):
        group = rng.choice(["a", "b", "c", None])
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(6))
        rows.append((i, group, day, rng.choice([None, 1, 5, 10])))
    df = spark.createDataFrame(rows, "id BIGINT, g STRING, d DATE, v BIGINT")
    out = windows.ordered_within_groups(df, ["g"], "d", ["id"], number="n", running_sum=("v", "run"),
                                        previous={"prev": "v"}, following={"next": "id"},
                                        max_chunk_rows=max_rows, split_sample=1.0)
    got = {r.id: (r.n, r.run, r.prev, r.next) for r in out.collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        total = None
        for pos, r in enumerate(seq):
            if r[3] is not None:
                total = (total or 0) + r[3]
            prev = seq[pos - 1][3] if pos else None
            nxt = seq[pos + 1][0] if pos + 1 < len(seq) else None
            expected[r[0]] = (pos + 1, total, prev, nxt)
    assert got == expected


@pytest.mark.parametrize("seed", [5, 6])
def test_sessionize_matches_brute_force(spark, seed):
    import datetime as dt

    rng = random.Random(seed)
    rows = []
    for user in ("u1", "u2", "u3"):
        t = dt.datetime(2024, 1, 1, 22, 0, 0)
        for _ in range(rng.randrange(5, 40)):
            t += dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 90, 600]), seconds=rng.choice([0, 0, 1]))
            rows.append((user, t))
    df = spark.createDataFrame(rows, "u STRING, ts TIMESTAMP_NTZ")
    got = sorted(tuple(r) for r in windows.sessionize(df, "u", "ts", 30).collect())
    expected = []
    for user in sorted({u for u, _ in rows}):
        times = sorted(t for u, t in rows if u == user)
        number, start, prev, count = 0, None, None, 0
        for t in times:
            if prev is None or t - prev > dt.timedelta(minutes=30):
                if prev is not None:
                    expected.append((user, number, start, prev, count))
                number, start, count = number + 1, t, 0
            count += 1
            prev = t
        expected.append((user, number, start, prev, count))
    assert got == sorted(expected)
