"""Bins hold exactly the values between their printed borders."""

from __future__ import annotations

from tablewright.operators.profile import histogram


def test_counts_agree_with_the_printed_borders(spark):
    values = [round(i / 10, 1) for i in range(101)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for bins in (7, 20, 100):
        rows = histogram(df, ["v"], bins).collect()
        assert sum(r["count"] for r in rows) == len(values)
        for r in rows:
            inside = [v for v in values if r.bin_start <= v < r.bin_end or (r.bin == bins and v >= r.bin_start)]
            assert r["count"] == len(inside), r
