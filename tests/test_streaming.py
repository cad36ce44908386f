"""Streaming jobs: results independent of batch boundaries, restarts and merge replays."""

from __future__ import annotations

import datetime as dt

from tablewright.jobs.logs import LOG_SCHEMA
from tablewright.streaming.late import split_late_rows

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _log_rows():
    rows = []  # made-up requests; every fifth one is re-sent as an exact copy
    for i in range(40):
        ts = T0 + dt.timedelta(minutes=7 * i)
        row = (ts, f"/p{i % 3}", "GET", 500 if i % 6 == 0 else 200, 10 + i, f"U{i % 4}", "10.0.0.1", "ua",
               ts + dt.timedelta(seconds=30))
        rows.append(row)
        if i % 5 == 0:
            rows.append(row)
    return rows


def _land(spark, rows, landing):
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(landing)


def test_late_rows_follow_arrival_order(spark):
    rows = [  # made-up arrivals: the third arrives after a request two hours newer
        (T0, "/a", "GET", 200, 1, "U", "ip", "ua", T0),
        (T0 + dt.timedelta(hours=2), "/a", "GET", 200, 1, "U", "ip", "ua", T0 + dt.timedelta(hours=2)),
        (T0 + dt.timedelta(minutes=30), "/a", "GET", 200, 1, "U", "ip", "ua", T0 + dt.timedelta(hours=3)),
        (T0 + dt.timedelta(minutes=70), "/a", "GET", 200, 1, "U", "ip", "ua", T0 + dt.timedelta(hours=3)),
    ]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    late, on_time = split_late_rows(df, "timestamp", "received_at")
    assert sorted(r.timestamp for r in late.collect()) == [T0 + dt.timedelta(minutes=30)]
    assert on_time.count() == 3
