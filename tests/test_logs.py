"""Web-log reports against expected-result SQL, plus laws the approximate reports must keep."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tablewright.jobs import logs
from tests.conftest import assert_matches_sql, duck_for

EXACT = [
    (logs.summary_query, logs.SUMMARY_SQL),
    (logs.requests_by_method_query, logs.REQUESTS_BY_METHOD_SQL),
    (logs.requests_by_status_query, logs.REQUESTS_BY_STATUS_SQL),
    (logs.requests_by_endpoint_query, logs.REQUESTS_BY_ENDPOINT_SQL),
    (logs.errors_by_endpoint_query, logs.ERRORS_BY_ENDPOINT_SQL),
    (logs.endpoint_latency_query, logs.ENDPOINT_LATENCY_SQL),
    (logs.hourly_trend_query, logs.HOURLY_TREND_SQL),
    (logs.endpoint_rank_query, logs.ENDPOINT_RANK_SQL),
    (logs.endpoint_rank_gap_query, logs.ENDPOINT_RANK_GAP_SQL),
    (logs.daily_error_rate_query, logs.DAILY_ERROR_RATE_SQL),
    (logs.checkout_funnel_query, logs.CHECKOUT_FUNNEL_SQL),
    (logs.top_users_query, logs.TOP_USERS_SQL),
    (logs.user_sessions_query, logs.USER_SESSIONS_SQL),
    (logs.late_rows_query, logs.LATE_ROWS_SQL),
    (logs.requests_by_normalized_endpoint_query, logs.REQUESTS_BY_NORMALIZED_ENDPOINT_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_log_report_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_log_report_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_daily_unique_users_within_five_percent(spark, sf001):
    got = {r["day"]: r for r in logs.daily_unique_users_approx_query(spark, sf001).collect()}
    exact = duck_for(sf001).execute(
        "SELECT timestamp::DATE, count(*), count(DISTINCT user_id) FROM server_logs GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, requests, users in exact:
        assert got[day]["requests"] == requests
        assert abs(got[day]["approx_users"] - users) <= 0.05 * users


def test_latency_percentiles_within_one_percent_of_rank(spark, sf001):
    got = {r["endpoint"]: r for r in logs.latency_percentiles_query(spark, sf001).collect()}
    con = duck_for(sf001)
    values = {}
    for endpoint, v in con.execute(
            "SELECT endpoint, response_time_ms FROM server_logs WHERE response_time_ms IS NOT NULL").fetchall():
        values.setdefault(endpoint, []).append(v)
    assert set(got) == set(values)
    for endpoint, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[endpoint]["n"] == n
        slack = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            import math
            exact_rank = math.ceil(q * n)
            allowed = set(vs[max(0, exact_rank - 1 - slack):min(n, exact_rank + slack)])
            assert got[endpoint][col] in allowed


def test_sessions_gap_of_exactly_thirty_minutes_continues(spark):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [  # made-up request times for one user
        (base, "/a", "U1"),
        (base + dt.timedelta(minutes=30), "/b", "U1"),
        (base + dt.timedelta(minutes=60, seconds=1), "/c", "U1"),
        (base + dt.timedelta(minutes=60, seconds=1), "/c", "U1"),  # exact copy, counted once
        (base + dt.timedelta(days=1, minutes=5), "/d", "U1"),  # over midnight into a new chunk
        (base + dt.timedelta(days=1, minutes=20), "/e", "U1"),
        (base, "/a", None),
    ]
    df = spark.createDataFrame(rows, "timestamp TIMESTAMP_NTZ, endpoint STRING, user_id STRING")
    got = sorted(tuple(r) for r in logs.user_sessions(df).collect())
    assert [(r[1], r[4]) for r in got] == [(1, 2), (2, 1), (3, 2)]


def test_sessions_span_midnight(spark):
    base = dt.datetime(2024, 1, 1, 23, 50, 0)
    rows = [(base, "/a", "U1"), (base + dt.timedelta(minutes=20), "/b", "U1")]
    df = spark.createDataFrame(rows, "timestamp TIMESTAMP_NTZ, endpoint STRING, user_id STRING")
    got = logs.user_sessions(df).collect()
    assert len(got) == 1 and got[0]["requests"] == 2


def test_late_rows_plus_on_time_rows_are_the_table(spark, sf001):
    df = logs.load_logs(spark, f"{sf001}/server_logs.parquet")
    late, on_time = logs.late_rows(df)
    assert late.count() + on_time.count() == df.count()
    assert late.count() > 0


def test_run_log_reports_writes_nine_outputs(spark, sf0001, scratch):
    written = logs.run_log_reports(spark, f"{sf0001}/server_logs.parquet", scratch)
    assert sorted(written) == sorted(logs.REPORTS)
    for name, path in written.items():
        assert os.path.isdir(path)
        back = spark.read.option("header", "true").csv(path)
        assert back.count() == logs.REPORTS[name](logs.load_logs(spark, f"{sf0001}/server_logs.parquet")).count()


def test_top_users_breaks_ties_by_user_id(spark):
    rows = [("b",), ("a",), ("a",), ("b",), ("c",), (None,), (None,), (None,)]
    df = spark.createDataFrame(rows, "user_id STRING")
    got = [tuple(r) for r in logs.top_users(df, 2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_report_plans_stay_on_the_jvm(spark, sf001):
    from tablewright.plans.checks import python_evaluations

    for query, _ in EXACT:
        assert python_evaluations(query(spark, sf001)) == 0


def test_quarantine_writes_both_tables(spark, sf0001, scratch):
    path = f"{sf0001}/server_logs.parquet"
    logs.quarantine_late_rows(spark, path, f"{scratch}/late", f"{scratch}/on_time")
    total = spark.read.parquet(path).count()
    assert spark.read.parquet(f"{scratch}/late").count() + spark.read.parquet(f"{scratch}/on_time").count() == total


def test_normalized_endpoints_fold_spelling_variants(spark):
    rows = [("/home",), ("/HOME",), ("/home/",), ("/home?ref=mail",), ("/",), ("/api/x//",)]  # made-up paths
    df = spark.createDataFrame(rows, "endpoint STRING")
    got = {r.endpoint: (r.total_requests, r.variants) for r in logs.requests_by_normalized_endpoint(df).collect()}
    assert got == {"/home": (4, 4), "/": (1, 1), "/api/x": (1, 1)}
