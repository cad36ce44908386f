"""Active users from stored bitmaps against a direct count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import active_users
from tablewright.jobs.logs import load_logs
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_active_users_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(active_users.active_users_query(spark, folder), active_users.ACTIVE_USERS_SQL, folder)


def test_any_split_and_repeated_rows_give_the_same_counts(spark, odd, scratch):
    logs = load_logs(spark, f"{odd}/server_logs.parquet")
    late = F.pmod(F.hash("ip_address"), F.lit(3))
    for part in (late == 0, late > 0, late == 1):
        active_users.add_requests(spark, logs.where(part), scratch)
    assert_matches_sql(active_users.active_users(spark, scratch), active_users.ACTIVE_USERS_SQL, odd)
