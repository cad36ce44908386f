"""Landed API answers against the fetched bodies."""

from __future__ import annotations

import pytest

from tablewright.jobs import countries
from tablewright.sources.api import audit_landed
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_landed_answers_are_untouched(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(countries.landed_answers_query(spark, folder), countries.LANDED_ANSWERS_SQL, folder)


def test_damaged_and_missing_copies_are_reported(spark):
    bodies = [(1, "[]\r\n"), (2, "[1]"), (3, " ")]  # made up for the test
    fetched = spark.createDataFrame(bodies, "payload_id long, body string")
    landed = spark.createDataFrame([(1, "[]\n"), (2, "[1]")], "payload_id int, body string")
    got = {r.payload_id: (r.landed_bytes, r.identical) for r in audit_landed(fetched, landed).collect()}
    assert got == {1: (3, False), 2: (3, True), 3: (None, False)}
