"""Yearly electricity report against expected-result SQL."""

from __future__ import annotations

import pytest

from tablewright.jobs import energy
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_yearly_changes_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(energy.yearly_changes_query(spark, folder), energy.YEARLY_CHANGES_SQL, folder)
