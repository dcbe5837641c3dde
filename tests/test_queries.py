"""Every library query with a DuckDB restatement returns the same rows, on clean and odd data."""

from __future__ import annotations

import pytest

from bedcount import jobs
from bedcount.operators.crosscheck_sql import available
from tests.crosscheck import assert_matches

# Queries whose restatement is covered with the models in test_models.py.
_MODELS = {
    "stg_buildings", "stg_rooms", "stg_students", "stg_assignments", "int_assignments_enhanced",
    "int_room_occupancy", "fct_building_availability", "fct_student_assignments",
    "fct_assignments_daily", "fct_assignment_activity_daily",
}
QUERIES = [n for n in available() if n not in _MODELS]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_small(spark, small_dir, name):
    assert_matches(getattr(jobs, name)(spark, small_dir), small_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_odd(spark, odd_dir, name):
    assert_matches(getattr(jobs, name)(spark, odd_dir), odd_dir, name)
