"""Physical plans of every query stay JVM-side and never pair rows up."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bedcount import jobs
from bedcount.operators import analyses, checks, marts, room_spellings
from bedcount.plans.models import core_models
from bedcount.plans.placement_store import laid_out
from bedcount.plans.repair import judge_alone
from bedcount.session import configure
from bedcount.sources.delivery import read_delivery_lines
from bedcount.sources.raw import read_raw_tables
from tests.rows import T0, raw_tables, ts

QUERIES = sorted(name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
                 and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_udf_or_pairing_join(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert not [op for op in FORBIDDEN if op in plan], plan
    assert "Scan" in plan or "LocalTableScan" in plan


def shuffles(spark, df) -> list[set[str]]:
    """Names of the columns in each shuffle of ``df`` when no table is small enough to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before, out = spark.conf.get(key), io.StringIO()
    spark.conf.set(key, "-1")
    try:
        with contextlib.redirect_stdout(out):
            df.select("*").explain("formatted")
    finally:
        spark.conf.set(key, before)
    inputs = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", out.getvalue())
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


def shuffled_columns(spark, df) -> set[str]:
    """Names of all columns that the plan of ``df`` shuffles when no table is small enough to broadcast."""
    return set().union(*shuffles(spark, df))


def test_joins_shuffle_placements_without_their_long_keys(spark, small_dir):
    found = shuffled_columns(spark, core_models(read_raw_tables(spark, small_dir))["int_assignments_enhanced"])
    assert "student_id" in found
    assert not found & {"assignment_id", "room_id"}


def test_moves_shuffle_placements_without_their_long_keys(spark, small_dir):
    found = shuffled_columns(
        spark, analyses.student_moves(core_models(read_raw_tables(spark, small_dir))["stg_assignments"]))
    assert "student_id" in found
    assert not found & {"assignment_id", "_order"}


def test_stored_report_shuffles_no_long_keys(spark, small_dir):
    found = shuffled_columns(spark, laid_out(core_models(read_raw_tables(spark, small_dir))["int_assignments_enhanced"]))
    assert "student_name" in found
    assert not found & {"assignment_id", "room_id"}


def test_report_is_ordered_without_shuffling_long_keys(spark, small_dir):
    found = shuffled_columns(spark, jobs.fct_student_assignments(spark, small_dir))
    assert "student_name" in found
    assert not found & {"assignment_id", "room_id"}


def test_report_read_whole_keeps_the_order_of_the_mart(spark):
    # Made-up placements: repeats, equal times and undated rows.
    rows = [(i % 90, i % 7, "A", None if i % 10 == 0 else ts(f"2026-08-{1 + i % 9:02d} 06:00:00"), T0) for i in range(200)]
    placements = core_models(raw_tables(spark, assignments=rows))["int_assignments_enhanced"]
    found, expected = marts.newest_first(placements), marts.fct_student_assignments(placements)
    assert found.columns == expected.columns and found.collect() == expected.collect()


def test_repeated_assignment_keys_are_found_without_shuffling_their_text(spark):
    rows = [(s, 1, "A", T0, T0) for s in (1, 2, 2, 3)]
    staged = core_models(raw_tables(spark, assignments=rows))["stg_assignments"]
    repeated = checks.repeated_values("stg_assignments", staged, "assignment_id")
    key = staged.where("student_id = 2").first()["assignment_id"]
    assert [tuple(r) for r in repeated.collect()] == [("stg_assignments", "assignment_id", key, 2)]
    assert "assignment_id" not in shuffled_columns(spark, repeated)


def test_room_occupancy_shuffles_no_room_with_its_building_texts(spark, small_dir):
    found = shuffles(spark, core_models(read_raw_tables(spark, small_dir))["int_room_occupancy"])
    assert any("address" in columns for columns in found)
    assert not any({"address", "room_id"} <= columns for columns in found)


def test_room_occupancy_shuffles_each_room_once_before_its_building(spark, small_dir):
    found = shuffles(spark, core_models(read_raw_tables(spark, small_dir))["int_room_occupancy"])
    rooms = [columns for columns in found if {"room_id", "num_beds"} <= columns and "current_occupancy" not in columns]
    assert len(rooms) == 1, rooms


def test_quality_report_counts_occupants_only_when_the_layers_are_built(spark, small_dir):
    found = shuffles(spark, jobs.quality_report(spark, small_dir))
    assert any("current_occupancy" in columns for columns in found)
    assert not any({"room_id", "student_id"} <= columns for columns in found)


def test_judged_placements_are_shuffled_by_room_only_once(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    found = shuffles(spark, judge_alone(raw.assignments, raw.buildings, raw.rooms, raw.students))
    assert any({"assigned_at", "wants_ac"} <= columns for columns in found)
    assert not any({"assigned_at", "num_beds"} <= columns for columns in found)


def test_judged_placements_are_shuffled_once_by_student(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    found = shuffles(spark, judge_alone(raw.assignments, raw.buildings, raw.rooms, raw.students))
    placements = [columns for columns in found if {"student_id", "assigned_at"} <= columns]
    # Once by student and once by room.
    assert len(placements) == 2, placements


def test_room_numbers_are_corrected_without_shuffling_room_keys(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    found = shuffled_columns(
        spark, room_spellings.reconcile_assignments(raw.assignments, core_models(raw)["stg_rooms"]))
    assert "room_number" in found
    assert "room_id" not in found


def test_numbering_a_delivery_shuffles_none_of_its_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n2\n")
    found = shuffled_columns(spark, read_delivery_lines(spark, str(tmp_path), "*.csv"))
    assert not found & {"line", "value"}


def test_tasks_read_small_parts_unless_the_session_says_otherwise(spark):
    key, session = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.newSession()
    assert configure(session).conf.get(key) == "16m"
    session.conf.set(key, "8m")
    assert configure(session).conf.get(key) == "8m"
