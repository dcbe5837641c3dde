"""Reports and investigations on one made-up campus, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from bedcount.operators import analyses, reports
from bedcount.operators.staging import stg_assignments, stg_rooms
from bedcount.plans.models import all_models
from tests.rows import T0, raw_tables, ts

FIRST, SECOND = ts("2026-08-01 10:00:00"), ts("2026-08-05 10:00:00")


@pytest.fixture(scope="module")
def raw(spark):
    """Two buildings; room 1-A is listed twice alike, 1-B with 1 and 2 beds; student 12 is unknown."""
    return raw_tables(
        spark,
        buildings=[(1, "Elm", None, True, False, T0), (2, "Oak", None, None, None, T0)],
        rooms=[(1, "A", 1, True, False, T0), (1, "A", 1, True, False, T0), (1, "B", 1, False, False, T0),
               (1, "B", 2, False, False, T0), (2, "A", 3, None, True, T0)],
        students=[(10, "Ana Test", True, False, None, None, T0), (11, "Bo Test", None, None, True, None, T0)],
        assignments=[(10, 1, "A", SECOND, T0), (10, 1, "A", SECOND, T0), (11, 1, "A", None, T0),
                     (11, 1, "B", FIRST, T0), (12, 3, "Z", FIRST, T0)])


@pytest.fixture(scope="module")
def campus(raw):
    return all_models(raw)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_students_by_building(campus):
    assert rows(reports.students_by_building(campus["fct_student_assignments"])) == [(1, 2), (3, 1)]


def test_students_in_several_rooms(campus):
    found = analyses.students_in_several_rooms(campus["stg_assignments"]).collect()
    assert [(r["student_id"], r["rooms"]) for r in found] == [(11, 2)]
    assert found[0]["first_assigned_at"] == found[0]["last_assigned_at"] == FIRST.replace(tzinfo=None)


def test_conflicting_room_versions_ignore_exact_repeats(campus):
    assert rows(analyses.conflicting_room_versions(campus["stg_rooms"])) == [("1-B", 2, 1, 2)]


def test_overbooked_room_occupants(campus):
    found = analyses.overbooked_room_occupants(campus["stg_rooms"], campus["stg_assignments"]).collect()
    assert sorted((r["room_id"], r["num_beds"], r["student_id"], r["first_assigned_at"] is None) for r in found) == [
        ("1-A", 1, 10, False), ("1-A", 1, 11, True)]


def test_orphan_assignments(campus):
    found = analyses.orphan_assignments(*(campus[m] for m in ("stg_assignments", "stg_students", "stg_rooms", "stg_buildings")))
    assert [tuple(r)[1:] for r in found.collect()] == [(12, 3, "3-Z", True, True, True)]


def test_beds_by_room_size(campus):
    # One bed: 1-A with two occupants, 1-B's first version with one.
    assert rows(analyses.beds_by_room_size(campus["int_room_occupancy"])) == [
        (1, 2, 2, 3, -1, 150.0), (2, 1, 2, 1, 1, 50.0), (3, 1, 3, 0, 3, 0.0)]


def test_amenity_demand_supply(campus):
    found = reports.amenity_demand_supply(campus["stg_students"], campus["int_room_occupancy"], campus["stg_buildings"])
    found = found.collect()
    assert len(found) == 16
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found if r["students"] or r["free_beds"]} == {
        (True, False, False, False): (1, 1), (False, False, True, False): (1, 3)}


def test_executive_kpis(campus):
    # Rooms count by key; beds, occupants and free beds add up over the room versions.
    kpis = reports.executive_kpis(campus["fct_building_availability"]).first()
    assert (kpis["total_rooms"], kpis["total_beds"], kpis["total_available_beds"]) == (3, 7, 3)


def august(day):
    return dt.date(2026, 8, day)


def test_building_capacity_detail(campus):
    # The two alike rows of 1-A count once, both versions of 1-B count; most free beds come first.
    found = reports.building_capacity_detail(campus["fct_building_availability"]).collect()
    assert [tuple(r) for r in found] == [(2, "Oak", None, 3, 1, 3, 1, 0), (1, "Elm", None, 0, 2, 4, 0, 1)]


def test_unplaced_student_options(spark, raw):
    students = raw_tables(spark, students=[
        (10, None, None, None, None, None, T0), (20, None, None, False, True, None, T0), (21, None, True, None, None, None, T0),
        (22, None, None, True, None, None, T0), (20, None, None, False, True, None, T0)]).students
    models = all_models(replace(raw, students=students))
    matching = reports.rooms_matching_preferences(models["stg_students"], models["int_room_occupancy"], models["stg_buildings"])
    # Open are 1-B (one bed, A/C) and 2-A (three beds, kitchen); nothing offers dining.  A null wish is none.
    assert rows(reports.unplaced_student_options(matching, models["stg_assignments"])) == [
        (20, False, False, True, False, 1, 3), (21, True, False, False, False, 1, 1), (22, False, True, False, False, 0, 0)]


def test_amenity_gap_by_building(campus):
    # Only student 11 lacks something: a kitchen, in both of their rooms.
    assert rows(reports.amenity_gap_by_building(campus["int_assignments_enhanced"])) == [(1, "kitchen", 2)]


def test_duplicate_raw_rows(raw):
    assert rows(analyses.duplicate_raw_rows(raw.by_name())) == [
        ("raw_assignments", 5, 4, 1), ("raw_buildings", 2, 2, 0), ("raw_rooms", 5, 4, 1), ("raw_students", 2, 2, 0)]


def test_null_profile(raw):
    found = {(r[0], r[1]): tuple(r)[2:] for r in analyses.null_profile(raw.by_name()).collect()}
    assert len(found) == 24
    assert {k: v for k, v in found.items() if v[1]} == {
        ("raw_buildings", "address"): (2, 2, 1.0), ("raw_buildings", "has_ac"): (2, 1, 0.5),
        ("raw_buildings", "has_dining"): (2, 1, 0.5), ("raw_rooms", "private_bathrooms"): (5, 1, 0.2),
        ("raw_students", "wants_ac"): (2, 1, 0.5), ("raw_students", "wants_dining"): (2, 1, 0.5),
        ("raw_students", "wants_kitchen"): (2, 1, 0.5), ("raw_students", "wants_private_bathroom"): (2, 2, 1.0),
        ("raw_assignments", "assigned_at"): (5, 1, 0.2)}


def test_late_arriving_assignments(spark, campus):
    # From 1 August 10:00 to 1 December 02:00 are 121 whole days.
    assert rows(analyses.late_arriving_assignments(campus["stg_assignments"])) == [(dt.date(2026, 12, 1), 5, 4, 0, 121)]
    edge = [(1, 1, "A", ts("2026-12-03 00:00:00"), T0), (2, 1, "A", ts("2026-11-29 02:00:00"), T0), (3, 1, "A", None, None)]
    staged = stg_assignments(raw_tables(spark, assignments=edge).assignments)
    assert rows(analyses.late_arriving_assignments(staged)) == [(dt.date(2026, 12, 1), 2, 0, 1, 2)]


def test_daily_late_revisions(spark, campus):
    assert rows(analyses.daily_late_revisions(campus["stg_assignments"])) == [(august(1), 2, 0, 2), (august(5), 2, 0, 2)]
    placed = ts("2026-08-01 23:00:00")
    edge = [(1, 1, "A", placed, ts("2026-08-02 23:59:59")), (2, 1, "A", placed, ts("2026-08-03 00:00:00")), (3, 1, "A", placed, None)]
    staged = stg_assignments(raw_tables(spark, assignments=edge + edge[:1]).assignments)
    assert rows(analyses.daily_late_revisions(staged)) == [(august(1), 4, 2, 2)]


def test_occupancy_by_day(campus):
    assert rows(analyses.occupancy_by_day(campus["stg_assignments"])) == [
        (august(1), 2, 2), (august(2), 0, 2), (august(3), 0, 2), (august(4), 0, 2), (august(5), 1, 3)]


def test_building_fill_curve(campus):
    assert rows(analyses.building_fill_curve(campus["stg_assignments"])) == [
        (1, august(1), 1, 1), (1, august(5), 1, 2), (3, august(1), 1, 1)]


def test_assignment_id_collisions(spark, campus):
    assert rows(analyses.assignment_id_collisions(campus["stg_assignments"])) == []
    sent_again = [(10, 1, "A", FIRST, T0), (10, 1, "A", FIRST, SECOND), (10, 1, "A", FIRST, SECOND)]
    staged = stg_assignments(raw_tables(spark, assignments=sent_again).assignments)
    assert [tuple(r)[1:] for r in analyses.assignment_id_collisions(staged).collect()] == [(3, 2)]


def test_room_number_variants(spark):
    tables = raw_tables(spark, rooms=[(1, n, 1, None, None, T0) for n in ("7", "07", "07", "b1", "12", "0")],
                        assignments=[(10, 1, n, None, T0) for n in (" 7", "B1 ", "12", "00")] + [(10, 2, "007", None, T0)])
    found = analyses.room_number_variants(stg_rooms(tables.rooms), stg_assignments(tables.assignments))
    assert rows(found) == [(1, "0", 2, ["0", "00"]), (1, "7", 3, [" 7", "07", "7"]), (1, "B1", 2, ["B1 ", "b1"])]
