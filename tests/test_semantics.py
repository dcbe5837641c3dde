"""Edge cases of the models: nulls, duplicates, orphans and capacity, on rows built here."""

from __future__ import annotations

import pytest

from bedcount.operators import checks
from bedcount.plans.models import all_models
from tests.rows import T0, raw_tables, ts


def _models(spark, **tables):
    return all_models(raw_tables(spark, **tables))


def test_staging_drops_rows_without_keys(spark):
    m = _models(spark,
                buildings=[(None, "X", "a", True, True, T0), (1, " Elm ", "", None, True, T0), (1, "  ", " Main ", True, True, T0)],
                assignments=[(None, 1, "101", ts("2026-08-01 10:00:00"), T0), (5, None, "101", None, T0),
                             (5, 1, None, None, T0), (5, 1, "101", None, T0)])
    assert [tuple(r)[:3] for r in m["stg_buildings"].orderBy("building_name").collect()] == [(1, None, "Main"), (1, "Elm", None)]
    assert m["stg_assignments"].count() == 1


def test_both_instants_null_gives_null_key(spark):
    m = _models(spark, assignments=[(5, 1, "101", None, None)])
    assert m["stg_assignments"].first()["assignment_id"] is None
    nulls = {(r["model"], r["column_name"]): r["null_rows"] for r in checks.check_not_null(m).collect()}
    assert nulls[("stg_assignments", "assignment_id")] == 1


def test_duplicate_assignment_counts(spark):
    a = (5, 1, "101", ts("2026-08-01 10:00:00"), T0)
    m = _models(spark, buildings=[(1, "B", "a", True, True, T0)], rooms=[(1, "101", 2, True, True, T0)],
                students=[(5, "S", False, False, False, False, T0)], assignments=[a, a])
    assert m["int_room_occupancy"].first()["current_occupancy"] == 1
    assert m["fct_assignments_daily"].first()["assignments"] == 2
    assert m["fct_assignment_activity_daily"].first()["assignment_count"] == 1
    assert checks.check_one_assignment_per_student(m["stg_assignments"]).count() == 1
    assert checks.check_unique({"stg_assignments": m["stg_assignments"], **{k: v for k, v in m.items() if k != "stg_assignments"}}) \
        .where("model = 'stg_assignments'").count() == 1


def test_conflicting_room_versions_sum_but_count_once(spark):
    m = _models(spark, buildings=[(1, "B", "a", True, True, T0)],
                rooms=[(1, "101", 2, True, True, T0), (1, "101", 3, True, True, T0), (1, "101", 3, True, True, T0)])
    assert m["int_room_occupancy"].count() == 2
    row = m["fct_building_availability"].first()
    assert (row["total_rooms"], row["total_beds"]) == (1, 5)


def test_overbooked_and_empty_rooms(spark):
    people = [(i, f"S{i}", None, None, None, None, T0) for i in range(1, 4)]
    placed = [(i, 1, "A", ts("2026-08-01 10:00:00"), T0) for i in range(1, 4)]
    m = _models(spark, buildings=[(1, "B", "a", True, True, T0)],
                rooms=[(1, "A", 2, True, True, T0), (1, "B", 2, True, True, T0), (1, "Z", 0, True, True, T0),
                       (1, "N", -1, False, False, T0)],
                students=people, assignments=placed)
    occ = {r["room_id"]: r for r in m["int_room_occupancy"].collect()}
    assert (occ["1-A"]["available_beds"], occ["1-A"]["occupancy_rate"]) == (-1, 150.0)
    assert (occ["1-B"]["available_beds"], occ["1-B"]["occupancy_rate"]) == (2, 0.0)
    assert occ["1-Z"]["occupancy_rate"] is None
    assert str(occ["1-N"]["occupancy_rate"]) == "0.0"
    over = {r["room_id"] for r in checks.check_capacity_not_exceeded(m["stg_rooms"], m["stg_assignments"]).collect()}
    assert over == {"1-A", "1-N"}
    assert {r["room_id"] for r in checks.check_available_beds(m["int_room_occupancy"]).collect()} == over
    assert {r["room_id"] for r in checks.check_positive_capacity(m["stg_rooms"]).collect()} == {"1-Z", "1-N"}


def test_null_capacity_breaks_totals_identity(spark):
    m = _models(spark, buildings=[(1, "B", "a", True, True, T0)],
                rooms=[(1, "A", None, True, True, T0), (1, "B", 2, True, True, T0)],
                students=[(1, "S", None, None, None, None, T0)],
                assignments=[(1, 1, "A", ts("2026-08-01 10:00:00"), T0)])
    row = m["fct_building_availability"].first()
    assert (row["total_beds"], row["total_students"], row["total_available_beds"], row["building_occupancy_rate"]) == (2, 1, 2, 50.0)


def test_orphans_stay_in_placements_not_in_occupancy(spark):
    m = _models(spark, buildings=[(1, "B", "a", True, True, T0)], rooms=[(1, "A", 2, True, True, T0)],
                assignments=[(9, 1, "ZZ", ts("2026-08-01 10:00:00"), T0), (9, 7, "A", ts("2026-08-01 10:00:00"), T0)])
    rows = {r["room_id"]: r for r in m["int_assignments_enhanced"].collect()}
    assert rows["1-ZZ"]["num_beds"] is None and rows["7-A"]["building_name"] is None
    assert m["int_room_occupancy"].first()["current_occupancy"] == 0
    assert m["fct_assignments_daily"].first()["assignments"] == 2
    rel = {(r["relationship"], r["child_value"]) for r in checks.check_relationships(m).collect()}
    assert ("stg_assignments.room_id", "1-ZZ") in rel and ("stg_assignments.student_id", "9") in rel


def test_building_without_rooms_absent(spark):
    m = _models(spark, buildings=[(1, "B", "a", True, True, T0), (2, "C", "b", True, True, T0)],
                rooms=[(1, "A", 2, True, True, T0), (3, "A", 2, True, True, T0)])
    ids = sorted((r["building_id"], r["building_name"]) for r in m["fct_building_availability"].collect())
    assert ids == [(1, "B"), (3, None)]


def test_preference_nulls(spark):
    m = _models(spark, buildings=[(1, "B", "a", None, False, T0)], rooms=[(1, "A", 2, None, None, T0)],
                students=[(1, "S", True, None, None, None, T0), (2, "T", None, False, None, None, T0)],
                assignments=[(1, 1, "A", ts("2026-08-01 10:00:00"), T0), (2, 1, "A", ts("2026-08-01 10:00:00"), T0)])
    failing = {r["student_id"] for r in checks.check_preferences_met(m["int_assignments_enhanced"]).collect()}
    assert failing == {1}


def test_column_types_report_missing_and_mistyped(spark):
    m = _models(spark)
    models = dict(m)
    models["stg_rooms"] = m["stg_rooms"].withColumn("room_number", m["stg_rooms"]["building_id"]).drop("num_beds")
    models.pop("stg_students")
    rows = {(r[0], r[1]): (r[2], r[3]) for r in checks.check_column_types(spark, models).collect()}
    assert rows == {("stg_rooms", "room_number"): ("string", "bigint"),
                    ("stg_rooms", "num_beds"): ("bigint", None),
                    ("stg_students", "student_id"): ("bigint", None)}


def test_marts_are_ordered(spark, small_dir):
    from bedcount import jobs
    rates = [r["building_occupancy_rate"] for r in jobs.fct_building_availability(spark, small_dir).collect()]
    known = [r for r in rates if r is not None]
    assert known == sorted(known, reverse=True) and rates[: len(known)] == known
    times = [r["assigned_at"] for r in jobs.fct_student_assignments(spark, small_dir).collect()]
    dated = [t for t in times if t is not None]
    assert dated == sorted(dated, reverse=True) and times[: len(dated)] == dated
    days = [r[0] for r in jobs.fct_assignments_daily(spark, small_dir).collect()]
    assert days == sorted(days)


@pytest.mark.parametrize("bad", [0, -3])
def test_positive_capacity_flags(spark, bad):
    m = _models(spark, rooms=[(1, "A", bad, True, True, T0), (1, "B", None, True, True, T0)])
    assert checks.check_positive_capacity(m["stg_rooms"]).count() == 1


def test_empty_tables_give_empty_models_and_one_kpi_row(spark):
    from bedcount.operators import analyses, reports
    raw = raw_tables(spark)
    m = all_models(raw)
    assert all(df.count() == 0 for df in m.values())
    assert [tuple(r) for r in reports.executive_kpis(m["fct_building_availability"]).collect()] == [(None,) * 5]
    profile = analyses.null_profile(raw.by_name()).collect()
    assert len(profile) == 24 and all(r["null_share"] is None for r in profile)
    assert reports.amenity_demand_supply(m["stg_students"], m["int_room_occupancy"], m["stg_buildings"]).count() == 16
    assert analyses.occupancy_by_day(m["stg_assignments"]).count() == 0


def test_match_rate_counts_only_keyed_placements(spark):
    from bedcount.operators import reports
    m = _models(spark, buildings=[(1, "B", "a", True, True, T0)], rooms=[(1, "A", 2, True, True, T0)],
                students=[(1, "S", True, None, None, None, T0)],
                assignments=[(1, 1, "A", None, None), (1, 2, "A", ts("2026-08-01 10:00:00"), T0)])
    rows = {r["building_id"]: tuple(r)[1:] for r in
            reports.preference_match_rate_by_building(m["int_assignments_enhanced"]).collect()}
    assert rows == {1: (0, 0, None), 2: (1, 1, 0.0)}
