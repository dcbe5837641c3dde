"""Report edge cases on rows built here (all names and numbers are made up)."""

from __future__ import annotations

import datetime as dt

from bedcount.operators import reports
from bedcount.plans.models import all_models
from tests.rows import T0, raw_tables, ts

AVAILABILITY = ("building_id bigint, building_name string, address string, total_rooms bigint, total_beds bigint, "
                "total_students bigint, total_available_beds bigint, building_occupancy_rate double, "
                "rooms_with_private_bathroom bigint, rooms_with_kitchen bigint")


def test_band_boundaries(spark):
    rates = [(1, 50.0), (2, 49.99), (3, 90.0), (4, 89.99), (5, 150.0), (6, -10.0), (7, None)]
    df = spark.createDataFrame([(b, f"B{b}", "a", 1, 1, 1, 0, r, 0, 0) for b, r in rates], AVAILABILITY)
    bands = {r["building_id"]: r["band"] for r in reports.occupancy_bands(df).collect()}
    assert bands == {1: "normal", 2: "largely_free", 3: "nearly_full", 4: "normal", 5: "nearly_full",
                     6: "largely_free", 7: "unknown"}


def test_rate_comparison_and_split(spark):
    df = spark.createDataFrame([(1, "A", "a", 1, 3, 2, 1, 66.67, 0, 0), (2, "B", "b", 1, 0, 0, 0, None, 0, 0),
                                (3, None, None, 1, 1, 3, -2, 300.0, 0, 0)], AVAILABILITY)
    rows = {r["building_id"]: r for r in reports.building_rate_comparison(df).collect()}
    assert rows[1]["overall_rate"] == 125.0 and rows[1]["rate_gap"] == -58.33
    assert rows[2]["rate_gap"] is None
    assert [r["building_id"] for r in reports.building_rate_comparison(df).collect()] == [3, 1, 2]
    split = {(r["building_id"], r["state"]): r["beds"] for r in reports.capacity_split_by_building(df).collect()}
    assert split[(3, "available")] == -2 and split[(1, "occupied")] == 2 and len(split) == 6


def test_placement_detail_bounds_and_waiting_list(spark):
    m = all_models(raw_tables(
        spark,
        buildings=[(1, "B", "a", True, False, T0)],
        rooms=[(1, "A", 3, True, None, T0)],
        students=[(1, "S1", True, None, None, None, T0), (2, "S2", None, None, None, None, ts("2026-01-05 02:00:00")),
                  (2, "S2", None, None, None, None, ts("2026-01-03 02:00:00")), (3, "S3", False, True, False, False, T0)],
        assignments=[(1, 1, "A", ts("2026-08-20 00:00:00"), T0), (1, 1, "A", ts("2026-08-24 23:59:59.999999"), T0),
                     (1, 1, "A", ts("2026-08-25 00:00:00"), T0), (1, 1, "A", None, T0)],
    ))
    days = sorted(r["assignment_date"] for r in reports.placement_detail(
        m["fct_student_assignments"], [1], "2026-08-20", "2026-08-24").collect())
    assert days == [dt.date(2026, 8, 20), dt.date(2026, 8, 24)]
    waiting = {r["student_id"]: r["registered_at"] for r in
               reports.unplaced_students(m["stg_students"], m["stg_assignments"]).collect()}
    assert waiting == {2: dt.datetime(2026, 1, 3, 2, 0), 3: dt.datetime(2026, 12, 1, 2, 0)}
    free = reports.rooms_with_free_beds(m["int_room_occupancy"]).collect()
    assert [(r["room_id"], r["available_beds"]) for r in free] == [("1-A", 2)]
    matches = {r["student_id"]: (r["matching_rooms"], r["matching_free_beds"]) for r in
               reports.rooms_matching_preferences(m["stg_students"], m["int_room_occupancy"], m["stg_buildings"]).collect()}
    assert matches == {1: (1, 2), 2: (1, 2), 3: (0, 0)}
