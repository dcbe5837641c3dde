"""Kept deliveries, alerts, moves, closures and corrected room numbers on made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from bedcount import jobs
from bedcount.operators import room_spellings
from bedcount.operators.closures import closure_changes, closure_impact, demanding_sets
from bedcount.operators.proposals import largest_assignment
from bedcount.plans import alerts, placement_store
from bedcount.plans.delivery_history import availability_as_of, models_as_of
from bedcount.plans.models import all_models, core_models
from bedcount.plans.repair import propose_moves
from bedcount.sources.deliveries import keep_deliveries, kept_days
from tests.rows import T0, raw_tables, ts
from tests.test_deliveries import ANA, BO, day, delivery, lines


def test_history_shows_the_latest_kept_day(spark, tmp_path):
    root = str(tmp_path)
    _, defects = keep_deliveries(spark, lines(spark, {3: delivery(ANA, BO), 4: delivery("x,1,102,", BO)}), root)
    assert defects == {day(3): 0, day(4): 1}
    # An earlier day arrives late, and day 3 again with one placement less; day 5 lacks a table.
    keep_deliveries(spark, lines(spark, {2: delivery(), 3: delivery(ANA), 5: {"raw_rooms": []}}), root)
    assert list(kept_days(spark, root)) == [day(2), day(3)]
    found = availability_as_of(spark, root, [day(1), day(2), day(3), day(4)]).collect()
    assert sorted((r["as_of_day"], r["kept_day"], r["total_students"], r["total_beds"]) for r in found) == [
        (day(2), day(2), 0, 3), (day(3), day(3), 1, 3), (day(4), day(3), 1, 3)]
    assert models_as_of(spark, root, day(9))["fct_student_assignments"].count() == 1
    with pytest.raises(LookupError):
        models_as_of(spark, root, day(1))
    assert availability_as_of(spark, root, [day(1)]).count() == 0


def test_alerts_come_once_per_change(spark, tmp_path):
    crowded = delivery(ANA, "11,1,0101,2026-08-22T10:00:00Z")
    days = lines(spark, {1: delivery(ANA), 2: crowded, 3: delivery("x,1,102,", "y,1,102,"), 4: crowded, 5: delivery(ANA)})
    want = [(day(2), "available_beds_non_negative", "raised", 1, day(2)), (day(2), "room_capacity_not_exceeded", "raised", 1, day(2)),
            (day(3), "strict_load", "raised", 2, day(3)), (day(4), "strict_load", "cleared", 0, day(3)),
            (day(5), "available_beds_non_negative", "cleared", 0, day(2)), (day(5), "room_capacity_not_exceeded", "cleared", 0, day(2))]
    assert sorted(tuple(r) for r in alerts.quality_alerts(spark, days, str(tmp_path)).collect()) == want
    last = days.where("file_name like '%2026-12-05%'")
    assert sorted(tuple(r) for r in alerts.quality_alerts(spark, last, str(tmp_path)).collect()) == want


def test_report_is_read_by_building_and_day(spark, tmp_path):
    start = ts("2026-08-03 00:00:00")
    rows = [(i, i % 7, "A", start + dt.timedelta(hours=17 * i), T0) for i in range(200)]
    rows += rows[:1] + [(900, 3, "A", None, T0), (900, 3, "A", None, T0)]
    report = all_models(raw_tables(spark, assignments=rows))["fct_student_assignments"]
    stored = placement_store.store_placements(report, str(tmp_path))
    assert sorted(map(str, stored.collect())) == sorted(map(str, report.collect())) and stored.columns == report.columns
    first, last = dt.date(2026, 8, 12), dt.date(2026, 8, 20)
    found = placement_store.read_placements(spark, str(tmp_path), [3, 5], first, last)
    assert sorted(r["student_id"] for r in found.collect()) == [
        i for i, b, _, t, _ in rows[:200] if b in (3, 5) and first <= t.date() <= last]
    folders = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "building_group" in folders and "week" in folders
    by_day = {tuple(r) for r in placement_store.placements_by_day(stored).where("building_id in (0, 3)").collect()}
    assert {(0, dt.date(2026, 8, 3), 2, 1), (3, None, 2, 1)} <= by_day
    placement_store.store_placements(report, str(tmp_path))
    assert placement_store.read_placements(spark, str(tmp_path)).count() == 203


def test_room_numbers_are_corrected_only_where_one_room_fits(spark):
    raw = raw_tables(
        spark, buildings=[(1, "Elm", None, None, None, T0)],
        rooms=[(1, "101", 2, None, None, T0), (1, "101", 2, None, None, T0), (1, "a7", 1, None, None, T0), (1, "A7 ", 1, None, None, T0)],
        assignments=[(10, 1, "0101 ", None, T0), (10, 1, "101", None, T0), (11, 1, " 101", None, T0), (12, 1, "0A7", None, T0),
                     (13, 1, "a7", None, T0), (14, 2, "0101", None, T0), (None, 1, "00101", None, T0), (15, 1, None, None, T0)])
    models = core_models(raw)
    rows = room_spellings.reconcile_assignments(raw.assignments, models["stg_rooms"])
    assert sorted(((r["student_id"], r["room_number"]) for r in rows.collect()), key=str) == sorted([
        (10, "101"), (10, "101"), (11, "101"), (12, "0A7"), (13, "a7"), (14, "0101"), (None, "101"), (15, None)], key=str)
    assert rows.count() == 8 and room_spellings.corrected_numbers(rows).count() == 3
    again = room_spellings.reconcile_assignments(rows.drop("original_room_number"), models["stg_rooms"])
    assert room_spellings.corrected_numbers(again).count() == 0


def test_moves_seat_whom_the_rules_allow(spark, tmp_path):
    dated = [ts(f"2026-08-0{d} 00:00:00") for d in range(1, 6)]
    raw = raw_tables(
        spark, buildings=[(1, "Elm", None, True, False, T0), (2, "Oak", None, False, False, T0)],
        rooms=[(1, "1", 1, None, None, T0), (1, "2", 1, None, None, T0), (2, "1", 1, None, None, T0)],
        students=[(i, f"Student {i}", i in (11, 12), None, None, None, T0) for i in range(10, 15)],
        # 10 stays in 1-1; 11 comes too late there; 12 lacks A/C in 2-1; 13 names no known room; 99 is unknown; 14 waits.
        assignments=[(10, 1, "1", dated[0], T0), (11, 1, "1", dated[1], T0), (12, 2, "1", dated[2], T0), (13, 2, "9", dated[3], T0),
                     (99, 2, "1", dated[4], T0)])
    found = {r["student_id"]: tuple(r)[1:] for r in propose_moves(spark, raw, str(tmp_path)).collect()}
    assert {i: v[:2] for i, v in found.items()} == {11: ("1-1", "overbooked"), 12: ("2-1", "unsuited"), 13: ("2-9", "unknown")}
    # One free bed with A/C for the two who want it; the other bed suits only student 13.
    assert sorted(str(found[i][2]) for i in (11, 12)) == ["1-2", "None"] and found[13][2] == "2-1"


def test_closures_leave_as_many_without_a_bed_as_the_best_allocation(spark):
    assert len(demanding_sets()) == 168
    rng = random.Random(2)
    flag = lambda: rng.choice([True, False, None])
    buildings = [(b, "Hall", None, flag(), flag(), T0) for b in range(6)]
    rooms = [(b % 7, str(b), rng.randrange(5), flag(), flag(), T0) for b in range(40)]
    students = [(i, None, flag(), flag(), flag(), flag(), T0) for i in range(70)]
    placed = [(i, rng.randrange(7), str(rng.randrange(40)), None, T0) for i in range(10, 75) if rng.random() < 0.7]
    placed += [(i, 1, "8", None, T0) for i in range(10, 16)] + placed[:4]
    core = core_models(raw_tables(spark, buildings, rooms, students, placed))
    got = {r["building_id"]: tuple(r)[1:] for r in closure_impact(closure_changes(
        core["stg_students"], core["stg_assignments"], core["int_room_occupancy"], core["stg_buildings"])).collect()}

    mask = lambda flags: sum(bool(f) << (3 - k) for k, f in enumerate(flags))
    wants = {s[0]: mask(s[2:6]) for s in students}
    homes = {i: {b for s, b, *_ in placed if s == i} for i in {p[0] for p in placed}}
    of = {b[0]: b for b in buildings}
    free = {(b, n): (beds - len({s for s, x, y, *_ in placed if (x, y) == (b, n)}), mask((of[b][3], of[b][4], kitchen, bath)))
            for b, n, beds, bath, kitchen, _ in rooms if b in of}

    def without_bed(closed):
        needing = [wants[i] for i in wants if i not in homes] + [wants.get(i, 0) for i, h in homes.items() if h == {closed}]
        beds = {}
        for (b, _), (n, supply) in free.items():
            if b != closed and n > 0:
                beds[supply] = beds.get(supply, 0) + n
        return len(needing) - sum(largest_assignment({d: needing.count(d) for d in set(needing)}, beds).values())

    base = without_bed(None)
    assert got == {b: (sum(h == {b} for h in homes.values()), sum(max(n, 0) for (x, _), (n, _) in free.items() if x == b),
                       without_bed(b), without_bed(b) - base) for b in of}


@pytest.mark.parametrize("name", ["placement_detail", "students_by_building", "check_preferences_met",
                                  "preference_match_rate_by_building", "amenity_gap_by_building"])
def test_small_reads_store_nothing(spark, small_dir, monkeypatch, name):
    from bedcount.sources import publish

    monkeypatch.setattr(publish, "write_table", lambda *a, **k: pytest.fail("a table was stored first"))
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    if name == "placement_detail":
        scan = next(line for line in plan.splitlines() if "FileScan" in line and "raw_assignments" in line)
        assert "EqualTo(building_id,1000)" in scan or "In(building_id" in scan
    if name == "students_by_building":
        assert plan.count("FileScan") == plan.count("raw_assignments.parquet")
