"""Successive and partial deliveries, repairs and proposals on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from bedcount.operators import successive
from bedcount.operators.proposals import largest_assignment, propose_placements
from bedcount.plans.layers import read_version_models
from bedcount.plans.merge import merge_delivery
from bedcount.plans.models import ALL_MODELS, core_models
from bedcount.plans.quality import quality_report
from bedcount.plans.repair import repair_and_publish
from bedcount.plans.replay import replay_deliveries
from bedcount.sources import publish
from tests.rows import T0, raw_tables, ts

T = "2026-12-01T02:00:00Z"
BUILDINGS = [f"1,Elm Hall,1 Elm Road,TRUE,TRUE,{T}"]
ROOMS = [f"1,0101,1,TRUE,TRUE,{T}", f"1,102,2,TRUE,TRUE,{T}"]
STUDENTS = [f"10,Ana Test,TRUE,,,,{T}", f"11,Bo Test,,,,,{T}"]


def day(number: int) -> dt.date:
    return dt.date(2026, 12, number)


def lines(spark, days: dict[int, dict[str, list[str]]]):
    rows = [(f"deliveries/2026-12-{d:02d}/{table}/part-00000.csv", i, line)
            for d, tables in days.items() for table, data in tables.items()
            for i, line in enumerate(["header", *data], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def delivery(*assignments: str, rooms=ROOMS, students=STUDENTS) -> dict[str, list[str]]:
    return {"raw_buildings": BUILDINGS, "raw_rooms": rooms, "raw_students": students,
            "raw_assignments": [f"{a},{T}" for a in assignments]}


ANA, BO = "10,1,0101,2026-08-20T10:00:00Z", "11,1,102,2026-08-21T10:00:00Z"


@pytest.fixture(scope="module")
def six_days(spark):
    """Day 4 has a malformed line and day 6 lacks a table, so neither counts."""
    whole = delivery(ANA, ANA, BO)
    return lines(spark, {
        1: whole, 2: delivery(BO), 3: delivery(ANA, BO, rooms=[ROOMS[0], f"1,102,3,TRUE,,{T}"]),
        4: delivery("x,1,102,", BO), 5: delivery(ANA, students=STUDENTS[:1], rooms=ROOMS[:1]),
        6: {k: v for k, v in whole.items() if k != "raw_rooms"}})


def test_placement_periods(spark, six_days, tmp_path):
    days, tables = successive.complete_days(spark, six_days, str(tmp_path))
    rows = {tuple(r)[:4] for r in successive.placement_periods(days, tables["raw_assignments"]).collect()}
    assert rows == {(10, "1-0101", day(1), day(2)), (10, "1-0101", day(3), None), (11, "1-102", day(1), day(5))}


def test_delivery_changes(spark, six_days, tmp_path):
    rows = successive.delivery_changes(*successive.complete_days(spark, six_days, str(tmp_path))).collect()
    assert sorted(tuple(r) for r in rows) == [
        (day(2), "raw_assignments", "10", "removed", []),
        (day(3), "raw_assignments", "10", "added", []),
        (day(3), "raw_rooms", "1-102", "changed", ["num_beds", "has_kitchen"]),
        (day(5), "raw_assignments", "11", "removed", []),
        (day(5), "raw_rooms", "1-102", "removed", []),
        (day(5), "raw_students", "11", "removed", []),
    ]


def test_replay_names_only_published_days(spark, tmp_path):
    days = lines(spark, {1: delivery(ANA), 2: delivery(ANA, "11,1,0101,2026-08-22T10:00:00Z"), 3: delivery("x,1,102,")})
    log = replay_deliveries(spark, days, str(tmp_path / "first"), "made_up_raw", "made_up_models")
    assert [tuple(r) for r in log.orderBy("delivery_day").collect()] == [
        (day(1), "published", [], 1, day(1)),
        (day(2), "failed", ["available_beds_non_negative", "room_capacity_not_exceeded"], 2, day(1)),
        (day(3), "refused", [], None, day(1))]
    other = spark.newSession()
    assert all(other.table(f"made_up_models.{m}").count() for m in ALL_MODELS)
    assert [r["room_number"] for r in other.table("made_up_models.fct_student_assignments").collect()] == ["0101"]


def test_merge_replaces_delivered_keys_only(spark, tmp_path):
    raw = raw_tables(spark, buildings=[(1, "Elm", None, True, True, T0)] * 2 + [(None, "Nowhere", None, None, None, T0)],
                     rooms=[(1, "101", 1, True, True, T0), (1, "101", 2, True, True, T0), (1, "7", 1, None, None, T0)])
    sent = lines(spark, {2: {"raw_rooms": [f"1,101,4,,,{T}", f"1,101,4,,,{T}", "1,7,many,,,"]}})
    once = merge_delivery(spark, raw, sent, str(tmp_path))
    assert once.buildings.count() == 3
    beds = sorted((r["room_number"], r["num_beds"]) for r in once.rooms.collect())
    assert beds == [("101", 4), ("7", 1)]
    twice = merge_delivery(spark, once, sent, str(tmp_path))
    assert sorted(map(str, twice.rooms.collect())) == sorted(map(str, once.rooms.collect()))
    assert [r["line_no"] for r in publish.read_current(spark, str(tmp_path), "quarantine").collect()] == [4]


def test_repair_gives_each_row_its_first_reason(spark, tmp_path):
    late = ts("2026-12-02 02:00:00")
    raw = raw_tables(
        spark,
        buildings=[(1, "Elm", "a", False, True, T0), (1, "Elm", "a", True, True, late), (2, " ", "b", True, True, T0)],
        rooms=[(1, "1", 1, True, True, T0), (1, "2", 0, True, True, T0), (2, "1", 1, True, True, T0),
               (1, "3", 2, False, False, T0), (1, "3", 2, False, False, T0)],
        students=[(i, f"Student {i}", None, None, i == 13, None, T0) for i in range(10, 15)],
        assignments=[(10, 1, "1", ts("2026-08-02 00:00:00"), T0), (11, 1, "1", ts("2026-08-01 00:00:00"), T0),
                     (12, 1, "1", None, T0), (13, 1, "3", ts("2026-08-01 00:00:00"), T0), (14, 2, "1", None, T0),
                     (99, 1, "3", None, T0), (14, 1, "3", None, None), (None, 1, "3", None, T0)])
    rows = {(r["table_name"], r["reason"]): r["row_count"] for r in repair_and_publish(spark, raw, str(tmp_path)).collect()}
    assert rows == {
        ("raw_buildings", "kept"): 1, ("raw_buildings", "superseded"): 1, ("raw_buildings", "incomplete"): 1,
        ("raw_rooms", "kept"): 2, ("raw_rooms", "incomplete"): 1, ("raw_rooms", "unknown"): 1,
        ("raw_rooms", "superseded"): 1, ("raw_students", "kept"): 5,
        ("raw_assignments", "kept"): 1, ("raw_assignments", "overbooked"): 2, ("raw_assignments", "unsuited"): 1,
        ("raw_assignments", "unknown"): 2, ("raw_assignments", "incomplete"): 2}
    models = read_version_models(spark, str(tmp_path), publish.current_version(spark, str(tmp_path)))
    assert [r["student_id"] for r in models["stg_assignments"].collect()] == [11]
    assert quality_report(spark, models).where("not passed").count() == 0


def test_largest_assignment_equals_the_bound_over_all_sets_of_wishes():
    rng = random.Random(5)
    for _ in range(100):
        students = {d: rng.randrange(6) for d in rng.sample(range(16), 5)}
        beds = {s: rng.randrange(6) for s in rng.sample(range(16), 5)}
        given = largest_assignment(students, beds)
        assert all(d & s == d for d, s in given)
        assert all(sum(n for (a, _), n in given.items() if a == d) <= students[d] for d in students)
        assert all(sum(n for (_, b), n in given.items() if b == s) <= beds[s] for s in beds)
        # Students left over are at least those of any set of wishes beyond the beds that suit one of them.
        sets = itertools.chain.from_iterable(itertools.combinations(students, k) for k in range(6))
        left = max(sum(students[d] for d in c) - sum(n for s, n in beds.items() if any(d & s == d for d in c)) for c in sets)
        assert sum(given.values()) == sum(students.values()) - left


def test_proposals_seat_the_choosy_first_and_respect_beds(spark):
    raw = raw_tables(
        spark, buildings=[(1, "Elm", None, True, False, T0), (2, "Oak", None, None, None, T0)],
        rooms=[(1, "1", 2, None, None, T0), (1, "1", 9, None, None, T0), (2, "1", 2**62, None, None, T0),
               (3, "1", 5, True, True, T0)],
        students=[(i, None, i <= 13, None, None, None, T0) for i in range(10, 20)] + [(10, None, None, None, None, None, T0)],
        assignments=[(19, 2, "1", None, T0)])
    core = core_models(raw)
    rows = propose_placements(core["stg_students"], core["stg_assignments"], core["int_room_occupancy"],
                              core["stg_buildings"]).collect()
    assert sorted(r["student_id"] for r in rows) == list(range(10, 19))
    rooms = {r["student_id"]: r["room_id"] for r in rows}
    assert sorted(str(rooms[i]) for i in range(10, 14)) == ["1-1", "1-1", "None", "None"]
    assert {rooms[i] for i in range(14, 19)} == {"2-1"}
