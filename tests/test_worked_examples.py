"""Results worked out by hand from made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bedcount.functions import utc_date, whole_days
from bedcount.operators import analyses, approx


def _placements(spark, rows):
    """Staged placements from (student, building, room number, day of August 2026)."""
    rows = [(f"a{i}", s, b, r, f"{b}-{r}", d and dt.datetime(2026, 8, d, 12), dt.datetime(2026, 9, 1))
            for i, (s, b, r, d) in enumerate(rows)]
    return spark.createDataFrame(rows, "assignment_id string, student_id long, building_id long, room_number string, "
                                       "room_id string, assigned_at timestamp, _ingested_at timestamp")


def test_last_instants_of_far_days_keep_their_date(spark):
    texts = ["2400-01-01 23:59:59.999999", "9999-12-31 23:59:59.999999", "1969-12-31 23:59:59.999999", "1970-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", utc_date(F.col("t").cast("timestamp")).alias("d"))
    assert [str(r["d"]) for r in df.collect()] == [t[:10] for t in texts]


def test_whole_days_round_down(spark):
    day = 86_400_000_000
    df = spark.createDataFrame([(-1,), (0,), (day - 1,), (day,)], "m long")
    assert [r[0] for r in df.select(whole_days(F.col("m"))).collect()] == [-1, 0, 0, 1]


def test_move_dates_from_the_start_of_the_last_stay(spark):
    rows = [(1, 7, "A", 1), (1, 7, "B", 10), (1, 7, "B", 20),          # moved on the 10th, confirmed on the 20th
            (2, 7, "A", 1), (2, 7, "A", 5),                            # never moved
            (3, 7, "A", 1), (3, 7, "B", 3), (3, 7, "A", 6), (3, 8, "B", 9), (3, 8, "B", 9),  # the last room counts
            (4, 7, "A", None), (4, 7, "B", 2)]                         # an undated row is no move
    moves = {r["student_id"]: r for r in analyses.student_moves(_placements(spark, rows)).collect()}
    assert set(moves) == {1, 3}
    assert moves[1]["moved_at"] == dt.datetime(2026, 8, 10, 12) and moves[1]["to_room_id"] == "7-B"
    assert moves[3]["moved_at"] == dt.datetime(2026, 8, 9, 12) and moves[3]["rooms"] == 3


def test_current_placements_and_occupancy(spark):
    placed = _placements(spark, [(1, 7, "A", 1), (1, 8, "B", 10), (2, 7, "A", 3), (2, 7, "A", 3), (3, 8, "C", None)])
    current = {r["student_id"]: (r["room_id"], r["placement_rows"]) for r in analyses.current_placements(placed).collect()}
    assert current == {1: ("8-B", 2), 2: ("7-A", 2), 3: ("8-C", 1)}
    occupied = sorted(tuple(r) for r in analyses.current_building_occupancy(placed).collect())
    assert occupied == [(7, 1, 2, 1), (8, 2, 2, 0)]


def test_buildings_without_rooms_count_their_placements(spark):
    buildings = spark.createDataFrame([(7, "East"), (8, "West"), (8, "West Hall"), (8, "West")],
                                      "building_id long, building_name string")
    rooms = spark.createDataFrame([(7,), (7,)], "building_id long")
    found = analyses.buildings_without_rooms(buildings, rooms, _placements(spark, [(1, 8, "A", 1), (2, 8, "A", 1), (3, 7, "A", 1)]))
    assert [tuple(r) for r in found.collect()] == [(8, ["West", "West Hall"], 2)]


def test_small_groups_are_estimated_within_five_percent(spark):
    rows = spark.range(5000).select(
        F.col("id").alias("building_id"), F.explode(F.sequence(F.lit(1), 10 + F.col("id") % 10)).alias("n"))
    rows = rows.select("building_id", (F.col("building_id") * 1000 + F.col("n")).alias("student_id"))
    off = approx.approx_students_by_building(rows).where(
        F.abs(F.col("approx_students") / (10 + F.col("building_id") % 10) - 1) > 0.05)
    assert off.count() == 0


def test_stored_intermediate_models_are_read_back(spark, small_dir):
    from bedcount import jobs
    for name in ("int_assignments_enhanced", "int_room_occupancy"):
        files = getattr(jobs, name)(spark, small_dir).inputFiles()
        assert files and all(f"/{name}/" in f for f in files)
