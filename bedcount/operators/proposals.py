"""Proposing rooms to waiting students.

Only the amenities that a student wants and a room offers decide whether they
fit, so there are 16 kinds of student and 16 kinds of room.  How many students
of each kind go to each kind of room is a flow between 32 counts.  Students and
free beds are then numbered within their kind and joined on the numbers, so no
student is ever compared with a room.
"""

from __future__ import annotations

from collections import deque
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedcount.functions import amenity_mask
from bedcount.functions.amenities import is_true
from bedcount.operators.reports import WANTS

#: Parts in which each kind is numbered, so that no task sorts a whole kind.
PARTS = 1024


def largest_assignment(students: dict[int, int], beds: dict[int, int]) -> dict[tuple[int, int], int]:
    """How many students wanting mask ``d`` get beds offering mask ``s``, as many in total as possible.

    Students are moved along shortest chains of changes until none is left that
    would seat one more.
    """
    waiting, free = dict(students), dict(beds)
    given = {(d, s): 0 for d in students for s in beds if d & s == d}
    while True:
        came_from: dict[tuple[str, int], tuple[str, int] | None] = {("d", d): None for d, n in waiting.items() if n}
        queue, end = deque(came_from), None
        while queue and end is None:
            side, mask = node = queue.popleft()
            if side == "s" and free[mask]:
                end = node
                break
            for d, s in given:
                following = ("s", s) if side == "d" and d == mask else (
                    ("d", d) if side == "s" and s == mask and given[d, s] else None)
                if following and following not in came_from:
                    came_from[following] = node
                    queue.append(following)
        if end is None:
            return {pair: n for pair, n in given.items() if n}
        path = [end]
        while came_from[path[-1]] is not None:
            path.append(came_from[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        back = [given[b[1], a[1]] for a, b in steps if a[0] == "s"]
        amount = min([waiting[path[0][1]], free[end[1]], *back])
        for a, b in steps:
            if a[0] == "d":
                given[a[1], b[1]] += amount
            else:
                given[b[1], a[1]] -= amount
        waiting[path[0][1]] -= amount
        free[end[1]] -= amount


def numbered(rows: DataFrame, kind: str, key: str, size: Column) -> DataFrame:
    """Add ``place``: the total ``size`` of all rows before this one within its ``kind``."""
    rows = rows.withColumn("_size", size.cast("long")).withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    before = Window.partitionBy(kind).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(kind, "_part").agg(F.sum("_size").alias("_total")).select(
        kind, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(kind, "_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    return placed.join(parts, [kind, "_part"]).withColumn("place", F.col("_before") + F.col("_inside")).drop(
        "_size", "_part", "_before", "_inside")


def waiting_students(stg_students: DataFrame, stg_assignments: DataFrame) -> DataFrame:
    """(student_id, demand) of students without a placement; any of a student's rows can want an amenity."""
    placed = stg_assignments.select("student_id").distinct()
    wants = stg_students.groupBy("student_id").agg(*[F.bool_or(is_true(w)).alias(w) for w in WANTS])
    return wants.join(placed, "student_id", "left_anti").select(
        "student_id", amenity_mask(*map(F.col, WANTS)).alias("demand"))


def certain_supply(occupancy: DataFrame, stg_buildings: DataFrame) -> DataFrame:
    """(building_id, room_id, free, supply) of open rooms, counting only what all rows of a room and its building agree on."""
    def all_rows(flag: str) -> Column:
        return F.bool_and(is_true(flag)).alias(flag)

    buildings = stg_buildings.groupBy("building_id").agg(all_rows("has_ac"), all_rows("has_dining"))
    rooms = occupancy.groupBy("building_id", "room_id").agg(
        F.min(F.coalesce("available_beds", F.lit(0))).alias("free"), all_rows("has_kitchen"),
        all_rows("has_private_bathroom"))
    return rooms.where("free > 0").join(buildings, "building_id").select("building_id", "room_id", "free", amenity_mask(
        *map(F.col, ("has_ac", "has_dining", "has_kitchen", "has_private_bathroom"))).alias("supply"))


def seat(students: DataFrame, rooms: DataFrame) -> DataFrame:
    """A room for as many students as possible: (student_id, room_id), null where none is left.

    ``students`` has student_id, each once, and ``demand``; ``rooms`` has room_id,
    each once, ``free`` beds and ``supply``, both masks of amenities.  No room
    gets more students than it has free beds, and each has every amenity its
    students want.
    """
    demand = {r["demand"]: r["n"] for r in students.groupBy("demand").agg(F.count("*").alias("n")).collect()}
    everyone = sum(demand.values())
    # No room can take more than all who wait, which keeps absurd bed counts from overflowing the sums.
    rooms = rooms.withColumn("free", F.least("free", F.lit(everyone)))
    supply = {r["supply"]: r["n"] for r in rooms.groupBy("supply").agg(F.sum("free").alias("n")).collect()}

    # At most 81 pairs of masks fit; each owns a range of students and one of beds.
    seated, used, ranges = dict.fromkeys(demand, 0), dict.fromkeys(supply, 0), []
    for (d, s), n in sorted(largest_assignment(demand, supply).items()):
        ranges.append((d, seated[d], seated[d] + n, s, used[s] - seated[d]))
        seated[d] += n
        used[s] += n
    if not ranges:
        return students.select("student_id", F.lit(None).cast("string").alias("room_id"))

    inside = [(F.col("demand") == d) & (F.col("place") >= low) & (F.col("place") < high) for d, low, high, _, _ in ranges]
    bed = F.coalesce(*[F.when(here, F.struct(F.lit(s).alias("supply"), (F.col("place") + shift).alias("bed_no")))
                       for here, (_, _, _, s, shift) in zip(inside, ranges)])
    chosen = numbered(students, "demand", "student_id", F.lit(1)).select("student_id", bed.alias("bed")).select(
        "student_id", "bed.*")
    last = reduce(lambda found, s: found.when(F.col("supply") == s, used[s]), used, F.when(F.lit(False), 0))
    beds = numbered(rooms, "supply", "room_id", F.col("free")).withColumn(
        "end", F.least(F.col("place") + F.col("free"), last)).where("place < end")
    beds = beds.select("supply", "room_id", F.explode(F.sequence(F.col("place"), F.col("end") - 1)).alias("bed_no"))
    return chosen.join(beds, ["supply", "bed_no"], "left").select("student_id", "room_id")


def propose_placements(stg_students: DataFrame, stg_assignments: DataFrame, occupancy: DataFrame,
                       stg_buildings: DataFrame) -> DataFrame:
    """A suitable room for as many waiting students as possible: (student_id, room_id), null where none is left."""
    return seat(waiting_students(stg_students, stg_assignments), certain_supply(occupancy, stg_buildings))
