"""Intermediate models: the reusable joins, stored as tables by the layer build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcount.functions import percent
from bedcount.operators.staging import with_placement_keys

ENHANCED_COLUMNS = [
    "assignment_id", "student_id", "student_name", "wants_ac", "wants_dining", "wants_kitchen",
    "wants_private_bathroom", "room_id", "building_id", "room_number", "num_beds",
    "has_private_bathroom", "has_kitchen", "building_name", "address", "has_ac", "has_dining",
    "assigned_at", "_ingested_at",
]

OCCUPANCY_COLUMNS = [
    "building_id", "building_name", "address", "room_id", "room_number", "num_beds",
    "has_private_bathroom", "has_kitchen", "current_occupancy", "available_beds", "occupancy_rate",
]


def int_assignments_enhanced(stg_assignments: DataFrame, stg_students: DataFrame,
                             stg_rooms: DataFrame, stg_buildings: DataFrame) -> DataFrame:
    """Every staged assignment with its student, room and building attributes.

    Left joins keep orphans (unknown student, room or building give nulls),
    and a repeated student, room or building row multiplies the assignment,
    exactly as the join semantics say.  Keys, room number and times come from
    the assignment.  Only the needed columns are shuffled: the long text keys are
    made after the joins, and the side that adds least is joined first.  All three
    are plain joins: Spark broadcasts a side that it measures as small, and adaptive
    execution splits the partition of a building that holds a large share of the
    placements.
    """
    placements = stg_assignments.select("student_id", "building_id", "room_number", "assigned_at", "_ingested_at")
    students = stg_students.select(
        "student_id", "student_name", "wants_ac", "wants_dining", "wants_kitchen",
        "wants_private_bathroom",
    )
    rooms = stg_rooms.select("building_id", "room_number", "num_beds", "has_private_bathroom", "has_kitchen")
    buildings = stg_buildings.select("building_id", "building_name", "address", "has_ac", "has_dining")
    placed = placements.join(rooms, ["building_id", "room_number"], "left").join(students, "student_id", "left")
    return with_placement_keys(placed.join(buildings, "building_id", "left")).select(*ENHANCED_COLUMNS)


def room_occupants(stg_assignments: DataFrame) -> DataFrame:
    """Distinct students per room key: (room_id, current_occupancy).

    Pairs are deduplicated before counting, so the shuffle is keyed on
    (room, student) and a crowded room never lands in one task whole.
    """
    return (
        stg_assignments.select("room_id", "student_id").distinct()
        .groupBy("room_id").agg(F.count(F.lit(1)).alias("current_occupancy"))
    )


def int_room_occupancy(stg_rooms: DataFrame, stg_buildings: DataFrame,
                       stg_assignments: DataFrame) -> DataFrame:
    """Per staged room version: building name and address, occupants, free beds and rate.

    One row per distinct (building, name, address, room, number, beds, two
    amenity flags): identical repeated rooms merge, conflicting versions stay
    apart.  Occupants are counted before the join (aggregate first), so the
    room side is joined to one small row per room instead of every placement.
    Assignments to unknown rooms never appear; nothing is clamped.
    """
    return occupancy_from_counts(stg_rooms, stg_buildings, room_occupants(stg_assignments))


def occupancy_from_counts(stg_rooms: DataFrame, stg_buildings: DataFrame,
                          occupants: DataFrame) -> DataFrame:
    """Room occupancy rows from per-room occupant counts ``(room_id, current_occupancy)``."""
    # Repeated rows go before the join, so they do not multiply.
    buildings = stg_buildings.select("building_id", "building_name", "address").distinct()
    # Dealt out by room first, so that neither finding repeats nor the join shuffles them again.
    rooms = stg_rooms.select("building_id", "room_id", "room_number", "num_beds",
                             "has_private_bathroom", "has_kitchen").repartition("room_id").distinct()
    # Building texts join last: they are longer than a room.
    versions = rooms.join(occupants.select("room_id", "current_occupancy"), "room_id", "left")
    occupied = versions.join(buildings, "building_id", "left")
    occupancy = F.coalesce(F.col("current_occupancy"), F.lit(0)).cast("long")
    return occupied.select(
        "building_id", "building_name", "address", "room_id", "room_number", "num_beds",
        "has_private_bathroom", "has_kitchen",
        occupancy.alias("current_occupancy"),
        (F.col("num_beds") - occupancy).alias("available_beds"),
        percent(occupancy, F.col("num_beds")).alias("occupancy_rate"),
    )
