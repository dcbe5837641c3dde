"""Staging models: typed, cleaned views of the raw snapshots.

Staging never deduplicates: it only drops rows that lack a key, so repeated
and conflicting source rows stay visible to the checks downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcount.functions import blank_to_null, room_key
from bedcount.functions.keys import assignment_key_from_micros, key_instant_micros


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every listed column is non-null (the staging key rule), silently dropping the rest."""
    condition = None
    for name in columns:
        term = F.col(name).isNotNull()
        condition = term if condition is None else condition & term
    return df.where(condition)


def stg_buildings(raw_buildings: DataFrame) -> DataFrame:
    """Buildings with an id; name and address trimmed, blank ones null."""
    b = raw_buildings
    return require_columns(b, "building_id").select(
        b.building_id.cast("long").alias("building_id"),
        blank_to_null(b["name"]).alias("building_name"),
        blank_to_null(b.address).alias("address"),
        b.has_ac.cast("boolean").alias("has_ac"),
        b.has_dining.cast("boolean").alias("has_dining"),
        b._ingested_at.cast("timestamp").alias("_ingested_at"),
    )


def stg_rooms(raw_rooms: DataFrame) -> DataFrame:
    """Rooms with a building and a room number, keyed by ``room_id``.

    The room number is kept verbatim: ``007``, ``7`` and ``'7 '`` are
    different rooms.
    """
    r = raw_rooms
    return require_columns(r, "building_id", "room_number").select(
        r.building_id.cast("long").alias("building_id"),
        r.room_number.cast("string").alias("room_number"),
        room_key(r.building_id, r.room_number).alias("room_id"),
        r.num_beds.cast("long").alias("num_beds"),
        r.private_bathrooms.cast("boolean").alias("has_private_bathroom"),
        r.has_kitchen.cast("boolean").alias("has_kitchen"),
        r._ingested_at.cast("timestamp").alias("_ingested_at"),
    )


def stg_students(raw_students: DataFrame) -> DataFrame:
    """Students with an id; name trimmed, blank names null; preferences as delivered."""
    s = raw_students
    return require_columns(s, "student_id").select(
        s.student_id.cast("long").alias("student_id"),
        blank_to_null(s["name"]).alias("student_name"),
        s.wants_ac.cast("boolean").alias("wants_ac"),
        s.wants_dining.cast("boolean").alias("wants_dining"),
        s.wants_kitchen.cast("boolean").alias("wants_kitchen"),
        s.wants_private_bathroom.cast("boolean").alias("wants_private_bathroom"),
        s._ingested_at.cast("timestamp").alias("_ingested_at"),
    )


def with_placement_keys(placements: DataFrame) -> DataFrame:
    """Add ``room_id`` and ``assignment_id``, both made from the other columns of a placement.

    They are longer than those columns together, so joins add them last.
    """
    # The key instant is computed in its own projection, so the key text reuses it.
    timed = placements.withColumn("_key_us", key_instant_micros(F.col("assigned_at"), F.col("_ingested_at")))
    student, building, number = F.col("student_id"), F.col("building_id"), F.col("room_number")
    return timed.select(
        *placements.columns, room_key(building, number).alias("room_id"),
        assignment_key_from_micros(student, building, number, F.col("_key_us")).alias("assignment_id"))


def stg_assignments(raw_assignments: DataFrame) -> DataFrame:
    """Placements with a student, building and room number, plus room and assignment keys."""
    a = raw_assignments
    kept = require_columns(a, "student_id", "building_id", "room_number")
    typed = kept.select(
        a.student_id.cast("long").alias("student_id"),
        a.building_id.cast("long").alias("building_id"),
        a.room_number.cast("string").alias("room_number"),
        a.assigned_at.cast("timestamp").alias("assigned_at"),
        a._ingested_at.cast("timestamp").alias("_ingested_at"),
    )
    return with_placement_keys(typed).select(
        "student_id", "building_id", "room_number", "room_id", "assigned_at", "_ingested_at", "assignment_id")


def stage_all(raw) -> dict[str, DataFrame]:
    """The four staging models from a :class:`~bedcount.sources.raw.RawTables`."""
    return {
        "stg_buildings": stg_buildings(raw.buildings),
        "stg_rooms": stg_rooms(raw.rooms),
        "stg_students": stg_students(raw.students),
        "stg_assignments": stg_assignments(raw.assignments),
    }
