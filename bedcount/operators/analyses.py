"""Data investigations: profiles, late arrivals, duplicates, orphans and fill curves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedcount.functions import normal_room_number, percent, utc_date, whole_days
from bedcount.operators.checks import check_capacity_not_exceeded
from bedcount.operators.staging import with_placement_keys

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def null_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count, null_rows, null_share) for every raw column.

    One aggregation per table; blank strings are not null here.
    """
    parts = []
    for table, df in raw_tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"),
                                   F.inline(pairs)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "column_name", F.col("row_count").cast("long"), F.col("null_rows").cast("long"),
        F.try_divide(F.col("null_rows"), F.col("row_count")).cast("double").alias("null_share"),
    )


def _lag_micros(stg_assignments: DataFrame):
    return F.unix_micros(F.col("_ingested_at")) - F.unix_micros(F.col("assigned_at"))


def late_arriving_assignments(stg_assignments: DataFrame) -> DataFrame:
    """Per UTC date of the nightly load: rows, rows over 48 hours late, rows ahead of placement."""
    lag = _lag_micros(stg_assignments)
    return (
        stg_assignments.where(F.col("_ingested_at").isNotNull())
        .groupBy(utc_date(F.col("_ingested_at")).alias("ingestion_date"))
        .agg(
            F.count(F.lit(1)).alias("ingested_rows"),
            F.count_if(lag > 48 * _MICROS_PER_HOUR).alias("late_rows"),
            F.count_if(lag < 0).alias("early_rows"),
            F.max(whole_days(lag)).cast("long").alias("max_lag_days"),
        )
    )


def daily_late_revisions(stg_assignments: DataFrame) -> DataFrame:
    """Per placement day: final rows, rows loaded before day + 2 (UTC midnight), and the rest."""
    day = utc_date(F.col("assigned_at"))
    cutoff_micros = (F.unix_date(day).cast("long") + 2) * F.lit(_MICROS_PER_DAY)
    on_time = F.col("_ingested_at").isNotNull() & (F.unix_micros(F.col("_ingested_at")) < cutoff_micros)
    counted = (
        stg_assignments.where(F.col("assigned_at").isNotNull())
        .groupBy(day.alias("assignment_date"))
        .agg(F.count(F.lit(1)).alias("final_rows"), F.count_if(on_time).alias("on_time_rows"))
    )
    return counted.select("assignment_date", "final_rows", "on_time_rows",
                          (F.col("final_rows") - F.col("on_time_rows")).alias("late_rows"))


def _start_dates(stg_assignments: DataFrame, *keys: str) -> DataFrame:
    return (
        stg_assignments.where(F.col("assigned_at").isNotNull())
        .groupBy(*keys, "student_id").agg(F.min("assigned_at").alias("_first"))
        .select(*keys, "student_id", utc_date(F.col("_first")).alias("calendar_date"))
    )


def occupancy_by_day(stg_assignments: DataFrame) -> DataFrame:
    """Every day from the first to the last start date: new and cumulative placed students.

    Students are reduced to one start date each, then to one count per day;
    the running total runs over the day series, whose length is bounded by
    the calendar span, not by the data size.
    """
    per_day = _start_dates(stg_assignments).groupBy("calendar_date").agg(
        F.count(F.lit(1)).alias("new_students"))
    days = per_day.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")) \
        .where(F.col("lo").isNotNull()) \
        .select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    filled = days.join(per_day, "calendar_date", "left").select(
        "calendar_date", F.coalesce(F.col("new_students"), F.lit(0)).cast("long").alias("new_students"))
    running = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("calendar_date", "new_students",
                         F.sum("new_students").over(running).cast("long").alias("placed_students"))


def building_fill_curve(stg_assignments: DataFrame) -> DataFrame:
    """Per building and day on which someone starts there: new and cumulative students."""
    per_day = _start_dates(stg_assignments, "building_id").groupBy("building_id", "calendar_date") \
        .agg(F.count(F.lit(1)).alias("new_students"))
    running = Window.partitionBy("building_id").orderBy("calendar_date") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("building_id", "calendar_date", "new_students",
                          F.sum("new_students").over(running).cast("long").alias("cumulative_students"))


def beds_by_room_size(occupancy: DataFrame) -> DataFrame:
    """Capacity and occupancy per bed count (null its own row)."""
    grouped = occupancy.groupBy("num_beds").agg(
        F.count_distinct("room_id").alias("rooms"),
        F.sum("num_beds").alias("beds"),
        F.sum("current_occupancy").alias("occupants"),
        F.sum("available_beds").alias("available"),
    )
    return grouped.select("num_beds", "rooms", "beds", "occupants", "available",
                          percent(F.col("occupants"), F.col("beds")).alias("occupancy_rate"))


def assignment_id_collisions(stg_assignments: DataFrame) -> DataFrame:
    """Assignment keys carried by two or more different full rows (exact repeats do not count)."""
    full_rows = stg_assignments.groupBy(*stg_assignments.columns).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("assignment_id").isNotNull())
    per_key = full_rows.groupBy("assignment_id").agg(
        F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("distinct_rows") >= 2)


def duplicate_raw_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows (nulls equal) and repeated rows.

    Distinct rows are found by grouping on every column with map-side
    combining, so a row repeated millions of times shrinks before the shuffle.
    """
    parts = []
    for table, df in raw_tables.items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(table).alias("table_name"), "row_count", "distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "row_count", "distinct_rows",
                      (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"))


def conflicting_room_versions(stg_rooms: DataFrame) -> DataFrame:
    """Rooms with more than one distinct (beds, bathroom, kitchen) version."""
    versions = stg_rooms.select("room_id", "num_beds", "has_private_bathroom", "has_kitchen").distinct()
    per_room = versions.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("num_beds").alias("min_beds"),
        F.max("num_beds").alias("max_beds"))
    return per_room.where(F.col("versions") >= 2)


def _known(keys: DataFrame, column: str, flag: str) -> DataFrame:
    return keys.select(column).where(F.col(column).isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))


def orphan_assignments(stg_assignments: DataFrame, stg_students: DataFrame,
                       stg_rooms: DataFrame, stg_buildings: DataFrame) -> DataFrame:
    """Staged placements whose student, room or building is unknown, with all three flags.

    Each side is reduced to its distinct keys before the left join, so a
    placement row is never multiplied.
    """
    flagged = (
        stg_assignments
        .join(_known(stg_students, "student_id", "_s"), "student_id", "left")
        .join(_known(stg_rooms, "room_id", "_r"), "room_id", "left")
        .join(_known(stg_buildings, "building_id", "_b"), "building_id", "left")
        .select("assignment_id", "student_id", "building_id", "room_id",
                F.col("_s").isNull().alias("missing_student"),
                F.col("_r").isNull().alias("missing_room"),
                F.col("_b").isNull().alias("missing_building"))
    )
    return flagged.where(F.col("missing_student") | F.col("missing_room") | F.col("missing_building"))


def students_in_several_rooms(stg_assignments: DataFrame) -> DataFrame:
    """Students placed in two or more distinct rooms, with first and last placement time."""
    per_room = stg_assignments.groupBy("student_id", "room_id").agg(
        F.min("assigned_at").alias("_first"), F.max("assigned_at").alias("_last"))
    per_student = per_room.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("rooms"), F.min("_first").alias("first_assigned_at"),
        F.max("_last").alias("last_assigned_at"))
    return per_student.where(F.col("rooms") >= 2)


def overbooked_room_occupants(stg_rooms: DataFrame, stg_assignments: DataFrame) -> DataFrame:
    """The students of every over-capacity room version, with their first arrival there."""
    over = check_capacity_not_exceeded(stg_rooms, stg_assignments).select("room_id", "num_beds")
    occupants = stg_assignments.groupBy("room_id", "student_id").agg(
        F.min("assigned_at").alias("first_assigned_at"))
    return over.join(occupants, "room_id").select("room_id", "num_beds", "student_id", "first_assigned_at")


def room_number_variants(stg_rooms: DataFrame, stg_assignments: DataFrame) -> DataFrame:
    """Room numbers of one building that differ only by edge spaces, case or leading zeros.

    Each group holds the distinct spellings of one normalised number, which
    is small by nature; the list is the result itself.
    """
    pairs = stg_rooms.select("building_id", "room_number").unionByName(
        stg_assignments.select("building_id", "room_number")).distinct()
    grouped = pairs.groupBy("building_id", normal_room_number(F.col("room_number")).alias("normal_number")) \
        .agg(F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_list("room_number")).alias("room_numbers"))
    return grouped.where(F.col("variants") >= 2)


def buildings_without_rooms(stg_buildings: DataFrame, stg_rooms: DataFrame,
                            stg_assignments: DataFrame) -> DataFrame:
    """Staged buildings with no staged room: their names and how many placements name them."""
    roomless = stg_buildings.join(stg_rooms.select("building_id").distinct(), "building_id", "left_anti")
    names = roomless.groupBy("building_id").agg(
        F.sort_array(F.collect_set("building_name")).alias("building_names"))
    placements = stg_assignments.groupBy("building_id").agg(F.count(F.lit(1)).alias("_placements"))
    return names.join(placements, "building_id", "left").select(
        "building_id", "building_names",
        F.coalesce(F.col("_placements"), F.lit(0)).cast("long").alias("placements"))


def current_placements(stg_assignments: DataFrame) -> DataFrame:
    """Each student's latest placement, since a move keeps the old row and adds a later one.

    Latest means the greatest placement time; undated rows count only when a
    student has no dated row, and ties go to the later load, then the larger
    key.  Picked with ``max_by`` so the choice aggregates partially on every
    partition: a student with very many rows never lands in one task whole.
    """
    order = F.struct(F.col("assigned_at").isNotNull().alias("dated"), "assigned_at", "_ingested_at",
                     "assignment_id", "building_id", "room_id")
    chosen = F.struct("building_id", "room_number", "room_id", "assigned_at", "assignment_id")
    latest = stg_assignments.groupBy("student_id").agg(
        F.max_by(chosen, order).alias("_latest"), F.count(F.lit(1)).alias("placement_rows"))
    return latest.select(
        "student_id", "_latest.building_id", "_latest.room_number", "_latest.room_id",
        "_latest.assigned_at", "_latest.assignment_id", "placement_rows",
    )


def current_building_occupancy(stg_assignments: DataFrame) -> DataFrame:
    """Per building: students whose latest placement is there, students ever placed there, and the difference.

    The reference totals count every placement row as active; this view
    separates students who have since moved elsewhere.
    """
    current = current_placements(stg_assignments).groupBy("building_id").agg(
        F.count(F.lit(1)).alias("current_students"))
    ever = stg_assignments.select("building_id", "student_id").distinct().groupBy("building_id").agg(
        F.count(F.lit(1)).alias("ever_placed_students"))
    joined = ever.join(current, "building_id", "left")
    now = F.coalesce(F.col("current_students"), F.lit(0)).cast("long")
    return joined.select("building_id", now.alias("current_students"), "ever_placed_students",
                         (F.col("ever_placed_students") - now).alias("moved_away_students"))


def student_moves(stg_assignments: DataFrame) -> DataFrame:
    """Students whose latest dated placement is in another room than their first one.

    ``moved_at`` is when the stay in the latest room began: its first placement
    after the last one elsewhere, however often it was confirmed since.  All
    picks are aggregates over the placement time (ties: later load, then larger
    key and room), so a student with very many rows is never gathered in one
    task.  Rooms are counted only for those who moved.  Undated rows are left
    out: a move needs a time.
    """
    dated = stg_assignments.where(F.col("assigned_at").isNotNull())
    # The key as bytes sorts like its text and is half as long.
    order = F.struct("assigned_at", "_ingested_at", F.unhex("assignment_id").alias("key"), "building_id", "room_id")
    moved = dated.groupBy("student_id").agg(F.min(order).alias("_first"), F.max(order).alias("_last")).where(
        F.col("_first.room_id") != F.col("_last.room_id"))
    # Both joins read the same shuffled rows; the keys are made after them.
    rows = dated.select("student_id", "building_id", "room_number", "assigned_at", "_ingested_at")
    latest_room = moved.select("student_id", F.col("_last.room_id").alias("_room"))
    left = with_placement_keys(rows.join(latest_room, "student_id")).where(F.col("room_id") != F.col("_room")).groupBy(
        "student_id").agg(F.max(order).alias("_left"), (F.count_distinct("room_id") + 1).alias("rooms"))
    # Whatever comes after the last placement elsewhere is in the latest room.
    began = with_placement_keys(rows.join(left, "student_id")).where(order > F.col("_left")).groupBy("student_id").agg(
        F.min("assigned_at").alias("moved_at"), F.first("rooms").alias("rooms"))
    return moved.join(began, "student_id").select(
        "student_id",
        F.col("_first.building_id").alias("from_building_id"), F.col("_first.room_id").alias("from_room_id"),
        F.col("_first.assigned_at").alias("first_assigned_at"),
        F.col("_last.building_id").alias("to_building_id"), F.col("_last.room_id").alias("to_room_id"),
        "moved_at",
        "rooms",
    )


def building_amenity_profile(stg_buildings: DataFrame) -> DataFrame:
    """Per building: staged rows, distinct versions, and the A/C and dining flags as resolved.

    Repeated building rows can disagree; room matching treats a building as
    having an amenity when any of its rows says so.  This view shows that
    resolution beside how many distinct (name, address, A/C, dining) versions
    the building has, nulls equal.
    """
    versions = stg_buildings.select("building_id", "building_name", "address", "has_ac", "has_dining") \
        .groupBy("building_id", "building_name", "address", "has_ac", "has_dining").agg(
            F.count(F.lit(1)).alias("_rows"))
    return versions.groupBy("building_id").agg(
        F.sum("_rows").cast("long").alias("staged_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.coalesce(F.bool_or(F.col("has_ac")), F.lit(False)).alias("resolved_ac"),
        F.coalesce(F.bool_or(F.col("has_dining")), F.lit(False)).alias("resolved_dining"),
    )
