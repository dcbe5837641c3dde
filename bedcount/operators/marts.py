"""Reporting marts over the stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcount.functions import percent, utc_date
from bedcount.functions.keys import assignment_key
from bedcount.operators.intermediate import ENHANCED_COLUMNS
from bedcount.operators.staging import with_placement_keys

BUILDING_KEYS = ["building_id", "building_name", "address"]

AVAILABILITY_COLUMNS = [
    "building_id", "building_name", "address", "total_rooms", "total_beds", "total_students",
    "total_available_beds", "building_occupancy_rate", "rooms_with_private_bathroom",
    "rooms_with_kitchen",
]


def building_totals(int_room_occupancy: DataFrame) -> DataFrame:
    """Per (building_id, name, address): room count, bed, occupant and free-bed sums, rate.

    The group keys treat nulls as equal, a building with two names gives two
    rows, and a room listed with two bed counts adds both.  Unordered.
    """
    totals = int_room_occupancy.groupBy(*BUILDING_KEYS).agg(
        F.count_distinct("room_id").alias("total_rooms"),
        F.sum("num_beds").alias("total_beds"),
        F.sum("current_occupancy").alias("total_students"),
        F.sum("available_beds").alias("total_available_beds"),
        F.count_if(F.col("has_private_bathroom")).alias("rooms_with_private_bathroom"),
        F.count_if(F.col("has_kitchen")).alias("rooms_with_kitchen"),
    )
    return totals.select(
        *BUILDING_KEYS, "total_rooms", "total_beds", "total_students", "total_available_beds",
        percent(F.col("total_students"), F.col("total_beds")).alias("building_occupancy_rate"),
        "rooms_with_private_bathroom", "rooms_with_kitchen",
    )


def fullest_first(df: DataFrame) -> DataFrame:
    """Order by occupancy rate, highest first, unknown rates last; keys break ties."""
    return df.orderBy(
        F.col("building_occupancy_rate").desc_nulls_last(),
        F.col("building_id").asc_nulls_last(),
        F.col("building_name").asc_nulls_last(),
        F.col("address").asc_nulls_last(),
    )


def fct_building_availability(int_room_occupancy: DataFrame) -> DataFrame:
    """Beds, occupants and free beds per building with amenity room counts, fullest first."""
    return fullest_first(building_totals(int_room_occupancy))


def fct_student_assignments(int_assignments_enhanced: DataFrame) -> DataFrame:
    """Every enriched placement, newest first; undated placements come last."""
    return int_assignments_enhanced.select(
        *[F.col(c).cast("string").alias(c) if c == "room_number" else F.col(c)
          for c in ENHANCED_COLUMNS]
    ).orderBy(F.col("assigned_at").desc_nulls_last(), F.col("assignment_id").asc_nulls_last())


def newest_first(int_assignments_enhanced: DataFrame) -> DataFrame:
    """The rows and order of :func:`fct_student_assignments`, for reading the whole report.

    Rows are dealt out by their place in the order without their two long keys,
    which are made again from the other columns.
    """
    short = int_assignments_enhanced.drop("room_id", "assignment_id")
    key = assignment_key(*map(F.col, ("student_id", "building_id", "room_number", "assigned_at", "_ingested_at")))
    dealt = short.repartitionByRange(F.col("assigned_at").desc_nulls_last(), key.asc_nulls_last())
    return with_placement_keys(dealt).select(*ENHANCED_COLUMNS).sortWithinPartitions(
        F.col("assigned_at").desc_nulls_last(), F.col("assignment_id").asc_nulls_last())


def fct_assignments_daily(fct_student_assignments: DataFrame) -> DataFrame:
    """Placement rows per UTC day of ``assigned_at``; every row counts, undated rows do not."""
    return (
        fct_student_assignments.where(F.col("assigned_at").isNotNull())
        .groupBy(utc_date(F.col("assigned_at")).alias("assignment_date"))
        .agg(F.count(F.lit(1)).alias("assignments"))
        .orderBy("assignment_date")
    )


def fct_assignment_activity_daily(int_assignments_enhanced: DataFrame) -> DataFrame:
    """Distinct students and distinct assignment keys per UTC day of ``assigned_at``."""
    return (
        int_assignments_enhanced.where(F.col("assigned_at").isNotNull())
        .groupBy(utc_date(F.col("assigned_at")).alias("assignment_date"))
        .agg(
            F.count_distinct("student_id").alias("assigned_students"),
            F.count_distinct("assignment_id").alias("assignment_count"),
        )
        .orderBy("assignment_date")
    )
