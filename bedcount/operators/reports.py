"""Dashboard reports over the marts, and preference matching against open rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcount.functions import AMENITIES, amenity_mask, percent, utc_date
from bedcount.functions.amenities import is_true
from bedcount.operators.marts import BUILDING_KEYS, fullest_first

WANTS = ["wants_ac", "wants_dining", "wants_kitchen", "wants_private_bathroom"]


def executive_kpis(availability: DataFrame) -> DataFrame:
    """One row: rooms, beds, placed students, free beds and the overall rate (a ratio of sums)."""
    totals = availability.agg(
        F.sum("total_rooms").alias("total_rooms"),
        F.sum("total_beds").alias("total_beds"),
        F.sum("total_students").alias("total_students"),
        F.sum("total_available_beds").alias("total_available_beds"),
    )
    return totals.select(
        "total_rooms", "total_beds", "total_students", "total_available_beds",
        percent(F.col("total_students"), F.col("total_beds")).alias("occupancy_rate"),
    )


def capacity_split_by_building(availability: DataFrame) -> DataFrame:
    """Occupied and available beds per building, one row per building and state."""
    return availability.select(
        *BUILDING_KEYS,
        F.inline(F.array(
            F.struct(F.lit("occupied").alias("state"), F.col("total_students").alias("beds")),
            F.struct(F.lit("available").alias("state"), F.col("total_available_beds").alias("beds")),
        )),
    )


def building_rate_comparison(availability: DataFrame) -> DataFrame:
    """Each building's rate beside the overall rate and the gap, fullest first.

    The overall rate is a scalar subquery over the same buildings, computed
    once and attached to every row without a join.
    """
    overall = executive_kpis(availability).select("occupancy_rate").scalar()
    joined = availability.select(*BUILDING_KEYS, "building_occupancy_rate", overall.alias("overall_rate"))
    return fullest_first(joined.select(
        *BUILDING_KEYS, "building_occupancy_rate", "overall_rate",
        F.round(F.col("building_occupancy_rate") - F.col("overall_rate"), 2).alias("rate_gap"),
    ))


def building_capacity_detail(availability: DataFrame) -> DataFrame:
    """Free beds, rooms, beds and amenity room counts per building, most free beds first."""
    return availability.select(
        *BUILDING_KEYS, "total_available_beds", "total_rooms", "total_beds", "rooms_with_kitchen",
        "rooms_with_private_bathroom",
    ).orderBy(F.col("total_available_beds").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in BUILDING_KEYS])


def occupancy_bands(availability: DataFrame, low: float = 50, high: float = 90) -> DataFrame:
    """Band each building by rate: nearly_full (>= high), largely_free (< low), normal, unknown."""
    rate = F.col("building_occupancy_rate")
    band = (F.when(rate.isNull(), "unknown").when(rate >= high, "nearly_full")
            .when(rate < low, "largely_free").otherwise("normal"))
    return availability.select(*BUILDING_KEYS, "building_occupancy_rate", band.alias("band"))


def students_by_building(placements: DataFrame) -> DataFrame:
    """Distinct placed students per building of assignment, dated or not."""
    return placements.select("building_id", "student_id").distinct() \
        .groupBy("building_id").agg(F.count(F.lit(1)).alias("assigned_students"))


def placement_detail(placements: DataFrame, building_ids, first_date, last_date) -> DataFrame:
    """Placements in the chosen buildings between two UTC dates (inclusive), wants beside amenities."""
    day = utc_date(F.col("assigned_at"))
    chosen = placements.where(
        F.col("building_id").isin(list(building_ids))
        & F.col("assigned_at").isNotNull()
        & day.between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    )
    pairs = []
    for _, want, has in AMENITIES:
        pairs += [want, has]
    return chosen.select(
        "assignment_id", "student_id", "student_name", "building_id", "building_name", "room_id",
        day.alias("assignment_date"), *pairs,
    )


def rooms_with_free_beds(occupancy: DataFrame) -> DataFrame:
    """Room occupancy rows with at least one free bed."""
    return occupancy.where(F.col("available_beds") > 0).select(
        "building_id", "building_name", "room_id", "room_number", "num_beds", "current_occupancy",
        "available_beds", "has_private_bathroom", "has_kitchen",
    )


def open_room_supply(occupancy: DataFrame, stg_buildings: DataFrame) -> DataFrame:
    """Open room rows with their amenity mask: (room_id, available_beds, mask).

    Air conditioning and dining belong to the building: true if any row of
    the building says so.  Buildings are reduced to one row per id first, so
    the join never multiplies rooms.
    """
    building_flags = stg_buildings.groupBy("building_id").agg(
        F.bool_or(is_true("has_ac")).alias("b_ac"), F.bool_or(is_true("has_dining")).alias("b_dining"))
    open_rooms = occupancy.where(F.col("available_beds") > 0).select(
        "building_id", "room_id", "available_beds", "has_kitchen", "has_private_bathroom")
    return open_rooms.join(building_flags, "building_id", "left").select(
        "room_id", "available_beds",
        amenity_mask(F.col("b_ac"), F.col("b_dining"), F.col("has_kitchen"),
                     F.col("has_private_bathroom")).alias("mask"),
    )


def matches_by_demand(supply: DataFrame) -> DataFrame:
    """For each of the 16 wanted-amenity masks: distinct matching open rooms and their free beds.

    A room row offering mask ``s`` satisfies every demand ``d`` with
    ``d & s == d``; each row is expanded to those (at most 16) demands and
    aggregated, so the result is exact and has at most 16 rows whatever the
    data size.
    """
    demands = F.filter(F.sequence(F.lit(0), F.lit(15)),
                       lambda d: d.bitwiseAND(F.col("mask")) == d)
    expanded = supply.select("room_id", "available_beds", F.explode(demands).alias("demand"))
    return expanded.groupBy("demand").agg(
        F.count_distinct("room_id").alias("matching_rooms"),
        F.sum("available_beds").alias("matching_free_beds"),
    )


def student_wants(stg_students: DataFrame) -> DataFrame:
    """Distinct (student_id, four wants) with null wants read as false, plus the demand mask."""
    wants = stg_students.select("student_id", *[is_true(w).alias(w) for w in WANTS]).distinct()
    return wants.withColumn("demand", amenity_mask(*[F.col(w) for w in WANTS]))


def rooms_matching_preferences(stg_students: DataFrame, occupancy: DataFrame,
                               stg_buildings: DataFrame) -> DataFrame:
    """Per student and preference set: open rooms and free beds meeting every preference.

    Students join a table of at most 16 rows (one per demand mask), so the
    broadcast has a fixed size bound and no student-room pairs are formed.
    """
    per_demand = matches_by_demand(open_room_supply(occupancy, stg_buildings))
    joined = student_wants(stg_students).join(F.broadcast(per_demand), "demand", "left")
    return joined.select(
        "student_id", *WANTS,
        F.coalesce(F.col("matching_rooms"), F.lit(0)).cast("long").alias("matching_rooms"),
        F.coalesce(F.col("matching_free_beds"), F.lit(0)).cast("long").alias("matching_free_beds"),
    )


def unplaced_student_options(matching: DataFrame, stg_assignments: DataFrame) -> DataFrame:
    """Preference matches of students who have no placement at all."""
    placed = stg_assignments.select("student_id").distinct()
    return matching.join(placed, "student_id", "left_anti")


def unplaced_students(stg_students: DataFrame, stg_assignments: DataFrame) -> DataFrame:
    """The waiting list: registered students without any placement, with first registration."""
    unplaced = stg_students.join(stg_assignments.select("student_id").distinct(), "student_id", "left_anti")
    first_seen = unplaced.groupBy("student_id").agg(F.min("_ingested_at").alias("registered_at"))
    names = unplaced.select("student_id", "student_name").distinct()
    return names.join(first_seen, "student_id").select("student_id", "student_name", "registered_at")


def _unmet_flags(enhanced: DataFrame) -> DataFrame:
    flags = [(is_true(w) & ~is_true(h)).alias(f"unmet_{name}") for name, w, h in AMENITIES]
    return enhanced.select("building_id", "assignment_id", *flags)


def preference_match_rate_by_building(enhanced: DataFrame) -> DataFrame:
    """Per building: placements, placements with an unmet want, and the share fully met.

    Rows are first reduced to one per (building, assignment) with "any row
    unmet", so a repeated placement counts once.  A building whose rows all
    lack an assignment key reports 0 placements and no rate.
    """
    unmet_any = None
    for name, _, _ in AMENITIES:
        term = F.col(f"unmet_{name}")
        unmet_any = term if unmet_any is None else unmet_any | term
    per_assignment = _unmet_flags(enhanced) \
        .groupBy("building_id", "assignment_id").agg(F.bool_or(unmet_any).alias("unmet"))
    keyed = F.col("assignment_id").isNotNull()
    per_building = per_assignment.groupBy("building_id").agg(
        F.count_if(keyed).alias("placements"), F.count_if(keyed & F.col("unmet")).alias("unmet_placements"))
    return per_building.select(
        "building_id", "placements", "unmet_placements",
        percent(F.col("placements") - F.col("unmet_placements"), F.col("placements")).alias("met_rate"),
    )


def amenity_gap_by_building(enhanced: DataFrame) -> DataFrame:
    """Per building and amenity with a gap: distinct placements lacking that wanted amenity."""
    flags = _unmet_flags(enhanced)
    gaps = flags.select(
        "building_id", "assignment_id",
        F.explode(F.array(*[F.when(F.col(f"unmet_{name}"), F.lit(name)) for name, _, _ in AMENITIES]))
        .alias("amenity"),
    ).where(F.col("amenity").isNotNull())
    return gaps.groupBy("building_id", "amenity").agg(
        F.count_distinct("assignment_id").alias("unmet_placements")).where(F.col("unmet_placements") > 0)


def amenity_demand_supply(stg_students: DataFrame, occupancy: DataFrame,
                          stg_buildings: DataFrame) -> DataFrame:
    """All 16 amenity combinations: students wanting exactly it, free beds offering exactly it."""
    spark = stg_students.sparkSession
    demand = student_wants(stg_students).select("student_id", F.col("demand").alias("mask")) \
        .distinct().groupBy("mask").agg(F.count(F.lit(1)).alias("students"))
    supply = open_room_supply(occupancy, stg_buildings).groupBy("mask").agg(
        F.sum("available_beds").alias("free_beds"))
    masks = spark.range(16).select(F.col("id").cast("int").alias("mask"))
    combined = masks.join(F.broadcast(demand), "mask", "left").join(F.broadcast(supply), "mask", "left")
    return combined.select(
        *[((F.col("mask").bitwiseAND(bit)) != 0).alias(name)
          for bit, name in ((8, "ac"), (4, "dining"), (2, "kitchen"), (1, "private_bathroom"))],
        F.coalesce(F.col("students"), F.lit(0)).cast("long").alias("students"),
        F.coalesce(F.col("free_beds"), F.lit(0)).cast("long").alias("free_beds"),
    )


def waiting_list_by_preference(stg_students: DataFrame, occupancy: DataFrame, stg_buildings: DataFrame,
                               stg_assignments: DataFrame) -> DataFrame:
    """The waiting list by amenity combination, beside the open rooms and free beds that satisfy it.

    For each of the 16 combinations of wanted amenities (nulls read as not
    wanted): distinct unplaced students wanting exactly that, and the open
    rooms and free beds offering at least it.  ``matching_free_beds - waiting_students``
    shows where demand outruns supply.  Both sides are reduced to at most 16
    rows before they meet.
    """
    spark = stg_students.sparkSession
    unplaced = student_wants(stg_students).join(stg_assignments.select("student_id").distinct(), "student_id", "left_anti")
    waiting = unplaced.select("student_id", "demand").distinct().groupBy("demand").agg(
        F.count(F.lit(1)).alias("waiting_students"))
    supply = matches_by_demand(open_room_supply(occupancy, stg_buildings))
    masks = spark.range(16).select(F.col("id").cast("int").alias("demand"))
    combined = masks.join(F.broadcast(waiting), "demand", "left").join(F.broadcast(supply), "demand", "left")
    return combined.select(
        *[((F.col("demand").bitwiseAND(bit)) != 0).alias(name)
          for bit, name in ((8, "wants_ac"), (4, "wants_dining"), (2, "wants_kitchen"), (1, "wants_private_bathroom"))],
        F.coalesce(F.col("waiting_students"), F.lit(0)).cast("long").alias("waiting_students"),
        F.coalesce(F.col("matching_rooms"), F.lit(0)).cast("long").alias("matching_rooms"),
        F.coalesce(F.col("matching_free_beds"), F.lit(0)).cast("long").alias("matching_free_beds"),
    )
