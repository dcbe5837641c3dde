"""How many more students would lack a suitable bed if a building closed.

Students are of 16 kinds, by the amenities they want, and so are beds.  By the
marriage theorem, those who stay without a bed number as many as the largest
surplus, over all sets of kinds, of students over the beds that suit any of
them.  Only sets count that hold, with each kind, all kinds that want more; there
are 168 of them, so one building costs a few sums over 16 numbers.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedcount.functions import amenity_mask
from bedcount.functions.amenities import is_true
from bedcount.operators.proposals import certain_supply, waiting_students
from bedcount.operators.reports import WANTS

KINDS = range(16)


@cache
def demanding_sets() -> list[list[int]]:
    """All sets of amenity masks that hold, with each mask, every mask that includes it."""
    found = [frozenset()]
    # Masks with more amenities come first, so what a mask needs has been decided.
    for mask in sorted(KINDS, key=lambda m: -m.bit_count()):
        above = {m for m in KINDS if m & mask == mask and m != mask}
        found += [s | {mask} for s in found if above <= s]
    return [sorted(s) for s in found]


def unhoused(surplus: Column) -> Column:
    """Students left without a bed; ``surplus`` has, per kind, the students minus the beds."""
    total = lambda kinds: F.aggregate(kinds, F.lit(0).cast("long"), lambda sum_, kind: sum_ + F.get(surplus, kind))
    return F.array_max(F.transform(F.lit(demanding_sets()[1:]), total)).cast("long")


def _by_kind(rows: DataFrame, kind: str, size: Column, name: str) -> DataFrame:
    """``name``: an array of the 16 kinds' totals per building."""
    return rows.groupBy("building_id").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col(kind) == k, size)), F.lit(0)) for k in KINDS]).alias(name),
        F.sum(size).alias(f"all_{name}"))


def displaced_students(stg_students: DataFrame, stg_assignments: DataFrame) -> DataFrame:
    """(building_id, student_id, demand) of students all of whose placements are in one building."""
    only = stg_assignments.groupBy("student_id").agg(
        F.min("building_id").alias("building_id"), F.max("building_id").alias("_last")).where("building_id = _last")
    wants = stg_students.groupBy("student_id").agg(*[F.bool_or(is_true(w)).alias(w) for w in WANTS])
    return only.join(wants, "student_id", "left").select(
        "building_id", "student_id", amenity_mask(*map(F.col, WANTS)).alias("demand"))


def closure_changes(stg_students: DataFrame, stg_assignments: DataFrame, occupancy: DataFrame,
                    stg_buildings: DataFrame) -> DataFrame:
    """What closing each building changes: students displaced and free beds lost, in total and by kind.

    Students who wait already are a row with a null building_id.
    """
    needing = displaced_students(stg_students, stg_assignments).unionByName(
        waiting_students(stg_students, stg_assignments).withColumn("building_id", F.lit(None).cast("long")))
    students = _by_kind(needing, "demand", F.lit(1).cast("long"), "displaced")
    beds = _by_kind(certain_supply(occupancy, stg_buildings), "supply", F.col("free"), "lost")
    known = stg_buildings.select("building_id").distinct()
    none, nobody = F.array_repeat(F.lit(0).cast("long"), 16), F.lit(0).cast("long")
    changes = known.join(students, "building_id", "left").unionByName(students.where("building_id is null"))
    return changes.join(beds, "building_id", "left").select(
        "building_id", F.coalesce("displaced", none).alias("displaced"), F.coalesce("lost", none).alias("lost"),
        F.coalesce("all_displaced", nobody).alias("all_displaced"), F.coalesce("all_lost", nobody).alias("all_lost"))


def closure_impact(changes: DataFrame) -> DataFrame:
    """Per building, with only it closed: students displaced, free beds lost, and students without a suitable bed.

    ``changes`` comes from :func:`closure_changes`, best stored before, since it is
    read twice.  Waiting students and those placed only in the closed building
    need a bed; everyone else stays.  ``extra_unhoused`` is the number beyond
    those left without one when nothing closes.
    """
    totals = changes.select(F.posexplode(F.zip_with(
        "displaced", "lost", lambda students, beds: F.when(F.col("building_id").isNull(), students).otherwise(-beds)
    )).alias("kind", "n")).groupBy("kind").agg(F.sum("n").alias("n")).collect()
    open_ = F.lit([dict(map(tuple, totals)).get(k, 0) for k in KINDS]).cast("array<long>")
    added = F.zip_with("displaced", "lost", lambda students, beds: students + beds)
    after = changes.where("building_id is not null").select(
        "building_id", F.col("all_displaced").alias("displaced_students"), F.col("all_lost").alias("lost_free_beds"),
        F.greatest(unhoused(F.zip_with(open_, added, lambda before, more: before + more)), F.lit(0)).alias("unhoused"))
    return after.withColumn("extra_unhoused", F.col("unhoused") - F.greatest(unhoused(open_), F.lit(0)))
