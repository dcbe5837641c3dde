"""Setting aside the source rows that break the checks, and publishing the rest.

Rows are judged in the order of ``REASONS``, each on what the reasons before it
left.  Every row set aside is stored whole with its reason, beside the kept rows
of its table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcount.functions import amenity_mask, blank_to_null, room_key
from bedcount.functions.amenities import lacks_wanted_amenity
from bedcount.operators.proposals import seat
from bedcount.operators.reports import WANTS
from bedcount.plans.refresh import build_and_check
from bedcount.sources import publish
from bedcount.sources.loads import accepted_records
from bedcount.sources.raw import RAW_TABLES, RawTables

REASONS = ("incomplete", "superseded", "unknown", "unsuited", "overbooked")

ROOM = ("building_id", "room_number")

#: Parts in which a crowded room's placements are ranked first.
PARTS = 64


class ChecksFailedError(RuntimeError):
    """Checks still fail on the kept rows; nothing was published."""


def _missing(*columns: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def judged_by_key(rows: DataFrame, keys: tuple[str, ...], incomplete: Column) -> DataFrame:
    """Add ``reason`` to the rows that have a key: incomplete, superseded by a later row of the same key, or null.

    Every row is shuffled once, by its key: repeats are counted and the latest row is
    found where the key's rows lie.  The result is still dealt out by the key, so a join
    on it shuffles nothing.
    """
    columns = rows.columns
    times = [c for c in ("assigned_at", "_ingested_at") if c in columns]
    value = F.struct(*times, *[c for c in columns if c not in times])
    counted = rows.where(~_missing(*keys)).repartition(*keys).groupBy(*columns).agg(F.count("*").alias("_copies"))
    known = counted.withColumn("_incomplete", F.coalesce(incomplete, F.lit(False)))
    latest = F.max(F.when(~F.col("_incomplete"), value)).over(Window.partitionBy(*keys))
    each = known.withColumn("_is_latest", value.eqNullSafe(latest)).select(
        *columns, "_incomplete", "_is_latest", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    reason = F.when(F.col("_incomplete"), "incomplete").when(~F.col("_is_latest") | (F.col("_copy") > 1), "superseded")
    return each.select(*columns, reason.alias("reason"))


def without_key(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows that lack a key, all incomplete; however many they are, they are not brought together."""
    return rows.where(_missing(*keys)).withColumn("reason", F.lit("incomplete"))


def newest_complete(rows: DataFrame, keys: tuple[str, ...], incomplete: Column) -> DataFrame:
    """Add ``reason`` to all rows: incomplete, superseded by a later row of the same key, or null."""
    return judged_by_key(rows, keys, incomplete).unionByName(without_key(rows, keys))


def overbooked(placed: DataFrame) -> DataFrame:
    """Mark placements beyond their room's ``num_beds``; the earliest stay, then the lowest student_id.

    A placement that is too late within its part is too late in the whole room,
    so only the first few of each part are ranked together.
    """
    part = F.pmod(F.xxhash64("student_id"), F.lit(PARTS))
    order = [F.col("assigned_at").asc_nulls_last(), F.col("student_id")]
    first = placed.withColumn("_part", part).withColumn(
        "_late", F.row_number().over(Window.partitionBy(*ROOM, "_part").orderBy(*order)) > F.col("num_beds"))
    together = Window.partitionBy(*ROOM, "_late", F.when(F.col("_late"), F.col("_part"))).orderBy(*order)
    late = F.col("_late") | (F.row_number().over(together) > F.col("num_beds"))
    return first.withColumn("reason", F.when(late, "overbooked"))


def _store(judged: DataFrame, root: str, version: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Write a judged table in the layout of a load and return its kept rows and all rows."""
    path = publish.version_path(root, version, table)
    publish.new_table(judged.withColumn("well_formed", F.col("reason").isNull())).partitionBy("well_formed").parquet(path)
    spark = judged.sparkSession
    return accepted_records(spark, root, version, table), spark.read.schema(judged.schema).parquet(path)


def judge_alone(assignments: DataFrame, buildings: DataFrame, rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Add every reason that does not depend on who else is in the room, with the room's ``num_beds``.

    Students join first, while the rows are still dealt out by student.
    """
    judged = judged_by_key(assignments, ("student_id",), _missing(*ROOM) | (
        F.col("assigned_at").isNull() & F.col("_ingested_at").isNull()))
    wanted = students.select("student_id", *WANTS, F.lit(True).alias("_student_known"))
    offered = rooms.join(buildings.select("building_id", "has_ac", "has_dining"), "building_id").select(
        "building_id", "room_number", "num_beds", "has_ac", "has_dining", "has_kitchen",
        F.col("private_bathrooms").alias("has_private_bathroom"), F.lit(True).alias("_room_known"))
    reason = F.coalesce("reason", F.when(_missing("_room_known", "_student_known"), "unknown").when(
        lacks_wanted_amenity(), "unsuited"))
    return judged.join(wanted, "student_id", "left").join(offered, [*ROOM], "left").select(
        *assignments.columns, "num_beds", reason.alias("reason")).unionByName(
        without_key(assignments, ("student_id",)), allowMissingColumns=True)


def judge_assignments(assignments: DataFrame, buildings: DataFrame, rooms: DataFrame, students: DataFrame,
                      root: str, version: str) -> DataFrame:
    """Give every assignment its reason, the other tables being the kept rows, one per key."""
    columns = assignments.columns
    judged = publish.write_table(judge_alone(assignments, buildings, rooms, students), root, version,
                                 "_judged_assignments")
    return judged.where("reason is not null").select(*columns, "reason").unionByName(
        overbooked(judged.where("reason is null")).select(*columns, "reason"))


def repair(spark: SparkSession, raw: RawTables, root: str, version: str) -> tuple[RawTables, dict[str, DataFrame]]:
    """Judge every row of the four tables and store it with its reason.

    Returns the kept rows, and per table all rows with ``reason`` (null if kept).
    """
    no_name = blank_to_null(F.col("name")).isNull()
    buildings, all_buildings = _store(
        newest_complete(raw.buildings, ("building_id",), no_name), root, version, "raw_buildings")
    students, all_students = _store(
        newest_complete(raw.students, ("student_id",), no_name), root, version, "raw_students")
    judged = newest_complete(raw.rooms, ROOM, _missing("num_beds") | (F.col("num_beds") < 1))
    known = buildings.select("building_id", F.lit(True).alias("_known"))
    judged = judged.join(known, "building_id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_known").isNull(), "unknown"))).select(*raw.rooms.columns, "reason")
    rooms, all_rooms = _store(judged, root, version, "raw_rooms")
    assignments, all_assignments = _store(
        judge_assignments(raw.assignments, buildings, rooms, students, root, version), root, version, "raw_assignments")
    return RawTables(buildings, rooms, students, assignments), dict(
        zip(RAW_TABLES, (all_buildings, all_rooms, all_students, all_assignments)))


def repair_and_publish(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Publish the models built from all rows that pass, and count the rows per table and reason.

    Returns (table_name, reason, row_count), kept rows under the reason ``kept``.
    All checks run before the new version is published as one unit.
    """
    version = publish.new_version()
    kept, judged = repair(spark, raw, root, version)
    outcome, _ = build_and_check(spark, kept, root, version)
    if not outcome.published:
        raise ChecksFailedError(", ".join(outcome.failed_checks))
    publish.publish(spark, root, version)
    return reduce(DataFrame.unionByName, [
        rows.groupBy(F.coalesce("reason", F.lit("kept")).alias("reason")).agg(F.count("*").alias("row_count")).select(
            F.lit(table).alias("table_name"), "reason", "row_count") for table, rows in judged.items()])


def propose_moves(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """A suitable free room for as many students as possible whose placement breaks a rule.

    These are known students whose placement was set aside because its room is
    unknown, lacks an amenity they want, or has too few beds.  Returns
    (student_id, old_room_id, reason, new_room_id); the new room is null where
    none is left.  Placements that were kept stay where they are.
    """
    version = publish.new_version()
    kept, judged = repair(spark, raw, root, version)
    room = room_key(F.col("building_id"), F.col("room_number"))
    wants = kept.students.select("student_id", amenity_mask(*map(F.col, WANTS)).alias("demand"))
    movers = judged["raw_assignments"].where(F.col("reason").isin("unknown", "unsuited", "overbooked")).select(
        "student_id", room.alias("old_room_id"), "reason").join(wants, "student_id")
    # Stored, since they are counted, numbered and joined again.
    movers = publish.write_table(movers, root, version, "_movers")
    taken = kept.assignments.groupBy(room.alias("room_id")).agg(F.count("*").alias("taken"))
    free = F.col("num_beds") - F.coalesce("taken", F.lit(0))
    rooms = kept.rooms.join(kept.buildings.select("building_id", "has_ac", "has_dining"), "building_id").withColumn(
        "room_id", room).join(taken, "room_id", "left").where(free > 0).select("room_id", free.alias("free"), amenity_mask(
            *map(F.col, ("has_ac", "has_dining", "has_kitchen", "private_bathrooms"))).alias("supply"))
    seated = seat(movers.select("student_id", "demand"), rooms).withColumnRenamed("room_id", "new_room_id")
    return movers.join(seated, "student_id").select("student_id", "old_room_id", "reason", "new_room_id")
