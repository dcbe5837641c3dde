"""Merging a partial delivery into the raw tables.

A partial delivery replaces the records it names and leaves all others.  The
four merged tables and the malformed lines are stored as one new version, so a
merge that fails or stops leaves the tables of the last one whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bedcount.sources import publish
from bedcount.sources.loads import accepted_records, rejected_records, stage_records
from bedcount.sources.raw import RAW_TABLES, RawTables
from bedcount.storage import run_concurrently

#: The columns by which a delivered record replaces existing rows.
MERGE_KEYS = {
    "raw_buildings": ("building_id",),
    "raw_rooms": ("building_id", "room_number"),
    "raw_students": ("student_id",),
    "raw_assignments": ("student_id", "building_id", "room_number", "assigned_at"),
}


def merge_rows(existing: DataFrame, delivered: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Existing rows whose key is not delivered, and every distinct delivered row; null keys are equal."""
    replaced = delivered.select(*[delivered[k].alias(f"_{k}") for k in keys]).distinct()
    same = reduce(lambda a, b: a & b, [existing[k].eqNullSafe(replaced[f"_{k}"]) for k in keys])
    return existing.join(replaced, same, "left_anti").unionByName(delivered.distinct())


def merge_delivery(spark: SparkSession, raw: RawTables, lines: DataFrame, root: str) -> RawTables:
    """Merge the well-formed lines of a delivery into ``raw`` and publish the result under ``root``.

    Malformed lines go to the version's ``quarantine`` table with their file
    name and line number.  Merging the same delivery again gives the same tables.
    """
    staged, version = publish.new_version(), publish.new_version()
    existing = raw.by_name()

    def merge(table: str) -> DataFrame:
        stage_records(lines, table, root, staged)
        delivered = accepted_records(spark, root, staged, table)
        return publish.write_table(merge_rows(existing[table], delivered, MERGE_KEYS[table]), root, version, table)

    merged = run_concurrently(*[(lambda t: lambda: merge(t))(t) for t in RAW_TABLES])
    rejected = reduce(DataFrame.unionByName, [rejected_records(spark, root, staged, t) for t in RAW_TABLES])
    publish.write_table(rejected, root, version, "quarantine")
    publish.publish(spark, root, version)
    return RawTables(*merged)
