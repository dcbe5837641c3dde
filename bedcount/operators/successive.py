"""What changes between successive full deliveries.

The source keeps no history: every day's delivery holds all four tables whole
and replaces the day before.  Comparing the days recovers when placements began
and ended, and which records came, went or changed.  Only complete days count:
each table has a file and no line is malformed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcount.functions import room_key
from bedcount.operators.staging import require_columns
from bedcount.sources import publish
from bedcount.sources.deliveries import day_of_file
from bedcount.sources.delivery import table_of
from bedcount.sources.loads import accepted_records, rejected_records, stage_records
from bedcount.sources.raw import RAW_SCHEMAS, RAW_TABLES
from bedcount.storage import run_concurrently

#: The columns that identify a record of each table across deliveries.
RECORD_KEYS = {
    "raw_buildings": ("building_id",),
    "raw_rooms": ("building_id", "room_number"),
    "raw_students": ("student_id",),
    "raw_assignments": ("student_id",),
}


def _counted(days: DataFrame, records: DataFrame) -> DataFrame:
    return records.withColumn("delivery_day", day_of_file(F.col("file_name"))).drop("file_name").join(days, "delivery_day")


def complete_days(spark: SparkSession, lines: DataFrame, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Parse all deliveries once, stored under ``root``.

    Returns the complete days, numbered from 1 (``delivery_day``, ``day_no``),
    and per table its typed rows on those days with both columns added.
    """
    version = publish.new_version()
    run_concurrently(*[(lambda t: lambda: stage_records(lines, t, root, version))(t) for t in RAW_TABLES])
    bad = reduce(DataFrame.unionByName, [rejected_records(spark, root, version, t) for t in RAW_TABLES])
    bad = bad.select(day_of_file(F.col("file_name")).alias("delivery_day")).distinct()
    present = lines.select("file_name").distinct().select(
        day_of_file(F.col("file_name")).alias("delivery_day"), table_of(F.col("file_name")).alias("table_name"))
    whole = present.where(F.col("table_name").isin(*RAW_TABLES)).groupBy("delivery_day").agg(
        F.count_distinct("table_name").alias("tables")).where(F.col("tables") == len(RAW_TABLES))
    # One row per calendar day, so the single window partition stays small.
    days = whole.join(bad, "delivery_day", "left_anti").select(
        "delivery_day", F.row_number().over(Window.orderBy("delivery_day")).alias("day_no"))
    days = publish.write_table(days, root, version, "complete_days")
    return days, {t: _counted(days, accepted_records(spark, root, version, t, "file_name")) for t in RAW_TABLES}


def placement_periods(days: DataFrame, assignments: DataFrame) -> DataFrame:
    """When each placement began and ended: a row per student, room and unbroken run of days.

    ``left_on`` is the first complete day without the placement, null while it
    lasts.  Returning to a room later starts a new row.
    """
    placed = require_columns(assignments, "student_id", "building_id", "room_number").groupBy(
        "student_id", room_key(F.col("building_id"), F.col("room_number")).alias("room_id"), "delivery_day", "day_no"
    ).agg(F.min("assigned_at").alias("assigned_at"))
    # Within a run, day number and rank grow together, so their difference names the run.
    rank = F.row_number().over(Window.partitionBy("student_id", "room_id").orderBy("day_no"))
    runs = placed.withColumn("run", F.col("day_no") - rank).groupBy("student_id", "room_id", "run").agg(
        F.min("delivery_day").alias("first_day"), (F.max("day_no") + 1).alias("day_no"),
        F.min("assigned_at").alias("assigned_at"))
    return runs.join(days.withColumnRenamed("delivery_day", "left_on"), "day_no", "left").select(
        "student_id", "room_id", "first_day", "left_on", "assigned_at")


def table_changes(days: DataFrame, table: str, records: DataFrame) -> DataFrame:
    """Records of ``table`` that each complete day adds, removes or changes against the one before.

    Every distinct value of a record's column becomes one row with the days that
    hold it; the days on which it appears or disappears are the changes.  So a
    record with very many rows spreads over tasks by its values.
    """
    keys = RECORD_KEYS[table]
    columns = [f.name for f in RAW_SCHEMAS[table].fields if f.name not in (*keys, "_ingested_at")]
    known = records.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    record_key = room_key(*map(F.col, keys)) if table == "raw_rooms" else F.col(keys[0]).cast("string")
    # Place 0 stands for the record itself.
    values = F.array(*[F.struct(F.lit(i).alias("place"), value.cast("string").alias("value"))
                       for i, value in enumerate([F.lit(None), *map(F.col, columns)])])
    held = known.select(record_key.alias("record_key"), "day_no", F.inline(values)).groupBy(
        "record_key", "place", "value").agg(F.collect_set("day_no").alias("held"))
    near = F.array_union("held", F.transform("held", lambda d: d + 1))
    edges = held.select("record_key", "place", "held", F.explode(near).alias("day_no")).where("day_no > 1").withColumn(
        "now", F.array_contains("held", F.col("day_no"))).where(
        F.col("now") != F.array_contains("held", F.col("day_no") - 1))
    whole = F.max(F.when(F.col("place") == 0, F.when(F.col("now"), "added").otherwise("removed")))
    places = F.array_sort(F.collect_set(F.when(F.col("place") > 0, F.col("place"))))
    changes = edges.groupBy("record_key", "day_no").agg(whole.alias("whole"), places.alias("places"))
    names = F.array(*map(F.lit, columns))
    changed = F.when(F.col("whole").isNull(), F.transform("places", lambda p: F.element_at(names, p)))
    return changes.join(days, "day_no").select(
        "delivery_day", F.lit(table).alias("table_name"), "record_key",
        F.coalesce("whole", F.lit("changed")).alias("change"),
        F.coalesce(changed, F.array().cast("array<string>")).alias("changed_columns"))


def delivery_changes(days: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The changes of all four tables, record by record."""
    return reduce(DataFrame.unionByName, [table_changes(days, t, tables[t]) for t in RAW_TABLES])
