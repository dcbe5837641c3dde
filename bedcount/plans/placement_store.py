"""The placement report, stored so that one building or a few days can be read alone.

Folders split the rows by a hash group of the building and by calendar week, and
rows are in order of building and time inside a file.  A reader that names
buildings or days skips the other folders, and the file statistics skip more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.functions import utc_date
from bedcount.operators.intermediate import ENHANCED_COLUMNS
from bedcount.operators.staging import with_placement_keys
from bedcount.sources import publish

TABLE = "placements"
#: Folders per week; a building's rows are all in one of them.
BUILDING_GROUPS = 16


def building_group(building_id: Column) -> Column:
    return F.pmod(F.xxhash64(building_id.cast("long")), F.lit(BUILDING_GROUPS)).cast("int")


def week_of(day: Column) -> Column:
    """The Monday of a day's week."""
    return F.date_sub(day, F.weekday(day))


def laid_out(placements: DataFrame) -> DataFrame:
    """The rows dealt to their folders, in the order in which files hold them.

    Rows travel without their two long keys, which are made again from the other columns.
    """
    folders = {"building_group": building_group(F.col("building_id")), "week": week_of(utc_date(F.col("assigned_at")))}
    short = placements.drop("room_id", "assignment_id").withColumns(folders)
    return with_placement_keys(short.hint("rebalance", *folders)).select(*ENHANCED_COLUMNS, *folders).sortWithinPartitions(
        *folders, "building_id", "assigned_at")


def store_placements(placements: DataFrame, root: str) -> DataFrame:
    """Store all rows of the placement report, replacing the table that readers see once it is whole.

    Adaptive execution deals a folder with very many rows to several tasks.
    """
    spark, version = placements.sparkSession, publish.new_version()
    publish.new_table(laid_out(placements)).partitionBy("building_group", "week").parquet(
        publish.version_path(root, version, TABLE))
    publish.publish(spark, root, version)
    return read_placements(spark, root)


def read_placements(spark: SparkSession, root: str, building_ids: Iterable[int] | None = None,
                    first_date: dt.date | None = None, last_date: dt.date | None = None) -> DataFrame:
    """The stored report, or only some buildings' rows, or those of a range of UTC days (undated rows left out)."""
    path = publish.version_path(root, publish.current_version(spark, root), TABLE)
    found = spark.read.parquet(path)
    if building_ids is not None:
        ids = [int(i) for i in building_ids]
        groups = {r[0] for r in spark.createDataFrame([(i,) for i in ids], "id long").select(building_group(F.col("id"))).collect()}
        found = found.where(F.col("building_group").isin(*groups) & F.col("building_id").isin(*ids))
    for date, is_first in ((first_date, True), (last_date, False)):
        if date is not None:
            week, edge = F.lit(date - dt.timedelta(date.weekday())), F.lit(date)
            day = utc_date(F.col("assigned_at"))
            found = found.where((F.col("week") >= week) & (day >= edge) if is_first else (F.col("week") <= week) & (day <= edge))
    return found.select(*ENHANCED_COLUMNS)


def placements_by_day(placements: DataFrame) -> DataFrame:
    """Placement rows and distinct students per building and UTC day; undated rows have a null day."""
    per_student = placements.groupBy("building_id", utc_date(F.col("assigned_at")).alias("assignment_date"), "student_id").agg(
        F.count("*").alias("_rows"))
    return per_student.groupBy("building_id", "assignment_date").agg(
        F.sum("_rows").alias("placements"), F.count("student_id").alias("students"))
