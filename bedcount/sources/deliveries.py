"""Keeping every full delivery, day by day.

The source replaces all four tables every day.  Here each day's typed rows stay::

    <root>/versions/<version>/<table>/delivery_day=<day>/   what one load parsed
    <root>/_kept/v=<version>/                               the days it kept, written last

A day is kept only if it loads strictly.  Its newest kept version counts, so
keeping a day again replaces it and leaves all others alone, days can arrive in
any order, and a failed or stopped load changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcount.sources import publish
from bedcount.sources.delivery import table_of
from bedcount.sources.loads import parsed_table
from bedcount.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables
from bedcount.storage import run_concurrently

_PARTITIONS = [T.StructField("delivery_day", T.DateType()), T.StructField("well_formed", T.BooleanType())]


def day_of_file(file_name: Column) -> Column:
    """The delivery day of a file: the folder that holds the table's folder."""
    return F.regexp_extract(file_name, r"(?:^|/)([^/]+)/[^/]+/[^/]+$", 1).try_cast("date")


def _parsed(spark: SparkSession, root: str, version: str, table: str) -> DataFrame:
    schema = T.StructType(list(RAW_SCHEMAS[table].fields) + _PARTITIONS)
    return spark.read.schema(schema).parquet(publish.version_path(root, version, table))


def keep_deliveries(spark: SparkSession, lines: DataFrame, root: str) -> tuple[str, dict[dt.date, int]]:
    """Parse all delivered lines once and keep the days that load strictly.

    Returns the stored version and, per delivered day, its defects: malformed
    data lines plus tables without a file.  Days without any are kept.
    """
    version, day = publish.new_version(), day_of_file(F.col("file_name"))
    lines = lines.where(day.isNotNull())

    def store(table: str) -> None:
        columns = [f.name for f in RAW_SCHEMAS[table].fields]
        parsed_table(lines, table).select(*columns, day.alias("delivery_day"), "well_formed").write.mode(
            "errorifexists").partitionBy("delivery_day", "well_formed").parquet(publish.version_path(root, version, table))

    run_concurrently(*[(lambda t: lambda: store(t))(t) for t in RAW_TABLES])
    files = lines.select("file_name").distinct().select(day.alias("delivery_day"), table_of(F.col("file_name")).alias("table_name"))
    present = F.count_distinct(F.when(F.col("table_name").isin(*RAW_TABLES), F.col("table_name")))
    defects = {r[0]: len(RAW_TABLES) - r[1] for r in files.groupBy("delivery_day").agg(present).collect()}
    for table in RAW_TABLES:
        malformed = _parsed(spark, root, version, table).where(~F.col("well_formed")).groupBy("delivery_day").count()
        for found, n in malformed.collect():
            defects[found] += n
    kept = [(found,) for found, n in defects.items() if not n]
    spark.createDataFrame(kept, "delivery_day date").coalesce(1).write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/_kept/v={version}")
    return version, defects


def kept_days(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """Each kept day with the version that holds it, in date order."""
    try:
        days = spark.read.schema("delivery_day date, v string").parquet(f"{root.rstrip('/')}/_kept")
    except AnalysisException:
        return {}
    newest = days.where("delivery_day is not null").groupBy("delivery_day").agg(F.max("v")).orderBy("delivery_day")
    return {r[0]: r[1] for r in newest.collect()}


def raw_tables_of_day(spark: SparkSession, root: str, version: str, day: dt.date) -> RawTables:
    """The four raw tables of one kept day; other days' files are not read."""
    return RawTables(*(_parsed(spark, root, version, t).where(
        (F.col("delivery_day") == F.lit(day)) & F.col("well_formed")).drop("delivery_day", "well_formed") for t in RAW_TABLES))


def raw_tables_as_of(spark: SparkSession, root: str, date: dt.date) -> tuple[dt.date, RawTables] | None:
    """The latest kept day on or before ``date`` and its raw tables; None if there is none."""
    kept = {day: version for day, version in kept_days(spark, root).items() if day <= date}
    return (max(kept), raw_tables_of_day(spark, root, kept[max(kept)], max(kept))) if kept else None
