"""A dated history of building availability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.operators.marts import AVAILABILITY_COLUMNS
from bedcount.storage import new_version_id


def store_snapshot(availability: DataFrame, history_path: str, snapshot_date: dt.date | str) -> None:
    """Store ``availability`` as the snapshot of ``snapshot_date``.

    The history is partitioned by snapshot date, and every run writes its
    own folder inside that date (``snapshot_date=D/run=<version>``); readers
    take the newest finished run of each date.  A marker, written last, tells a
    finished run.  So a rerun of a date replaces only that date, other dates are
    untouched, a run that stops midway leaves the history as it was, and nothing
    is ever deleted.
    """
    day = dt.date.fromisoformat(str(snapshot_date))
    root, run = history_path.rstrip("/"), new_version_id()
    path = f"{root}/snapshot_date={day.isoformat()}/run={run}"
    availability.select(*AVAILABILITY_COLUMNS).write.mode("errorifexists").parquet(path)
    marker = availability.sparkSession.range(1).select(F.lit(path[len(root):]).alias("path"), F.lit(day.isoformat()).alias("day"))
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_finished/v={run}")


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The whole history table, snapshot date first: the newest finished run of every date."""
    root = history_path.rstrip("/")
    # One row per stored date, so the list of folders is bounded by the calendar.
    newest = spark.read.parquet(f"{root}/_finished").groupBy("day").agg(F.max_by("path", "v").alias("path")).collect()
    current = spark.read.option("basePath", root).parquet(*(root + r["path"] for r in newest))
    return current.select(F.col("snapshot_date").cast("date").alias("snapshot_date"), *AVAILABILITY_COLUMNS)
