"""Alerts when a load or a data check starts to fail, and when it passes again.

Every run stores what it judged: a row per day and condition with its failures.
The newest judgement of a day counts.  Alerts are the days on which a condition
changes, worked out from all judgements so far, so running a day again raises
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcount.plans.replay import DayResult, replay_days
from bedcount.sources import publish

STRICT_LOAD = "strict_load"
JUDGED = "delivery_day date, condition string, failures long"


def judged_conditions(results: list[DayResult]) -> list[tuple]:
    """(day, condition, failures): the strict load of every day, and the checks of days that load."""
    rows = [(r.day, STRICT_LOAD, r.defects) for r in results]
    return rows + [(r.day, name, n) for r in results for name, n in r.outcome.failures.items()]


def changed_conditions(judged: DataFrame) -> DataFrame:
    """One row per day on which a condition's state differs from its last judged day.

    Before it is first judged, a condition counts as passing.  ``alert`` is
    ``raised`` or ``cleared``; ``failing_since`` is the day on which the failure
    was raised.  A condition has one row a day, so the windows stay small.
    """
    days, fails = Window.partitionBy("condition").orderBy("delivery_day"), F.col("failures") > 0
    changes = judged.withColumn("before", F.lag(fails, 1, False).over(days)).where(fails != F.col("before"))
    # States alternate, so the change before a clearing is the day it was raised.
    since = F.when(fails, F.col("delivery_day")).otherwise(F.lag("delivery_day").over(days))
    return changes.select("delivery_day", "condition", F.when(fails, "raised").otherwise("cleared").alias("alert"),
                          "failures", since.alias("failing_since"))


def store_judged(spark: SparkSession, judged: DataFrame, root: str) -> DataFrame:
    """Add a run's judgements to those stored under ``root`` and return the newest of each day."""
    version = publish.new_version()
    judged.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/judged/v={version}")
    every = spark.read.schema(JUDGED + ", v string").parquet(f"{root.rstrip('/')}/judged")
    newest = every.groupBy("delivery_day").agg(F.max("v").alias("v"))
    return every.join(newest, ["delivery_day", "v"]).select("delivery_day", "condition", "failures")


def quality_alerts(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Run the refresh over every delivered day and return all alerts up to now, stored under ``root``."""
    judged = spark.createDataFrame(judged_conditions(replay_days(spark, lines, root)), JUDGED)
    alerts = changed_conditions(store_judged(spark, judged, f"{root.rstrip('/')}/alerts"))
    stored, version = f"{root.rstrip('/')}/alerts", publish.new_version()
    written = publish.write_table(alerts, stored, version, "alerts")
    publish.publish(spark, stored, version)
    return written
