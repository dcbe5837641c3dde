"""Replaying full deliveries day by day through the gated refresh.

Each day's files replace the day before.  A day is published only if it loads
strictly and passes every check; otherwise readers keep the last good day.  The
delivered text is parsed once for all days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.plans.names import name_raw_tables, name_tables, store_models
from bedcount.plans.refresh import Outcome, build_and_check
from bedcount.sources import publish
from bedcount.sources.deliveries import keep_deliveries, raw_tables_of_day
from bedcount.sources.loads import accepted_records
from bedcount.sources.raw import RAW_TABLES, RawTables, read_named_raw_tables
from bedcount.storage import run_concurrently

LOG_SCHEMA = "delivery_day date, outcome string, failed_checks array<string>, placements bigint, visible_day date"


@dataclass(frozen=True)
class DayResult:
    """One day's refresh: what kept it from loading, what was built and checked, and the day readers see after it."""

    day: dt.date
    defects: int
    outcome: Outcome
    visible: dt.date | None


def _store_loaded(spark: SparkSession, raw: RawTables, root: str, version: str) -> RawTables:
    """Store loaded raw tables beside the models of a version, in the layout of a load."""
    def store(table: str, df: DataFrame) -> None:
        df.withColumn("well_formed", F.lit(True)).write.mode("errorifexists").partitionBy("well_formed").parquet(
            publish.version_path(root, version, table))

    run_concurrently(*[(lambda t, df: lambda: store(t, df))(*item) for item in raw.by_name().items()])
    return RawTables(*(accepted_records(spark, root, version, t) for t in RAW_TABLES))


def refresh_day(spark: SparkSession, raw: RawTables, root: str, raw_namespace: str | None = None,
                model_namespace: str | None = None) -> Outcome:
    """Refresh from one day's loaded tables and publish if everything passes.

    With ``raw_namespace``, the loaded tables get names there and the models are
    built from what those names hold.  With ``model_namespace``, the ten models
    are stored whole and their names there move to them once they are published.
    """
    version = publish.new_version()
    raw = _store_loaded(spark, raw, root, version)
    if raw_namespace:
        name_raw_tables(spark, raw_namespace, root, version)
        raw = read_named_raw_tables(spark, raw_namespace)
    outcome, models = build_and_check(spark, raw, root, version)
    if outcome.published:
        stored = store_models(models, root, version) if model_namespace else {}
        publish.publish(spark, root, version)
        if model_namespace:
            name_tables(spark, model_namespace, version, stored)
    return outcome


def replay_days(spark: SparkSession, lines: DataFrame, root: str, raw_namespace: str | None = None,
                model_namespace: str | None = None) -> list[DayResult]:
    """Refresh from every delivered day in date order; a day with defects is refused."""
    kept = f"{root.rstrip('/')}/deliveries"
    version, defects = keep_deliveries(spark, lines, kept)
    results, visible = [], None
    for day, n in sorted(defects.items()):
        outcome = Outcome(False, {}, {})
        if not n:
            raw = raw_tables_of_day(spark, kept, version, day)
            outcome = refresh_day(spark, raw, root, raw_namespace, model_namespace)
        visible = day if outcome.published else visible
        results.append(DayResult(day, n, outcome, visible))
    return results


def replay_deliveries(spark: SparkSession, lines: DataFrame, root: str, raw_namespace: str | None = None,
                      model_namespace: str | None = None) -> DataFrame:
    """Refresh from every delivered day in order and log what became of each.

    A day is ``refused`` if a line is malformed or a table has no file,
    ``failed`` if a check fails, else ``published``.  ``visible_day`` is the day
    that readers see afterwards.  Replaying gives the same log and models.
    """
    log = []
    for result in replay_days(spark, lines, root, raw_namespace, model_namespace):
        o = result.outcome
        word = "published" if o.published else "failed" if o.loaded else "refused"
        log.append((result.day, word, o.failed_checks, o.row_counts.get("fct_student_assignments"), result.visible))
    return spark.createDataFrame(log, LOG_SCHEMA)
