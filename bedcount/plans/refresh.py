"""The gated daily refresh.

Order: strict load of the four raw tables, core layers, the column-type gate,
marts, then all 61 checks.  Any failure stops the later steps, and only a run
in which everything passed is published, as one unit, so readers always see
one complete, checked version; the models' names move to it only then.  A rerun
builds a fresh version from the same files and gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bedcount.operators.checks import column_type_mismatches
from bedcount.plans.layers import (
    build_core_layers,
    build_mart_layers,
    core_row_counts,
    expose,
    mart_row_counts,
    read_version_models,
)
from bedcount.plans.quality import quality_report
from bedcount.sources import publish
from bedcount.sources.loads import (
    DELIVERY_PATTERN,
    accepted_records,
    numbered_lines,
    rejected_records,
    stage_records,
)
from bedcount.sources.raw import RAW_TABLES, RawTables
from bedcount.storage import run_concurrently

REFRESH_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published", T.BooleanType()),
])


@dataclass(frozen=True)
class Outcome:
    """What one refresh did: rows per built model, and failures per check that ran."""

    loaded: bool
    row_counts: dict[str, int]
    failures: dict[str, int]

    @property
    def failed_checks(self) -> list[str]:
        return sorted(name for name, n in self.failures.items() if n)

    @property
    def published(self) -> bool:
        return self.loaded and not self.failed_checks


def load_lines(spark: SparkSession, lines: DataFrame, root: str, version: str) -> RawTables | None:
    """Strictly load the four raw tables from numbered lines; None if any line is malformed."""
    run_concurrently(*[(lambda t: lambda: stage_records(lines, t, root, version))(t) for t in RAW_TABLES])
    rejected = [rejected_records(spark, root, version, t).select("line_no") for t in RAW_TABLES]
    if reduce(DataFrame.unionByName, rejected).limit(1).count():
        return None
    return RawTables(*(accepted_records(spark, root, version, t) for t in RAW_TABLES))


def _load_all(spark: SparkSession, base: str, root: str, version: str,
              pattern: str) -> RawTables | None:
    return load_lines(spark, numbered_lines(spark, base, pattern, root, version), root, version)


def build_and_check(spark: SparkSession, raw: RawTables, root: str, version: str) -> tuple[Outcome, dict[str, DataFrame]]:
    """Build all models from ``raw`` as an unpublished version and run all checks on them."""
    core = build_core_layers(raw, root, version, register=False, for_checks=True)
    mismatches = column_type_mismatches(core)
    if mismatches:
        counts = {r["model"]: r["row_count"] for r in core_row_counts(core).collect()}
        return Outcome(True, counts, {"staging_column_types": len(mismatches)}), core
    marts = build_mart_layers(core, register=False)
    report = quality_report(spark, {**core, **marts})
    core_counts, mart_counts, checked = run_concurrently(
        lambda: core_row_counts(core).collect(),
        lambda: mart_row_counts(marts).collect(),
        lambda: report.select("check_name", "failures").collect(),
    )
    counts = {r["model"]: r["row_count"] for r in core_counts + mart_counts}
    return Outcome(True, counts, {r["check_name"]: r["failures"] for r in checked}), {**core, **marts}


def gated_refresh(spark: SparkSession, base: str, root: str,
                  pattern: str = DELIVERY_PATTERN.format(table="*")) -> DataFrame:
    """Run the refresh from the CSV delivery under ``base`` into ``root``.

    Returns one row per built model: (model, row_count, published).  Nothing
    is returned for layers that were not reached; ``published`` is true on
    every row only when all steps and checks passed.
    """
    version = publish.new_version()
    raw = _load_all(spark, base, root, version, pattern)
    if raw is None:
        return spark.createDataFrame([], REFRESH_SCHEMA)
    outcome, _ = build_and_check(spark, raw, root, version)
    if outcome.published:
        publish.publish(spark, root, version)
        expose(read_version_models(spark, root, version))
    return spark.createDataFrame([(m, c, outcome.published) for m, c in outcome.row_counts.items()], REFRESH_SCHEMA)


def published_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The ten models of the currently published refresh."""
    version = publish.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no refresh is published under {root}")
    return read_version_models(spark, root, version)
