"""The quality suite: the project's 61 checks, reported one row per check.

Checks are grouped into units that share one scan (all not-null checks of a
model are one aggregation).  Without fail-fast the whole report is one lazy
DataFrame, a union of one-row aggregates, so Spark runs the scans together
and only counts reach the driver.  With fail-fast the units run in order and
the report stops at the first failing check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcount.operators import checks
from bedcount.plans.models import ROOM_OCCUPANTS

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])

TYPE_VALIDATION_TAG = "type_validation"


@dataclass(frozen=True)
class CheckUnit:
    """Checks evaluated together: ``build`` returns (check_name, model, failures) rows."""

    checks: tuple[tuple[str, str], ...]  # (check_name, model) in report order
    build: Callable[[SparkSession, dict[str, DataFrame]], DataFrame]
    tags: frozenset[str] = field(default_factory=frozenset)


def _row(name: str, model: str, failures: DataFrame) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("check_name"), F.lit(model).alias("model"), F.col("failures").cast("long")
    )


def _not_null_unit(model: str, columns: tuple[str, ...]) -> CheckUnit:
    names = tuple((f"not_null:{model}.{c}", model) for c in columns)

    def build(spark, models):
        counts = checks.null_counts(model, models[model], columns)
        return counts.select(
            F.concat(F.lit("not_null:"), F.col("model"), F.lit("."), F.col("column_name")).alias("check_name"),
            "model", F.col("null_rows").alias("failures"),
        )

    return CheckUnit(names, build)


def _model_unit(model: str, columns: tuple[str, ...], key: str) -> CheckUnit:
    """Not-null and unique checks of one model from a single grouping by its key.

    Null counts are summed over the key groups, so the model is read once
    for both kinds of check; partial aggregation keeps a hot key cheap.
    """
    names = tuple((f"not_null:{model}.{c}", model) for c in columns) + ((f"unique:{model}.{key}", model),)

    def build(spark, models):
        groups = checks.per_value(
            models[model], key, F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)])
        totals = groups.agg(
            *[F.sum(f"_null_{i}").alias(f"_null_{i}") for i in range(len(columns))],
            F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("_repeated"))
        pairs = [F.struct(F.lit(f"not_null:{model}.{c}").alias("check_name"),
                          F.coalesce(F.col(f"_null_{i}"), F.lit(0)).cast("long").alias("failures"))
                 for i, c in enumerate(columns)]
        pairs.append(F.struct(F.lit(f"unique:{model}.{key}").alias("check_name"),
                              F.col("_repeated").cast("long").alias("failures")))
        return totals.select(F.inline(F.array(*pairs))).select(
            "check_name", F.lit(model).alias("model"), "failures")

    return CheckUnit(names, build)


def _unique_unit(model: str, column: str) -> CheckUnit:
    name = f"unique:{model}.{column}"
    return CheckUnit(((name, model),), lambda spark, m: _row(name, model, checks.repeated_values(model, m[model], column)))


def _relationship_unit(child: str, column: str, parent: str, parent_column: str) -> CheckUnit:
    name = f"relationships:{child}.{column}"

    def build(spark, models):
        orphans = checks.orphan_keys(child, models[child], column, models[parent], parent_column)
        return orphans.agg(F.sum("child_rows").alias("failures")).select(
            F.lit(name).alias("check_name"), F.lit(child).alias("model"),
            F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
        )

    return CheckUnit(((name, child),), build)


def _column_types(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    failures = len(checks.column_type_mismatches(models))
    return spark.range(1).select(
        F.lit("staging_column_types").alias("check_name"), F.lit("staging").alias("model"),
        F.lit(failures).cast("long").alias("failures"),
    )


def suite() -> list[CheckUnit]:
    """All 61 checks in report order: per model its not-null and unique checks, then the rest."""
    unique = dict(checks.UNIQUE_COLUMNS)
    units = [_model_unit(m, cols, unique[m]) if m in unique else _not_null_unit(m, cols)
             for m, cols in checks.NOT_NULL_COLUMNS.items()]
    units += [_unique_unit(m, c) for m, c in checks.UNIQUE_COLUMNS if m not in checks.NOT_NULL_COLUMNS]
    units += [_relationship_unit(*rel) for rel in checks.RELATIONSHIPS]
    named = [
        ("one_assignment_per_student", "stg_assignments",
         lambda s, m: checks.check_one_assignment_per_student(m["stg_assignments"])),
        ("positive_room_capacity", "stg_rooms",
         lambda s, m: checks.check_positive_capacity(m["stg_rooms"])),
        ("room_capacity_not_exceeded", "stg_rooms",
         lambda s, m: checks.check_capacity_not_exceeded(m["stg_rooms"], m["stg_assignments"], m.get(ROOM_OCCUPANTS))),
        ("available_beds_non_negative", "int_room_occupancy",
         lambda s, m: checks.check_available_beds(m["int_room_occupancy"])),
        ("assignment_preferences_met", "int_assignments_enhanced",
         lambda s, m: checks.check_preferences_met(m["int_assignments_enhanced"])),
    ]
    for name, model, failing in named:
        units.append(CheckUnit(((name, model),),
                               (lambda n, md, f: lambda s, m: _row(n, md, f(s, m)))(name, model, failing)))
    units.append(CheckUnit((("staging_column_types", "staging"),), _column_types,
                           frozenset({TYPE_VALIDATION_TAG})))
    return units


def select_units(units: Iterable[CheckUnit], models: Iterable[str] | None = None,
                 tag: str | None = None) -> list[CheckUnit]:
    """Keep the checks on the given models and/or carrying ``tag``; a unit is split if needed."""
    wanted = set(models) if models is not None else None
    out = []
    for unit in units:
        if tag is not None and tag not in unit.tags:
            continue
        keep = tuple(c for c in unit.checks if wanted is None or c[1] in wanted)
        if not keep:
            continue
        if keep == unit.checks:
            out.append(unit)
        else:
            names = [c[0] for c in keep]
            out.append(CheckUnit(keep, (lambda u, ns: lambda s, m: u.build(s, m).where(F.col("check_name").isin(ns)))(unit, names), unit.tags))
    return out


def _finish(df: DataFrame) -> DataFrame:
    return df.select("check_name", "model", "failures", (F.col("failures") == 0).alias("passed"))


def quality_report(spark: SparkSession, models: dict[str, DataFrame], *,
                   select_models: Iterable[str] | None = None, tag: str | None = None,
                   fail_fast: bool = False) -> DataFrame:
    """One row per selected check: (check_name, model, failures, passed).

    ``select_models`` keeps checks on those models, ``tag`` keeps checks
    carrying the tag (``type_validation``).  With ``fail_fast`` the checks run
    in order and the report ends with the first failing check.
    """
    units = select_units(suite(), select_models, tag)
    if not units:
        return spark.createDataFrame([], REPORT_SCHEMA)
    if not fail_fast:
        return _finish(reduce(DataFrame.unionByName, [u.build(spark, models) for u in units]))
    done: list[tuple] = []
    for unit in units:
        rows = {r["check_name"]: r["failures"] for r in unit.build(spark, models).collect()}
        for name, model in unit.checks:
            failures = int(rows.get(name, 0))
            done.append((name, model, failures, failures == 0))
            if failures:
                return spark.createDataFrame(done, REPORT_SCHEMA)
    return spark.createDataFrame(done, REPORT_SCHEMA)
