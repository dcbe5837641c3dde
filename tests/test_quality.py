"""The quality suite: all 61 checks, selection, and stopping at the first failure."""

from __future__ import annotations

from bedcount.plans.models import all_models
from bedcount.plans.quality import quality_report, suite
from tests.rows import T0, raw_tables, ts


def _clean(spark):
    return raw_tables(
        spark,
        buildings=[(1, "Elm Hall", "1 Elm Road", True, True, T0), (2, "Oak Hall", "2 Oak Road", False, True, T0)],
        rooms=[(1, "101", 2, True, True, T0), (1, "102", 1, False, True, T0), (2, "201", 3, False, False, T0)],
        students=[(10, "Ana Test", True, True, True, True, T0), (11, "Bo Test", False, True, False, False, T0),
                  (12, "Cy Test", None, None, None, None, T0)],
        assignments=[(10, 1, "101", ts("2026-08-20 10:00:00"), T0), (11, 2, "201", ts("2026-08-21 10:00:00"), T0),
                     (12, 1, "102", ts("2026-08-21 11:00:00.5"), T0)],
    )


def test_suite_has_61_checks():
    names = [c for u in suite() for c in u.checks]
    assert len(names) == 61 and len({n for n, _ in names}) == 61


def test_clean_data_passes_everything(spark):
    report = quality_report(spark, all_models(_clean(spark))).collect()
    assert len(report) == 61
    assert all(r["passed"] for r in report), [r for r in report if not r["passed"]]


def test_dirty_data_fails_and_fail_fast_stops(spark, small_dir):
    from bedcount.sources.raw import read_raw_tables
    models = all_models(read_raw_tables(spark, small_dir))
    full = quality_report(spark, models).collect()
    failing = [r["check_name"] for r in full if not r["passed"]]
    assert failing
    fast = quality_report(spark, models, fail_fast=True).collect()
    assert not fast[-1]["passed"] and all(r["passed"] for r in fast[:-1])
    order = [n for u in suite() for n, _ in u.checks]
    assert fast[-1]["check_name"] == next(n for n in order if n in failing)


def test_selection_by_model_and_tag(spark):
    models = all_models(_clean(spark))
    by_model = quality_report(spark, models, select_models=["stg_rooms"]).collect()
    assert {r["model"] for r in by_model} == {"stg_rooms"}
    assert len(by_model) == 3 + 1 + 1 + 2  # not-null, unique, relationship, capacity checks
    tagged = quality_report(spark, models, tag="type_validation").collect()
    assert [r["check_name"] for r in tagged] == ["staging_column_types"]
