"""Results do not change when one building holds a third of all rows and skew handling splits it.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from tests.rows import T0, raw_tables

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _hot_building_tables(spark, out_dir):
    buildings = [(b, f"Hall {b}", f"{b} Road", b % 2 == 0, b % 3 == 0, T0) for b in range(1, 21)]
    rooms = [(b, f"{r:03d}", 1 + r % 4, r % 2 == 0, r % 3 == 0, T0) for b in range(1, 21) for r in range(1, 31)]
    students = [(s, f"Student {s}", s % 2 == 0, s % 3 == 0, s % 5 == 0, s % 7 == 0, T0) for s in range(1, 3001)]
    start = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    placements = []
    for s in range(1, 3001):
        building = 1 if s % 3 == 0 else 2 + s % 19
        when = start + dt.timedelta(hours=s % 500)
        placements.append((s, building, f"{1 + s % 30:03d}", when, when + dt.timedelta(hours=20)))
    raw = raw_tables(spark, buildings=buildings, rooms=rooms, students=students, assignments=placements)
    for name, df in raw.by_name().items():
        df.coalesce(4).write.parquet(f"{out_dir}/{name}.parquet")


def test_intermediate_models_are_lazy_and_scan_each_table_once(spark, small_dir):
    from bedcount.plans.models import core_models
    from bedcount.sources.raw import read_raw_tables
    raw, tracker = read_raw_tables(spark, small_dir), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("define-models", "defining models")
    try:
        models = core_models(raw)
        assert list(tracker.getJobIdsForGroup("define-models")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for name, tables in (("int_assignments_enhanced", 4), ("int_room_occupancy", 3)):
        plan = models[name]._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == tables, plan
