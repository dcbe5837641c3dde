"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bedcount import jobs


def test_distinct_estimates_within_five_percent(spark, odd_dir):
    exact = {r[0]: (r[1], r[2]) for r in jobs.fct_assignment_activity_daily(spark, odd_dir).collect()}
    approx = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_students_daily(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for day, (s, a) in exact.items():
        assert abs(approx[day][0] - s) <= 0.05 * s and abs(approx[day][1] - a) <= 0.05 * a
    exact_b = {r[0]: r[1] for r in jobs.students_by_building(spark, odd_dir).collect()}
    approx_b = {r[0]: r[1] for r in jobs.approx_students_by_building(spark, odd_dir).collect()}
    assert set(exact_b) == set(approx_b)
    assert all(abs(approx_b[k] - v) <= 0.05 * v for k, v in exact_b.items())


def _rank_ok(values, q, got, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= max(1, slack * n) for r in ranks)


def test_rate_quantiles_by_rank(spark, odd_dir):
    occ = jobs.int_room_occupancy(spark, odd_dir).where(F.col("occupancy_rate").isNotNull())
    groups = {}
    for r in occ.select("building_id", "occupancy_rate").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_occupancy_rate_quantiles(spark, odd_dir).collect():
        values = groups[r["building_id"]]
        assert r["rated_rooms"] == len(values)
        assert _rank_ok(values, 0.5, r["p50"], 0.01) and _rank_ok(values, 0.9, r["p90"], 0.01)


def test_lag_quantiles_by_rank(spark, odd_dir):
    staged = jobs.stg_assignments(spark, odd_dir).where("assigned_at is not null and _ingested_at is not null")
    lags = [r[0] for r in staged.select(
        ((F.unix_micros("_ingested_at") - F.unix_micros("assigned_at")) / 3.6e9)).collect()]
    row = jobs.approx_assignment_lag_quantiles(spark, odd_dir).first()
    assert row["row_count"] == len(lags)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert _rank_ok(lags, q, row[col], 0.001)
