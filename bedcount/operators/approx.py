"""Approximate statistics for very large histories.

Distinct counts use HyperLogLog sketches that count small groups exactly and
deviate by under 1% beyond, and quantiles use Spark's
mergeable percentile digests; both aggregate partially on every partition
and merge small sketches, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedcount.functions import utc_date

SKETCH_BITS = 14
QUANTILE_ACCURACY = 100_000


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS))).cast("double")


def approx_distinct_students_daily(stg_assignments: DataFrame) -> DataFrame:
    """Per UTC placement day: estimated distinct students and assignment keys."""
    return (
        stg_assignments.where(F.col("assigned_at").isNotNull())
        .groupBy(utc_date(F.col("assigned_at")).alias("assignment_date"))
        .agg(
            _distinct("student_id").alias("approx_students"),
            _distinct("assignment_id").alias("approx_assignments"),
        )
    )


def approx_students_by_building(stg_assignments: DataFrame) -> DataFrame:
    """Per building of assignment: estimated distinct students, undated rows included."""
    return stg_assignments.groupBy("building_id").agg(
        _distinct("student_id").alias("approx_students"))


def approx_occupancy_rate_quantiles(occupancy: DataFrame) -> DataFrame:
    """Per building: rated rooms (exact) and approximate median and 90th percentile rate."""
    rated = occupancy.where(F.col("occupancy_rate").isNotNull())
    grouped = rated.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("rated_rooms"),
        F.percentile_approx("occupancy_rate", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return grouped.select("building_id", "rated_rooms",
                          F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_assignment_lag_quantiles(stg_assignments: DataFrame) -> DataFrame:
    """One row: rows with both instants and the 50th, 90th and 99th percentile lag in hours."""
    both = stg_assignments.where(F.col("assigned_at").isNotNull() & F.col("_ingested_at").isNotNull())
    lag_hours = (F.unix_micros(F.col("_ingested_at")) - F.unix_micros(F.col("assigned_at"))) / F.lit(3_600_000_000.0)
    out = both.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx(lag_hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return out.select("row_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))
