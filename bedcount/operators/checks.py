"""Data-quality checks.  Each returns the offending rows; no rows means the check passes.

The declared not-null, unique and relationship checks are given as tables
so that the quality suite and the single-check queries share them.  The
not-null checks of a model are fused into one aggregation, so the 42 of them
cost ten scans, not 42.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcount.functions import lacks_wanted_amenity
from bedcount.operators.intermediate import room_occupants

# Required (not-null) columns of each model.
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "stg_buildings": ("building_id",),
    "stg_rooms": ("room_id", "building_id", "num_beds"),
    "stg_students": ("student_id",),
    "stg_assignments": ("assignment_id", "student_id", "room_id"),
    "int_assignments_enhanced": ("assignment_id", "student_id", "student_name", "room_id",
                                 "building_id", "room_number", "num_beds", "building_name"),
    "int_room_occupancy": ("building_id", "building_name", "room_id", "room_number", "num_beds",
                           "current_occupancy", "available_beds"),
    "fct_building_availability": ("building_id", "building_name", "total_rooms", "total_beds",
                                  "total_students", "total_available_beds"),
    "fct_student_assignments": ("assignment_id", "student_id", "student_name", "room_id",
                                "building_id", "room_number", "num_beds", "building_name"),
    "fct_assignment_activity_daily": ("assignment_date", "assigned_students", "assignment_count"),
    "fct_assignments_daily": ("assignment_date", "assignments"),
}

# Declared unique key column of each model.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("stg_buildings", "building_id"),
    ("stg_rooms", "room_id"),
    ("stg_students", "student_id"),
    ("stg_assignments", "assignment_id"),
    ("int_assignments_enhanced", "assignment_id"),
    ("int_room_occupancy", "room_id"),
    ("fct_building_availability", "building_id"),
    ("fct_student_assignments", "assignment_id"),
    ("fct_assignment_activity_daily", "assignment_date"),
    ("fct_assignments_daily", "assignment_date"),
)

# Declared foreign keys: (child model, child column, parent model, parent column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("stg_rooms", "building_id", "stg_buildings", "building_id"),
    ("stg_assignments", "student_id", "stg_students", "student_id"),
    ("stg_assignments", "room_id", "stg_rooms", "room_id"),
)

# Column types the staging models must have (Spark simple type names).
TYPE_CONTRACT: tuple[tuple[str, str, str], ...] = (
    ("stg_assignments", "student_id", "bigint"),
    ("stg_assignments", "building_id", "bigint"),
    ("stg_assignments", "room_number", "string"),
    ("stg_assignments", "assigned_at", "timestamp"),
    ("stg_rooms", "building_id", "bigint"),
    ("stg_rooms", "room_number", "string"),
    ("stg_rooms", "num_beds", "bigint"),
    ("stg_rooms", "has_private_bathroom", "boolean"),
    ("stg_rooms", "has_kitchen", "boolean"),
    ("stg_students", "student_id", "bigint"),
    ("stg_buildings", "building_id", "bigint"),
)


def null_counts(model_name: str, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(model, column_name, null_rows) for ``columns`` of one model, in one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                      for c in columns])
    return counts.select(F.inline(pairs)).select(
        F.lit(model_name).alias("model"), "column_name", F.col("null_rows").cast("long")
    )


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    """Null counts of the 42 required columns; 0 means the column passes."""
    parts = [null_counts(name, models[name], cols) for name, cols in NOT_NULL_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


def per_value(df: DataFrame, column: str, *aggregates: Column) -> DataFrame:
    """``aggregates`` per value of ``column``.

    Assignment keys are hex digests, which do not compress, so they are shuffled as
    bytes of half their length.
    """
    if column != "assignment_id":
        return df.groupBy(column).agg(*aggregates)
    groups = df.groupBy(F.unhex(column).alias("_digest")).agg(*aggregates)
    return groups.withColumn(column, F.lower(F.hex("_digest"))).drop("_digest")


def repeated_values(model_name: str, df: DataFrame, column: str) -> DataFrame:
    """(model, column_name, repeated_value, occurrences) for non-null values seen twice or more."""
    return (
        per_value(df, column, F.count(F.lit(1)).alias("occurrences"))
        .where(F.col(column).isNotNull() & (F.col("occurrences") > 1))
        .select(
            F.lit(model_name).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("repeated_value"),
            "occurrences",
        )
    )


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of the ten declared unique keys."""
    parts = [repeated_values(m, models[m], c) for m, c in UNIQUE_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(child_model: str, child: DataFrame, child_column: str,
                parent: DataFrame, parent_column: str) -> DataFrame:
    """(relationship, child_value, child_rows) for child keys without a parent.

    Child keys are counted before the anti-join, so each key travels once.
    """
    counted = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("_key")).agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return counted.join(parents, "_key", "left_anti").select(
        F.lit(f"{child_model}.{child_column}").alias("relationship"),
        F.col("_key").cast("string").alias("child_value"),
        "child_rows",
    )


def check_relationships(models: dict[str, DataFrame]) -> DataFrame:
    """Child keys with no parent, for the three declared foreign keys."""
    parts = [orphan_keys(cm, models[cm], cc, models[pm], pc) for cm, cc, pm, pc in RELATIONSHIPS]
    return reduce(DataFrame.unionByName, parts)


def check_one_assignment_per_student(stg_assignments: DataFrame) -> DataFrame:
    """Students with more than one staged placement row (exact repeats count)."""
    return (
        stg_assignments.groupBy("student_id").agg(F.count(F.lit(1)).alias("assignment_count"))
        .where(F.col("assignment_count") > 1)
    )


def check_positive_capacity(stg_rooms: DataFrame) -> DataFrame:
    """Staged room rows with zero or negative beds; null beds pass."""
    return stg_rooms.where(F.col("num_beds") <= 0)


def check_capacity_not_exceeded(stg_rooms: DataFrame, stg_assignments: DataFrame,
                                occupants: DataFrame | None = None) -> DataFrame:
    """(room_id, num_beds, current_occupancy) where distinct occupants exceed the beds.

    Judged once per distinct bed count of a room; occupants are counted
    before the join, unless ``occupants`` holds what :func:`room_occupants`
    gave for the same placements.
    """
    if occupants is None:
        occupants = room_occupants(stg_assignments)
    versions = stg_rooms.select("room_id", "num_beds").repartition("room_id").distinct()
    counted = versions.join(occupants, "room_id", "left").select(
        "room_id", "num_beds",
        F.coalesce(F.col("current_occupancy"), F.lit(0)).cast("long").alias("current_occupancy"),
    )
    return counted.where(F.col("current_occupancy") > F.col("num_beds"))


def check_available_beds(int_room_occupancy: DataFrame) -> DataFrame:
    """Room occupancy rows with negative free beds."""
    return int_room_occupancy.where(F.col("available_beds") < 0)


def check_preferences_met(int_assignments_enhanced: DataFrame) -> DataFrame:
    """(assignment_id, student_id, room_id) of placements lacking a wanted amenity."""
    return int_assignments_enhanced.where(lacks_wanted_amenity()).select(
        "assignment_id", "student_id", "room_id"
    )


TYPE_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
])


def column_type_mismatches(models: dict[str, DataFrame | None]) -> list[tuple[str, str, str, str | None]]:
    """Contract entries whose column is missing or typed differently (schema only, no data read)."""
    out = []
    for table, column, expected in TYPE_CONTRACT:
        df = models.get(table)
        actual = None
        if df is not None:
            fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
            actual = fields.get(column)
        if actual != expected:
            out.append((table, column, expected, actual))
    return out


def check_column_types(spark: SparkSession, models: dict[str, DataFrame | None]) -> DataFrame:
    """(table_name, column_name, expected_type, actual_type) for missing or mistyped columns.

    A missing model reports all its contract entries with a null actual type;
    extra columns pass.
    """
    return spark.createDataFrame(column_type_mismatches(models), TYPE_REPORT_SCHEMA)
