"""The four raw snapshots and how to read them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_buildings": T.StructType([
        T.StructField("building_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("has_ac", T.BooleanType()),
        T.StructField("has_dining", T.BooleanType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]),
    "raw_rooms": T.StructType([
        T.StructField("building_id", T.LongType()),
        T.StructField("room_number", T.StringType()),
        T.StructField("num_beds", T.LongType()),
        T.StructField("private_bathrooms", T.BooleanType()),
        T.StructField("has_kitchen", T.BooleanType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]),
    "raw_students": T.StructType([
        T.StructField("student_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("wants_ac", T.BooleanType()),
        T.StructField("wants_dining", T.BooleanType()),
        T.StructField("wants_kitchen", T.BooleanType()),
        T.StructField("wants_private_bathroom", T.BooleanType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]),
    "raw_assignments": T.StructType([
        T.StructField("student_id", T.LongType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("room_number", T.StringType()),
        T.StructField("assigned_at", T.TimestampType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


@dataclass(frozen=True)
class RawTables:
    """The four raw snapshots of one load."""

    buildings: DataFrame
    rooms: DataFrame
    students: DataFrame
    assignments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "raw_buildings": self.buildings,
            "raw_rooms": self.rooms,
            "raw_students": self.students,
            "raw_assignments": self.assignments,
        }


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw snapshot ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read all four raw snapshots from one folder."""
    return RawTables(*(read_raw(spark, data_dir, name) for name in RAW_TABLES))


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV text as (file_name, line_no, line) rows."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/landing_lines.parquet").select(
        "file_name", "line_no", "line"
    )


def read_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV text of successive full deliveries as (file_name, line_no, line) rows."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/daily_deliveries.parquet").select(
        "file_name", "line_no", "line"
    )


def read_named_raw_tables(spark: SparkSession, namespace: str) -> RawTables:
    """The four raw snapshots by name from a catalog namespace."""
    return RawTables(*(spark.table(f"{namespace}.{name}") for name in RAW_TABLES))
