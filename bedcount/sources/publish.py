"""Versioned table sets published as one unit.

A set of tables lives under a root folder::

    <root>/versions/<version>/<table>/      data of one version, written once
    <root>/_published/v=<version>/          a one-row marker, written last

Readers take the newest marker, so a version becomes visible only after every
table of it is complete, all tables switch together, and a failed or stopped
run leaves the previously published version in place.  A rerun writes a new
version instead of touching an old one.  Only Spark's own writers are used,
so this works on any file system Spark can write to.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from bedcount.storage import new_version_id


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{table}"


def new_version() -> str:
    """A new, time-ordered version name."""
    return new_version_id()


def new_table(df: DataFrame) -> DataFrameWriter:
    """A writer of new parquet files, never over existing data.

    Zstandard halves the hashed keys, which faster codecs leave at full length.
    """
    return df.write.mode("errorifexists").option("compression", "zstd")


def write_table(df: DataFrame, root: str, version: str, table: str) -> DataFrame:
    """Write ``df`` as ``table`` of a new, unpublished version (never over existing data) and read it back."""
    path = version_path(root, version, table)
    new_table(df).parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one by writing its marker (the last step of a run)."""
    marker = spark.range(1).select(
        F.lit(version).alias("version"), F.current_timestamp().alias("published_at")
    )
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/_published/v={version}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``, or None if nothing is published."""
    try:
        markers = spark.read.parquet(f"{root.rstrip('/')}/_published")
    except AnalysisException:
        return None
    row = markers.agg(F.max("version").alias("version")).first()
    return row["version"] if row else None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``table`` of the currently published version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return spark.read.parquet(version_path(root, version, table))
