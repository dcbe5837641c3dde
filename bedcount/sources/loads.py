"""Loading CSV deliveries into the raw tables.

``load_raw_table`` is the strict load: one malformed record fails the whole
load and the published table stays as it was.  ``quarantine_load`` keeps
every well-formed record and sets malformed lines aside with their file name
and line number.  Both number the delivery's lines once and store them in the
run's version folder, so the later passes read a fixed, numbered copy instead
of re-reading and re-numbering the text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcount.sources import publish
from bedcount.sources.delivery import data_lines, parse_records, read_delivery_lines, table_of
from bedcount.sources.raw import RAW_SCHEMAS, RAW_TABLES
from bedcount.storage import run_concurrently

DELIVERY_PATTERN = "landing/*/{table}/*.csv"


class MalformedDeliveryError(ValueError):
    """A strict load met records that do not parse; nothing was loaded."""

    def __init__(self, table: str, examples: list[tuple[str, int]]):
        self.table = table
        self.examples = examples
        shown = ", ".join(f"{f}:{n}" for f, n in examples)
        super().__init__(f"{table}: malformed records, e.g. {shown}")


def numbered_lines(spark: SparkSession, base: str, pattern: str, root: str, version: str) -> DataFrame:
    """Number the delivery's lines once and keep them, partitioned by table, in the run's version.

    Each table's parse then reads only its own partition.
    """
    lines = read_delivery_lines(spark, base, pattern).withColumn("table_name", table_of(F.col("file_name")))
    path = publish.version_path(root, version, "_delivery_lines")
    publish.new_table(lines).partitionBy("table_name").parquet(path)
    return spark.read.schema("file_name string, line_no long, line string, table_name string").parquet(path)


def parsed_table(lines: DataFrame, table: str) -> DataFrame:
    return parse_records(data_lines(lines, table), table)


def _judged_schema(table: str) -> T.StructType:
    return T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
         T.StructField("line", T.StringType())]
        + list(RAW_SCHEMAS[table].fields)
        + [T.StructField("well_formed", T.BooleanType())]
    )


def stage_records(lines: DataFrame, table: str, root: str, version: str) -> None:
    """Parse ``table``'s lines once and store them split by verdict.

    Each record keeps its file name and line number; the original text is
    kept only for malformed lines.  Later steps read the stored verdicts
    instead of parsing again: the strict load checks that the malformed part
    is empty, the quarantine load reads both parts.
    """
    judged = parsed_table(lines, table)
    columns = [f.name for f in RAW_SCHEMAS[table].fields]
    out = judged.select("file_name", "line_no", F.when(~F.col("well_formed"), F.col("line")).alias("line"),
                        *columns, "well_formed")
    publish.new_table(out).partitionBy("well_formed").parquet(publish.version_path(root, version, table))


def _staged(spark: SparkSession, root: str, version: str, table: str) -> DataFrame:
    return spark.read.schema(_judged_schema(table)).parquet(publish.version_path(root, version, table))


def accepted_path(root: str, version: str, table: str) -> str:
    """Where the well-formed records staged for ``table`` lie; absent if there are none."""
    return publish.version_path(root, version, table) + "/well_formed=true"


def rejected_records(spark: SparkSession, root: str, version: str, table: str) -> DataFrame:
    """(file_name, line_no, line) of the malformed lines staged for ``table``."""
    return _staged(spark, root, version, table).where(~F.col("well_formed")).select("file_name", "line_no", "line")


def accepted_records(spark: SparkSession, root: str, version: str, table: str, *origin: str) -> DataFrame:
    """The typed rows of the well-formed lines staged for ``table``.

    ``origin`` adds ``file_name`` or ``line_no``.
    """
    columns = [*origin, *(f.name for f in RAW_SCHEMAS[table].fields)]
    return _staged(spark, root, version, table).where(F.col("well_formed")).select(*columns)


def read_loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``table`` as last published under ``root`` by a load."""
    version = publish.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return accepted_records(spark, root, version, table)


def load_raw_table(spark: SparkSession, base: str, table: str, root: str,
                   pattern: str | None = None) -> DataFrame:
    """Strictly load ``table`` from the CSV files under ``base`` and publish it under ``root``.

    Files are ``base/landing/<day>/<table>/*.csv`` unless ``pattern`` says
    otherwise.  Every record must be well-formed; otherwise
    :class:`MalformedDeliveryError` is raised and the published table is
    unchanged.  On success the new table replaces the old one as one unit and
    is returned.
    """
    version = publish.new_version()
    lines = numbered_lines(spark, base, pattern or DELIVERY_PATTERN.format(table=table), root, version)
    stage_records(lines, table, root, version)
    bad = rejected_records(spark, root, version, table).select("file_name", "line_no") \
        .orderBy("file_name", "line_no").limit(5).collect()
    if bad:
        raise MalformedDeliveryError(table, [(r["file_name"], r["line_no"]) for r in bad])
    publish.publish(spark, root, version)
    return read_loaded(spark, root, table)


def quarantine_load(spark: SparkSession, base: str, root: str,
                    pattern: str = "landing/*/*/*.csv") -> DataFrame:
    """Load every well-formed record of a delivery and quarantine the rest.

    Writes the four typed tables and a ``quarantine`` table (file_name,
    line_no, line) as a new version under ``root`` and publishes it, so a
    rerun replaces rather than appends.  Returns per file: table_name,
    data_lines, loaded_rows and quarantined_lines.
    """
    version = publish.new_version()
    lines = numbered_lines(spark, base, pattern, root, version)
    run_concurrently(*[(lambda t: lambda: stage_records(lines, t, root, version))(t) for t in RAW_TABLES])
    # Lines outside the four table folders cannot be typed; they are quarantined too.
    others = data_lines(lines).where(~F.col("table_name").isin(*RAW_TABLES)).select(
        "file_name", "line_no", "line")
    rejected = reduce(DataFrame.unionByName,
                      [rejected_records(spark, root, version, t) for t in RAW_TABLES] + [others])
    quarantine = publish.write_table(rejected, root, version, "quarantine")
    publish.publish(spark, root, version)
    per_file_lines = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") >= 2).alias("data_lines"))
    per_file_bad = quarantine.groupBy("file_name").agg(F.count(F.lit(1)).alias("quarantined_lines"))
    joined = per_file_lines.join(per_file_bad, "file_name", "left")
    bad = F.coalesce(F.col("quarantined_lines"), F.lit(0)).cast("long")
    return joined.select(
        "file_name", table_of(F.col("file_name")).alias("table_name"), "data_lines",
        (F.col("data_lines") - bad).alias("loaded_rows"), bad.alias("quarantined_lines"),
    )
