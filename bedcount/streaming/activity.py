"""Daily placement activity, maintained as assignment rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedcount.functions import utc_date
from bedcount.streaming import changelog
from bedcount.streaming.sources import run, staged_assignment_stream

KEYS = ["assignment_date"]
COLUMNS = ["assignment_date", "assigned_students", "assignment_count"]


def new_values(staged: DataFrame) -> DataFrame:
    """Each student and each assignment key of a UTC day of placement, only when it first arrives.

    Both distinct sets live in one deduplication state, a row having either a
    student or a key.  Keys are kept as bytes, which take half the room of their text.
    """
    dated = staged.where(F.col("assigned_at").isNotNull())
    tagged = dated.select(
        utc_date(F.col("assigned_at")).alias("assignment_date"),
        F.inline(F.array(
            F.struct(F.col("student_id"), F.lit(None).cast("binary").alias("assignment")),
            F.struct(F.lit(None).cast("long").alias("student_id"), F.unhex("assignment_id").alias("assignment")),
        )),
    )
    return tagged.dropDuplicates(["assignment_date", "student_id", "assignment"])


def added_per_day(values: DataFrame) -> DataFrame:
    """How many students and assignments the new values of one batch add to each day."""
    return values.groupBy("assignment_date").agg(
        F.count("student_id").alias("assigned_students"), F.count("assignment").alias("assignment_count"))


def start(spark: SparkSession, source_path: str, result_path: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the daily activity under ``result_path``."""
    values = new_values(staged_assignment_stream(spark, source_path, max_files_per_trigger))
    writer = values.writeStream.foreachBatch(
        lambda rows, batch_id: changelog.write_batch(added_per_day(rows), result_path, batch_id,
                                                   KEYS, COLUMNS, changelog.totals))
    return run(writer, checkpoint, available_now)


def current(spark: SparkSession, result_path: str) -> DataFrame:
    """The daily activity as of the last completed batch."""
    return changelog.read_latest(spark, result_path, KEYS, COLUMNS, changelog.totals).orderBy("assignment_date")
