"""The assignment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedcount.operators.staging import stg_assignments
from bedcount.sources.raw import RAW_SCHEMAS

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def staged_assignment_stream(spark: SparkSession, source_path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw assignment parquet files arriving under ``source_path``, staged as in batch.

    The state store is RocksDB, which keeps large distinct sets on local disk
    with checkpointed snapshots instead of in executor memory.  It does not count
    its rows, which would cost a look-up per write, and stores only what a batch
    changed.
    """
    for key, value in STATE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_assignments"]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stg_assignments(reader.load(source_path))


def run(query_writer, checkpoint: str, available_now: bool = True):
    """Start a configured ``DataStreamWriter`` with its checkpoint and trigger."""
    writer = query_writer.option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
