"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  Stages are
written as Parquet in turn, and the next one reads what the one before wrote, so
a lost executor never sends the work back past the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcount.llm import document_rules
from bedcount.llm.mixing import mix
from bedcount.llm.near_duplicates import near_duplicate_groups
from bedcount.llm.packing import pack
from bedcount.llm.repeated_lines import remove_repeated_lines
from bedcount.llm.tables import RunFolder, put_back, read_table, set_aside

#: The columns that stages work on; all others pass through unchanged, whatever their names.
USED = ("doc_id", "text", "source")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return document_rules.keep_good_documents(spark, docs, read_table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that earlier documents hold, and documents that held nothing else."""
    shortened = remove_repeated_lines(spark, set_aside(docs, *USED))
    return put_back(shortened.where("not repeats.emptied"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates.

    That is the one with the smallest doc_id, then with the smallest hash of
    doc_id and text.  Rows without a doc_id come last.  Of rows that share both
    doc_id and text, one stays.
    """
    columns, docs = docs.columns, set_aside(docs, *USED)
    row_id = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    groups = near_duplicate_groups(spark, docs.select(row_id.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_id"), "component_id").distinct()
    ids = docs.select(row_id.alias("row_id"), F.col("doc_id").cast("long").alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("without_id"), "id", "row_id"))
    kept = ids.join(groups, "row_id").groupBy("component_id").agg(first.alias("first")).select(
        F.col("first.row_id").alias("_kept"))
    found = docs.withColumn("_row_id", row_id).join(kept, F.col("_row_id") == F.col("_kept"), "left_semi")
    copy = F.row_number().over(Window.partitionBy("_row_id").orderBy("source", F.to_json("others")))
    return put_back(found.withColumn("_copy", copy).where("_copy = 1"), columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat the documents of small sources until the sources have their target weights.

    Rows come in the order that interleaves the sources and keeps a document
    apart from its copies, since packing joins texts as they are stored.
    """
    mixed = mix(spark, set_aside(docs, *USED)).repartitionByRange("mixed.position").sortWithinPartitions("mixed.position")
    return put_back(mixed, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut all texts into training sequences."""
    return pack(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder, docs = RunFolder(spark, "corpus_pipeline"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = folder.store(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
