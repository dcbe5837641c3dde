"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_sample(labels: DataFrame, label: str, bound: int, usable: Column | None = None) -> DataFrame:
    """About ``bound`` labelled doc_ids (all, if there are fewer) with their ``label``.

    The choice depends on the doc_id's hash alone, so it repeats exactly.  Rows
    without doc_id or label don't count; a document labelled more than once
    takes its highest label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col(label).cast("int")).alias("label"))
    share = min(1.0, bound / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, bound: int,
                       usable: Column | None = None) -> DataFrame:
    """The sample's whole texts with their label.

    The sample has a fixed bound, so it is sent to every task in place of
    moving the texts.
    """
    sample = label_sample(labels, label, bound, usable)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(sample), "doc_id").select("doc_id", "text", "label")
