"""Small helpers around Spark tables that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.storage import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one struct ``others``, so that no name can clash with a step's own."""
    others = [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*(others or [F.lit(None).alias("none")])).alias("others"))


def put_back(rows: DataFrame, columns: list[str], added: str | None = None) -> DataFrame:
    """The ``columns`` that :func:`set_aside` took apart, and ``added``, which replaces a column of that name."""
    inside = rows.schema["others"].dataType.names
    kept = [c for c in columns if added is None or c.lower() != added.lower()]
    return rows.select(*(F.col("others").getField(c).alias(c) if c in inside else F.col(c) for c in kept),
                       *([added] if added else []))


class RunFolder:
    """A new folder in the cluster's shared storage for the tables of one run.

    Writing a table cuts the lineage: a lost executor costs a read of the
    shared files, not a repeat of the steps before them.  Statistics that Spark
    takes from the files also let it choose broadcasts by measured size.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, new_run_dir(spark, job)

    def store(self, df: DataFrame, name: str, **options) -> DataFrame:
        """Write ``df`` once and return it as read back."""
        path = f"{self.path}/{name}"
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of equal ``keys`` in a stream of batches that is sorted by them."""
    open_group: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rows = list(zip(*(table.column(k).to_pylist() for k in keys)))
        start = 0
        for i, key in enumerate(rows):
            if key != last:
                if i > start:
                    open_group.append(table.slice(start, i - start))
                if open_group:
                    yield pa.concat_tables(open_group).combine_chunks()
                open_group, start, last = [], i, key
        open_group.append(table.slice(start))
    if open_group:
        yield pa.concat_tables(open_group).combine_chunks()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph by alternating large-star and small-star.

    ``edges`` has two long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node of its component, for each node that has
    an edge to another one.  Null ends and edges from a node to itself are
    ignored, and repeated edges count once.  Every round leaves a checkpoint in
    the shared folder, and only two numbers a round reach the driver.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        # Large-star: each node's larger neighbours move to its smallest one.
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small-star: a node and its smaller neighbours move to the smallest of them.
        edges = edges.distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(smallest, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                              F.struct(F.col("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
