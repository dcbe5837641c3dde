"""Nearest neighbours by vantage-point trees.

Vectors are dealt into shards, and each shard becomes one tree: a vantage point,
the nearer half of the other vectors, the farther half, and so on.  A search
skips a half that the triangle inequality rules out.  ``factor`` scales the
distance that decides this: at 1 nothing nearer can be missed, below 1 more is
skipped and some neighbours may be lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcount.llm.tables import RunFolder, read_table

SHARD_ROWS = 10_000
QUERY_ROWS = 500
LEAF = 128


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(np.square(vectors - point).sum(-1))


def build(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the vectors as a tree and give each vantage point's radius.

    The node of positions ``low`` to ``high`` has its vantage point at ``low``;
    the nearer half follows, up to the middle, then the farther half.
    """
    order, radius = np.arange(len(vectors)), np.zeros(len(vectors))
    open_nodes = [(0, len(vectors))]
    while open_nodes:
        low, high = open_nodes.pop()
        if high - low <= LEAF:
            continue
        d = distances(vectors[order[low + 1:high]], vectors[order[low]])
        half = len(d) // 2
        near = np.argpartition(d, half)
        order[low + 1:high] = order[low + 1:high][near]
        radius[low] = d[near[half]]
        open_nodes += [(low + 1, low + 1 + half), (low + 1 + half, high)]
    return order, radius


class Search:
    """The ``k`` nearest vectors of a tree for a block of queries, ties to the smaller id."""

    def __init__(self, ids, vectors, radius, query_ids, queries, k, factor=1.0):
        self.ids, self.vectors, self.radius, self.factor = ids, vectors, radius, factor
        self.query_ids, self.queries = query_ids, queries
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.score = np.full((len(queries), k), np.inf)
        if len(queries) and len(ids):
            self._visit(0, len(ids), np.arange(len(queries)))

    def _compare(self, low: int, high: int, rows: np.ndarray) -> np.ndarray:
        ids = self.ids[low:high]
        d = np.stack([distances(self.vectors[low:high], self.queries[r]) for r in rows])
        score = np.concatenate([self.score[rows], np.where(self.query_ids[rows, None] == ids, np.inf, d)], 1)
        found = np.concatenate([self.found[rows], np.broadcast_to(ids, d.shape)], 1)
        best = np.lexsort((found, score))[:, :self.score.shape[1]]
        self.score[rows], self.found[rows] = np.take_along_axis(score, best, 1), np.take_along_axis(found, best, 1)
        return d

    def _visit(self, low: int, high: int, rows: np.ndarray) -> None:
        if not len(rows) or low >= high:
            return
        if high - low <= LEAF:
            self._compare(low, high, rows)
            return
        d = self._compare(low, low + 1, rows)[:, 0]
        middle = low + 1 + (high - low - 1) // 2
        # The margin keeps equal distances apart from rounding.
        reach = lambda: self.factor * self.score[rows, -1] + 1e-9 * (1 + d)
        self._visit(low + 1, middle, rows[d - self.radius[low] <= reach()])
        self._visit(middle, high, rows[self.radius[low] - d <= reach()])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Left out are rows without an id, and vectors that are null, empty, all zero
    or hold a null or non-finite component.  An id that repeats keeps its
    smallest vector.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(v).alias("vector"))


def _build(table: pa.Table) -> pa.Table:
    vectors = np.array(table.column("vector").to_pylist(), float)
    order, radius = build(vectors)
    ids = table.column("vec_id").to_numpy()[order]
    return pa.table({"width": table.column("width")[:1], "shard": table.column("shard")[:1],
                     "ids": [ids.tobytes()], "vectors": [vectors[order].tobytes()], "radius": [radius.tobytes()]})


def _search(k: int, factor: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], float).reshape(-1, row["width"])
                queries = np.array([q["vector"] for q in row["queries"]], float)
                query_ids = np.array([q["vec_id"] for q in row["queries"]])
                done = Search(np.frombuffer(row["ids"], np.int64), vectors, np.frombuffer(row["radius"], float),
                              query_ids, queries, k, factor)
                at = np.nonzero(np.isfinite(done.score))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[at[0]]), pa.array(done.found[at]), pa.array(done.score[at])],
                    ["query_id", "vec_id", "score"])
    return run


def nearest(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` selects by its ``vec_id``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the
    Euclidean distance), ties to the smaller vec_id.  Vectors of different
    lengths are never compared.  Trees and blocks of queries have bounded sizes;
    each block meets each tree once.
    """
    run = RunFolder(spark, "vector_search")
    rows = run.store(usable_vectors(vectors).withColumn("width", F.size("vector")), "vectors")
    shards, deal = -(-rows.count() // SHARD_ROWS), lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).cast("int")
    trees = run.store(rows.withColumn("shard", deal(shards)).groupBy("width", "shard").applyInArrow(
        _build, "width int, shard int, ids binary, vectors binary, radius binary"), "trees")
    queries = rows.where(is_query)
    queries = queries.withColumn("block", deal(-(-queries.count() // QUERY_ROWS))).groupBy("width", "block").agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    # The blocks go to the trees, shard by shard.  Spark can't foresee how much they grow by that, hence the hint.
    sent = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(1, shards) - 1))))
    found = trees.join(sent.hint("merge"), ["width", "shard"]).mapInArrow(
        _search(k, factor), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, found exactly."""
    return nearest(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
