"""Clustering of vectors around moving centroids (Lloyd's rounds), skipping most distances.

Each vector keeps a lower bound on its distance to every centroid but its own.
When centroids move, the bound could fall by the farthest move.  It falls less
than that: all vectors of a cluster lie in a sphere around its old centroid, and
in the plane through that centroid and a move, the sphere shows from the move's
middle under some angle.  A move shortens no distance by more than its length
times the cosine of the smallest angle between it and the sphere.  Only vectors
whose own centroid is not nearer than their bound are compared with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.llm.tables import RunFolder, read_table

CLUSTERS = 40
ROUNDS = 5
WIDTH = 64
#: Components beyond this could make a squared distance overflow.
LIMIT = 1 << 27

STATE = "vec_id long, vector array<int>, cluster int, before int, distance long, bound double"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of whole-number vectors: a row per vector, a column per centroid."""
    largest = max((int(np.abs(x).max(initial=0)) for x in (vectors, centroids)), default=0)
    # Below this, every sum is exact in double precision, where matrix products are fast.
    if 4 * largest * largest * vectors.shape[1] < 1 << 53:
        vectors, centroids = vectors.astype(float), centroids.astype(float)
        squares = np.square(vectors).sum(1)[:, None] + np.square(centroids).sum(1)
        return (squares - 2 * vectors @ centroids.T).astype(np.int64)
    return np.stack([np.square(vectors - c).sum(1) for c in centroids], 1)


def bound_losses(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer its vectors can come to any other centroid by this move.

    ``radius[i]`` is the farthest distance of a vector of cluster ``i`` from its
    old centroid.
    """
    move = new - old
    length = np.sqrt(np.square(move).sum(1))
    middle = (old + new) / 2
    loss = np.zeros(len(old))
    for i, centre in enumerate(old):
        across = centre - middle
        away = np.sqrt(np.square(across).sum(1))
        scale = np.maximum(length * away, 1e-300)
        angle = np.arccos(np.clip((across * move).sum(1) / scale, -1, 1))
        sphere = np.arcsin(np.clip(radius[i] / np.maximum(away, 1e-300), 0, 1))
        share = np.where(radius[i] < away, np.cos(np.clip(angle - sphere, 0, np.pi / 2)), 1.0)
        # The small addition covers rounding near angles of zero.
        loss[i] = np.delete(length * np.minimum(share + 1e-6, 1), i).max(initial=0)
    return loss


def reassign(vectors: np.ndarray, cluster: np.ndarray, bound: np.ndarray,
             centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid (ties: the smaller number), squared distance and new bound of each vector.

    ``bound`` holds for the present centroids.  Also returns how many vectors
    had to be compared with all of them.
    """
    cluster, bound = cluster.copy(), bound.copy()
    distance = np.zeros(len(vectors), np.int64)
    for i in np.unique(cluster[cluster >= 0]):
        own = np.flatnonzero(cluster == i)
        distance[own] = squared_distances(vectors[own], centroids[i:i + 1])[:, 0]
    # The margin covers rounding in the bounds.
    open_ = np.flatnonzero((cluster < 0) | (np.sqrt(distance) * (1 + 1e-9) + 1e-6 >= bound))
    if len(open_):
        every = squared_distances(vectors[open_], centroids)
        rows = np.arange(len(open_))
        cluster[open_] = every.argmin(1)
        distance[open_] = every[rows, cluster[open_]]
        if len(centroids) > 1:
            every[rows, cluster[open_]] = np.iinfo(np.int64).max
            bound[open_] = np.sqrt(every.min(1))
        else:
            bound[open_] = np.inf
    return cluster, distance, bound, len(open_)


def _matrix(lists: pa.Array) -> np.ndarray:
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(lists), -1) if len(lists) else values.reshape(0, 0)


def _assign(centroids: np.ndarray, loss: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            before = batch.column("cluster").to_numpy()
            bound = batch.column("bound").to_numpy() - np.where(before >= 0, loss[before], 0)
            cluster, distance, bound, _ = reassign(_matrix(batch.column("vector")), before, bound, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(before),
                 pa.array(distance), pa.array(bound)],
                ["vec_id", "vector", "cluster", "before", "distance", "bound"])
    return run


def _moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What vectors add to their new cluster and take from the one before, summed per task."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.insert(_matrix(batch.column("vector")), 0, 1, 1)
        for sign, name in ((1, "cluster"), (-1, "before")):
            of = batch.column(name).to_numpy()
            for i in np.unique(of[of >= 0]).tolist():
                total[i] = total.get(i, 0) + sign * rows[of == i].sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
        [s.tolist() for s in total.values()], pa.list_(pa.int64()))], ["cluster", "sums"])


def _centroid_sums(state: DataFrame, width: int) -> dict[int, list[int]]:
    """Per cluster, the change in its number of vectors and in each component's sum."""
    moved = state.where("cluster <> before").select("vector", "cluster", "before").mapInArrow(
        _moved, "cluster int, sums array<long>")
    totals = moved.groupBy("cluster").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)))
    return {r[0]: list(r[1:]) for r in totals.collect()}


def whole_vectors(vectors: DataFrame, width: int = WIDTH) -> DataFrame:
    """``vec_id`` and ``vector``, the integers ``floor(256 * x)``, of the rows that can take part.

    Left out are vectors that are null, have another number of components than
    ``width``, or hold a null or non-finite one.  A component beyond ``LIMIT``
    raises an error, since distances would no longer be exact.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(v, lambda x: F.floor(x * 256))
    fits = F.forall(scaled, lambda x: F.abs(x) < LIMIT)
    return vectors.where((F.size(v) == width) & finite).select(
        F.col("vec_id").cast("long"),
        F.when(fits, scaled).otherwise(F.raise_error(F.lit("a component is too large to cluster"))).cast(
            "array<int>").alias("vector"))


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    salt: str = "2", width: int = WIDTH) -> tuple[DataFrame, list[list[int]]]:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` moves of them.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<salt>:<vec_id>``; an empty id stands for a null one, and equal ids are
    ordered by vector.  In each round, a centroid moves to the floor of its
    vectors' mean, component by component; one without vectors stays.  Returns
    ``vec_id``, ``cluster`` and ``distance`` (squared, of the scaled whole
    numbers) for each vector that can take part, and the final centroids.
    Repeated rows count each.  Fewer vectors than ``clusters`` make fewer
    clusters, and an empty table gives an empty result.
    """
    run = RunFolder(spark, "centroid_clusters")
    rows = whole_vectors(vectors, width)
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").limit(clusters).collect()
    none = F.lit(-1)
    state = rows.select("vec_id", "vector", none.alias("cluster"), none.alias("before"),
                        F.lit(0).cast("long").alias("distance"), F.lit(0.0).alias("bound"))
    if not first:
        return state.select("vec_id", "cluster", "distance"), []
    centroids = np.array([r["vector"] for r in first], np.int64)
    sums = [[0] * (width + 1) for _ in centroids]
    loss = np.zeros(len(centroids))
    for number in range(rounds + 1):
        state = run.store(state.mapInArrow(_assign(centroids, loss), STATE), f"round_{number}")
        if number == rounds:
            break
        for i, change in _centroid_sums(state, width).items():
            sums[i] = [a + b for a, b in zip(sums[i], change)]
        radius = np.zeros(len(centroids))
        for r in state.groupBy("cluster").agg(F.max("distance")).collect():
            radius[r[0]] = np.sqrt(r[1]) + 1e-6
        moved = np.array([[s // n for s in rest] if n else old.tolist() for (n, *rest), old in zip(sums, centroids)])
        loss = bound_losses(centroids.astype(float), moved.astype(float), radius)
        centroids = moved
    return state.select("vec_id", "cluster", "distance"), centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the summed distances and a digest of its centroid."""
    found, centroids = cluster_vectors(spark, read_table(spark, data_dir, "embeddings"))
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    summary = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
