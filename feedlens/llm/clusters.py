"""Exact k-means clusters of whole-number vectors, from stored dot products.

The squared distance between a vector x and a centroid c is |x|² - 2 x·c + |c|².
Every vector is stored with x·c for each centroid. After a round only some
components of some centroids have moved, so each product is brought up to date
by those components alone, and the nearest centroid is found again from the
stored numbers. Everything is whole-number arithmetic: a result depends neither
on the order of rows nor on how they are partitioned.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import fresh_dir, remove_dir

STATE = "id long, vector array<int>, dots array<long>, cluster int, distance long"


def _lists(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _list_column(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: each component times ``scale``, rounded down. Other vectors are left out.

    Left out are those with another number of components, or with a null or
    non-finite one. A component too large for exact 64-bit distances is an error.
    """
    largest = math.isqrt(2**61 // dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _lists(batch.column("vector"), dims)
            finite = np.isfinite(values).all(axis=1)
            whole = np.floor(values[finite] * scale)
            if (np.abs(whole) > largest).any():
                raise ValueError(f"vector components must lie within ±{largest / scale:.0f}")
            ids = batch.column("id").filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays([ids, _list_column(whole.astype(np.int32))], ["id", "vector"])

    fitting = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return fitting.filter(F.size("vector") == dims).mapInArrow(run, "id long, vector array<int>")


def updated_dots(vectors: np.ndarray, dots: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """``dots`` after the centroids moved by ``moves``: only components that moved are multiplied."""
    dots = dots.copy()
    for number, move in enumerate(moves):
        moved = np.flatnonzero(move)
        if len(moved):
            dots[:, number] += vectors[:, moved] @ move[moved]
    return dots


def _assign(old: np.ndarray, new: np.ndarray, stored: bool):
    """Bring the products from the ``old`` centroids to the ``new`` ones and take the nearest."""
    moves, norms = new - old, (new * new).sum(axis=1)
    k, dims = new.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _lists(batch.column("vector"), dims).astype(np.int64)
            before = _lists(batch.column("dots"), k) if stored else np.zeros((len(vectors), k), np.int64)
            dots = updated_dots(vectors, before, moves)
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * dots + norms
            nearest = distances.argmin(axis=1)  # the smaller number among equals
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), _list_column(dots), pa.array(nearest.astype(np.int32)),
                 pa.array(distances[np.arange(len(vectors)), nearest])],
                ["id", "vector", "dots", "cluster", "distance"],
            )
    return run


def _centres(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every cluster, rounded down; a centroid without vectors stays."""
    sums = state.groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(F.col("vector")[i]) for i in range(centroids.shape[1])])
    new = centroids.copy()
    for cluster, n, *totals in sums.collect():  # one row per centroid
        new[cluster] = [total // n for total in totals]
    return new


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64, k: int = 8, rounds: int = 10,
    scale: int = 1024, seed: int = 3,
) -> DataFrame:
    """Cluster vectors around ``k`` centroids; one row per vector that ``whole_vectors`` keeps.

    Columns: ``id_col``, ``cluster``, ``distance`` (squared, to its centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), ``centroid_sha256`` (of its centroid's components, joined by
    commas). The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``, ids that are null last. With fewer vectors than ``k``
    there are as many centroids as vectors. Repeated rows count each time.
    Equal distances go to the smaller number.

    Each round's table replaces the one before it in the shared folder, so a
    lost executor costs one round at most.
    """
    spark = vectors.sparkSession
    whole_dir = fresh_dir(spark, "whole-vectors")
    whole_vectors(vectors, id_col, vector_col, dims, scale).write.parquet(whole_dir)
    state = spark.read.schema("id long, vector array<int>").parquet(whole_dir)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = state.orderBy(name.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        return _described(state.selectExpr("id", "0 AS cluster", "0L AS distance"), {}, id_col)
    new = np.array([row.vector for row in first], np.int64)
    old, stored, path = np.zeros_like(new), False, whole_dir
    for turn in range(rounds + 1):
        state, path = _next_state(spark, state, path, _assign(old, new, stored))
        stored, old = True, new
        if turn < rounds:
            new = _centres(state, old)
            if (new == old).all():  # further rounds would repeat this one
                break
    sums = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = {
        number: (total, sum(sums.values()), hashlib.sha256(",".join(map(str, old[number].tolist())).encode()).hexdigest())
        for number, total in sums.items()
    }
    return _described(state, clusters, id_col)


def _next_state(spark: SparkSession, state: DataFrame, path: str, step) -> tuple[DataFrame, str]:
    """Write the next round's table, remove the one it was made from (``path``), and read the new one."""
    new_path = fresh_dir(spark, "cluster-distances")
    state.mapInArrow(step, STATE).write.parquet(new_path)
    remove_dir(spark, path)
    return spark.read.schema(STATE).parquet(new_path), new_path


def _described(state: DataFrame, clusters: dict[int, tuple[int, int, str]], id_col: str) -> DataFrame:
    """``state`` with the numbers of each row's cluster beside it."""
    rows = [(number, *values) for number, values in clusters.items()]
    table = state.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(table), "cluster").select(  # one row per centroid
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
