"""Exact best inner products by reading sorted lists, without reading them to the end.

Every dimension of a shard has its vectors sorted by that component. The lists are read from both
ends to the same depth. What has not been read of a vector adds at most the last value read, from
the end that adds most to a query's score: with the components read, this bounds the score. The
vectors with the highest bounds are scored first; only those whose bound reaches the
``k``-th best score so far can still qualify, and their scores are completed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.vector_shards import SHARD_VECTORS, search_shards, usable

SCALE = 1024
#: Whole numbers below this, and sums that stay below it, are exact in doubles.
EXACT = 2.0**53
#: Share of every list that is read from each end.
READ = 0.7
BATCH, SLOTS = 128, 512


def sort_lists(vectors: np.ndarray) -> bytes:
    """Row numbers in ascending order of each component."""
    return np.argsort(vectors, axis=0, kind="stable").T.astype("<i4").tobytes()


def read_lists(vectors: np.ndarray, index: bytes) -> np.ndarray:
    """What each component adds at most for positive factors, then (as many columns) for negative ones."""
    n, length = vectors.shape
    lists, depth, along = np.frombuffer(index, "<i4").reshape(length, n), math.ceil(n * READ), np.arange(length)[:, None]
    bounds = []
    for read, last in ((lists[:, n - depth:], lists[:, n - depth]), (lists[:, :depth], lists[:, depth - 1])):
        side = np.repeat(vectors[last, along[:, 0]][None], n, axis=0)
        side[read, along] = vectors[read, along]
        bounds.append(side)
    return np.concatenate(bounds, axis=1)


def _whole_scores(query: np.ndarray, vectors: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of ``rows`` with scores summed in Python's whole numbers; one beyond 64 bits is an error."""
    factors = [int(x) for x in query]
    scores = np.array([sum(int(v) * f for v, f in zip(vectors[row], factors)) for row in rows], object)
    if len(rows) > k:
        best = scores >= np.sort(scores)[-k]
        rows, scores = rows[best], scores[best]
    if any(not -2**63 < score < 2**63 for score in scores):
        raise OverflowError("an inner product does not fit a 64-bit score")
    return rows, scores.astype(np.int64)


def _load(vectors: np.ndarray, index: bytes) -> tuple[np.ndarray, np.ndarray]:
    bounds, largest = read_lists(vectors, index), np.abs(vectors).max(axis=0)
    with np.errstate(over="ignore"):
        return bounds.astype(np.float32), largest


def _search(queries: np.ndarray, vectors: np.ndarray, index: tuple, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """All rows that can be among the ``k`` best of each query, and their exact scores."""
    bounds, largest = index
    with np.errstate(over="ignore"):
        reach = np.abs(queries) @ largest
    # Products too large for doubles are summed in whole numbers of any size.
    for i in np.flatnonzero(~(reach < EXACT)):
        rows, scores = _large_scores(queries[i], vectors, reach[i], k)
        yield np.full(len(rows), i), rows, scores
    small = np.flatnonzero(reach < EXACT)
    for at in np.split(small, range(BATCH, len(small), BATCH)):
        if len(at):
            rows, found, scores = _within_bounds(queries[at], vectors, bounds, reach[at], k)
            yield at[rows], found, scores


def _within_bounds(queries: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    n, width = len(vectors), min(len(vectors), SLOTS)
    upper = np.full((len(queries), -(-n // width) * width), -np.inf, np.float32)
    np.matmul(np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1).astype(np.float32), bounds.T, out=upper[:, :n])
    least = np.full(len(queries), -np.inf)
    if width > k:
        # The k-th best of some promising rows, one from each slot, is a score that the k best all reach.
        slots = upper.reshape(len(queries), -1, width)
        first = np.argpartition(-slots.max(axis=1), min(4 * k, width) - 1, axis=1)[:, :4 * k]
        rows = np.take_along_axis(slots, first[:, None], axis=2).argmax(axis=1) * width + first
        least = np.partition(np.einsum("qcd,qd->qc", vectors[rows], queries), -k, axis=1)[:, -k]
    # Bounds are single-precision sums: widened by what rounding can change.
    slack = reach * (2 * vectors.shape[1] + 4) * 2.0**-23
    able = upper[:, :n] >= (least - slack).astype(np.float32)[:, None] - slack.astype(np.float32)[:, None]
    out = []
    for q, query in enumerate(queries):
        rows = np.flatnonzero(able[q])
        scores = vectors[rows] @ query if len(rows) < n // 4 else (vectors @ query)[rows]
        if len(rows) > k:
            best = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[best], scores[best]
        out.append((np.full(len(rows), q), rows, scores.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _large_scores(query: np.ndarray, vectors: np.ndarray, reach: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(vectors))
    if np.isfinite(reach * EXACT) and len(rows) > k:
        scores, slack = vectors @ query, reach * len(query) * 8 / EXACT
        rows = rows[scores + slack >= np.partition(scores, -k)[-k] - slack]
    return _whole_scores(query, vectors, rows, k)


def best_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                        vector_col: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` highest scores of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are floor(1024 x), of any size; scores are exact, and one of the best that does
    not fit a long stops the job. Vectors that are null or hold null or non-finite components,
    and rows without an id, take no part. A query that occurs several times is answered once.
    A query with fewer candidates gets all; ties go to smaller ids. Other columns are not read.
    """
    def whole(df: DataFrame) -> DataFrame:
        # Doubles from 2**53 are whole already, and floor() could not return them as longs.
        scaled = F.transform("vector", lambda x: F.when(F.abs(x) * SCALE < EXACT, F.floor(x * SCALE).cast("double")).otherwise(x * SCALE))
        return (df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(usable(F.col("vector"))).withColumn("vector", scaled))

    return search_shards(whole(vectors), whole(queries), k, sort_lists, _load, _search, "long", shard_vectors)


def best_scored_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return best_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
