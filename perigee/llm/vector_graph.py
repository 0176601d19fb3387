"""Approximate nearest vectors by cosine in a robustly pruned directed graph.

Each shard gets a graph in which every vector points to a few others. The nearest vectors of the
shard are proposed as neighbours; pruning walks them from near to far
and drops each that lies much closer to one already kept than to the vector, which
leaves some long edges beside the short ones. Neighbours then point back, and the lists are
pruned once more. A query follows the edges from the nearest of some evenly spread vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.vector_shards import SHARD_VECTORS, search_shards, usable

DEGREE, BEAM, RELAXED = 32, 128, 1.2
#: Nodes of the beam whose edges are followed in one step.
STEP_NODES = 8
BATCH = 256
#: Neighbours proposed for each vector, the slots they are looked for in, and the vectors a search may begin at.
PROPOSED, SLOTS, STARTS = 48, 1024, 1024


def beam_search(queries: np.ndarray, vectors: np.ndarray, edges: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest nodes found for each query and their cosines, nearest first; -1 where fewer are reached.

    A search begins at the nearest of ``starts``. Queries that are done leave the batch.
    """
    n, left = len(vectors), np.arange(len(queries))
    begun = min(STEP_NODES, len(starts))
    near = queries @ vectors[starts].T
    at = np.argpartition(-near, begun - 1, axis=1)[:, :begun]
    nodes, score = np.full((len(queries), beam), n, np.int32), np.full((len(queries), beam), -np.inf, np.float32)
    nodes[:, :begun], score[:, :begun] = starts[at], np.take_along_axis(near, at, axis=1)
    found, scores = nodes.copy(), score.copy()
    seen = np.zeros((len(queries), n + 1), bool)
    seen[left[:, None], nodes] = True
    seen[:, n] = True
    followed = np.zeros(nodes.shape, bool)
    while len(left):
        waiting = np.where(followed, -np.inf, score)
        at = np.argpartition(-waiting, STEP_NODES, axis=1)[:, :STEP_NODES]
        open_ = np.isfinite(np.take_along_axis(waiting, at, axis=1))
        going = open_.any(axis=1)
        if not going.all():
            found[left[~going]], scores[left[~going]] = nodes[~going], score[~going]
            left, nodes, score, followed, at, open_ = (x[going] for x in (left, nodes, score, followed, at, open_))
            if not len(left):
                break
        np.put_along_axis(followed, at, True, axis=1)
        new = edges[np.where(open_, np.take_along_axis(nodes, at, axis=1), n)].reshape(len(left), -1)
        new = np.where(seen[left[:, None], new], n, new)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        seen[left[:, None], new] = True
        near = np.matmul(vectors[np.minimum(new, n - 1)], queries[left][:, :, None])[:, :, 0]
        near[new == n] = -np.inf
        nodes, score = np.concatenate([nodes, new], axis=1), np.concatenate([score, near], axis=1)
        followed = np.concatenate([followed, np.zeros(new.shape, bool)], axis=1)
        best = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        nodes, score, followed = (np.take_along_axis(x, best, axis=1) for x in (nodes, score, followed))
    order = np.argsort(-scores, axis=1)
    found, scores = np.take_along_axis(found, order, axis=1), np.take_along_axis(scores, order, axis=1)
    return np.where(found == n, -1, found), scores


def prune(points: np.ndarray, proposed: np.ndarray, vectors: np.ndarray, relaxed: float, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point among those proposed; n stands for none."""
    n = len(vectors)
    proposed = np.sort(np.where(proposed == points[:, None], n, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = n
    own = vectors[np.minimum(proposed, n - 1)]
    far = 2 - 2 * np.einsum("pd,pcd->pc", vectors[points], own)
    far[proposed == n] = np.inf
    between = 2 - 2 * own @ own.transpose(0, 2, 1)
    kept, rows = np.full((len(points), degree), n), np.arange(len(points))
    left = far.copy()
    for i in range(degree):
        best = left.argmin(axis=1)
        valid = np.isfinite(left[rows, best])
        if not valid.any():
            break
        kept[valid, i] = proposed[rows, best][valid]
        left[rows, best] = np.inf
        left[relaxed ** 2 * between[rows, best] <= far] = np.inf
    return kept


def propose(points: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Near vectors of each point: the nearest of each slot, from the slots where it is nearest.

    Vectors are dealt over slots in turn, so that few near ones share a slot and no full sort is needed.
    """
    n = len(vectors)
    width = min(n, SLOTS)
    cosines = np.full((len(points), -(-n // width) * width), -np.inf, np.float32)
    np.matmul(vectors[points], vectors.T, out=cosines[:, :n])
    cosines[np.arange(len(points)), points] = -np.inf
    cosines = cosines.reshape(len(points), -1, width)
    many = min(PROPOSED, width)
    slots = np.argpartition(-cosines.max(axis=1), many - 1, axis=1)[:, :many]
    found = np.take_along_axis(cosines, slots[:, None], axis=2).argmax(axis=1) * width + slots
    return np.where(found < n, found, n)


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Edges of unit vectors, a row per node and n for none, with a last row for no node at all."""
    n = len(vectors)
    edges = np.full((n + 1, DEGREE), n, np.int32)
    batches = np.split(np.arange(n), range(BATCH, n, BATCH))
    for points in batches:
        edges[points] = prune(points, propose(points, vectors), vectors, RELAXED, DEGREE)
    # Neighbours point back, up to as many at a time as they have edges.
    source, target = np.repeat(np.arange(n), DEGREE), edges[:n].ravel()
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = (target < n) & (place < DEGREE)
    back = np.full((n, DEGREE), n)
    back[target[fits], place[fits]] = source[fits]
    for points in batches:
        edges[points] = prune(points, np.concatenate([edges[points], back[points]], axis=1), vectors, RELAXED, DEGREE)
    return edges


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _load(vectors: np.ndarray, index: bytes) -> tuple[np.ndarray, ...]:
    starts = np.arange(0, len(vectors), max(1, len(vectors) // STARTS), dtype=np.int32)
    return _unit(vectors), np.frombuffer(index, "<i4").reshape(len(vectors) + 1, DEGREE), starts, np.sqrt((vectors * vectors).sum(axis=1))


def _search(queries: np.ndarray, vectors: np.ndarray, index: tuple, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    unit, edges, starts, lengths = index
    for low in range(0, len(queries), BATCH):
        part = queries[low:low + BATCH]
        found, _ = beam_search(_unit(part), unit, edges, starts, max(BEAM, 2 * k))
        # Rounding may change the order of the nearest, so some more are scored in double precision.
        found = found[:, :4 * k]
        row, at = np.nonzero(found >= 0)
        nodes = found[row, at]
        dots = np.einsum("id,id->i", vectors[nodes], part[row])
        yield low + row, nodes, dots / (lengths[nodes] * np.sqrt((part * part).sum(axis=1))[row])


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                      vector_col: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank``, ``vec_id``, ``score`` (cosine in double precision).

    Vectors that are null, zero or hold null or non-finite components take no part, as
    queries or as candidates. A query with fewer candidates gets all that are reached.
    Equal vectors are all found; ties go to smaller ids. Other columns are not read.
    """
    clean = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    return search_shards(clean(vectors), clean(queries), k,
                         lambda m: build_graph(_unit(m)).astype("<i4").tobytes(), _load, _search, "double", shard_vectors)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"))
