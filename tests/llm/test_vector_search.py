"""Graph search and sorted lists against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from perigee.llm.sorted_lists import best_inner_products, best_scored_embeddings
from perigee.llm.vector_graph import _load, _search, _unit, build_graph, nearest_by_cosine, nearest_embeddings

SCHEMA = "vec_id long, embedding array<float>, score string"


def stored(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    good = {r.vec_id: r.embedding for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    ids = np.array(sorted(good))
    return ids, np.array([good[i] for i in ids], float)


def best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple]:
    return [(i + 1, int(ids[j]), scores[j]) for i, j in enumerate([j for j in np.lexsort((ids, -scores)) if ids[j] != own][:k])]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_sorted_lists_are_exact(spark, root, folder):
    ids, vectors = stored(spark, f"{root}/{folder}")
    whole = np.floor(vectors * 1024).astype(int)
    found = {}
    for r in best_scored_embeddings(spark, f"{root}/{folder}").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert {*found} == {int(i) for i in ids if i % 100 == 0}
    for q, rows in found.items():
        assert sorted(rows) == best(whole @ whole[np.searchsorted(ids, q)], ids, q, 10)


def test_graph_finds_the_nearest(spark, root):
    ids, vectors = stored(spark, f"{root}/sf0.1")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for r in nearest_embeddings(spark, f"{root}/sf0.1").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert {*found} == {int(i) for i in ids if i % 50 == 0}
    hits = 0
    for q, rows in found.items():
        scores = unit @ unit[np.searchsorted(ids, q)]
        assert [r[2] for r in sorted(rows)] == pytest.approx([scores[np.searchsorted(ids, r[1])] for r in sorted(rows)])
        hits += len({r[1] for r in rows} & {b[1] for b in best(scores, ids, q, 5)})
    assert hits / (5 * len(found)) > 0.95


@pytest.mark.parametrize("search", [nearest_by_cosine, best_inner_products])
def test_odd_vectors_ties_and_few_candidates(spark, search):
    rows = [(i, [1.0, 2.0], "x") for i in range(30)] + [(50, [0.5, -1.0], "x"), (51, None, "x"), (52, [None, 1.0], "x"),
            (53, [float("nan"), 1.0], "x"), (54, [float("inf"), 1.0], "x"), (55, [], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.query_id, r["rank"], r.vec_id) for r in search(table, table.where("vec_id in (0, 7, 50, 51, 53)"), 4).collect())
    assert got == [(q, i + 1, v) for q, found in ((0, [1, 2, 3, 4]), (7, [0, 1, 2, 3]), (50, [0, 1, 2, 3])) for i, v in enumerate(found)]
    pair = table.where("vec_id in (3, 50)")
    assert [(r.query_id, r.vec_id) for r in search(pair, pair.where("vec_id = 3"), 4).collect()] == [(3, 50)]
    assert search(table.where("false"), table.where("false"), 4).count() == 0


@pytest.mark.parametrize("search", [nearest_by_cosine, best_inner_products])
def test_rows_without_an_id_and_repeated_rows(spark, search):
    rows = [(None, [3.0, 1.0], "x"), (1, [1.0, 1.0], "x"), (1, [1.0, 1.0], "x"), (2, [2.0, 1.5], "x"), (2, [2.0, 1.5], "x"), (3, [-1.0, 0.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.query_id, r["rank"], r.vec_id) for r in search(table, table.where("vec_id = 1 or vec_id is null"), 3).collect())
    assert got == [(1, 1, 2), (1, 2, 3)]


def test_large_components_are_scored_exactly(spark):
    small = 2.0**-10
    rows = [(0, [1.0, small]), (1, [5000.0, 1.0]), (2, [2.0**42, small]), (3, [2.0**42, 3 * small]), (4, [2.0**42, 2 * small]), (5, [-(2.0**60), 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    one = table.where("vec_id = 0")
    got = [tuple(r)[1:] for r in best_inner_products(table, one, 4).orderBy("rank").collect()]
    assert got == [(1, 3, 2**62 + 3), (2, 4, 2**62 + 2), (3, 2, 2**62 + 1), (4, 1, 5000 * 1024 * 1024 + 1024)]
    with pytest.raises(Exception, match="does not fit"):  # the fifth is -2**80
        best_inner_products(table, one, 5).collect()


@pytest.mark.parametrize("search", [nearest_by_cosine, best_inner_products])
def test_neither_queries_nor_shards_are_gathered_on_one_machine(spark, search):
    table = spark.createDataFrame([(i, [float(i), 1.0], "x") for i in range(20)], SCHEMA)
    assert "Broadcast" not in search(table, table, 2)._jdf.queryExecution().toString()


def test_a_graph_of_many_vectors_finds_the_nearest_in_few_steps():
    vectors = np.random.default_rng(3).normal(size=(9000, 32))
    unit = _unit(vectors)
    index = _load(vectors, build_graph(unit).astype("<i4").tobytes())
    hits = 0
    for query, found, scores in _search(vectors[:300], vectors, index, 6):
        for q in np.unique(query):
            mine = found[query == q][np.argsort(-scores[query == q])][:6]
            hits += len({*mine} & {*np.argsort(-(unit @ unit[q]))[:6]})
    assert hits / 1800 > 0.95
