"""Hard negatives against scoring and sorting every pair in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from perigee.llm.hard_negatives import bit_planes, mine_hard_negatives, subset_sums, table_scores, whole_numbers

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def plain(rows, anchors, positives=5, negatives=3, lowest=50, highest=95):
    good = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in sorted({a for a in anchors if a in good}):
        label, own = good[a]
        score = {i: sum(x * y for x, y in zip(own, v)) for i, (_, v) in good.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if good[i][0] == label][:positives]:
            fits = [n for n in order if good[n][0] != label and lowest * score[p] <= 100 * score[n] <= highest * score[p]]
            out += [(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(fits[:negatives])]
    return sorted(out)


def mined(spark, rows, anchors, **options):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(table, table.where(table.vec_id.isin(anchors)), **options).collect())


def test_lookups_give_exact_inner_products():
    random = np.random.default_rng(1)
    for scale in (1.0, 1e9, 1e30):
        anchors, rows = (whole_numbers(random.normal(size=(n, 13)) * scale) for n in (5, 40))
        anchors, rows = anchors.astype(object), rows.astype(object)
        assert (table_scores(subset_sums(anchors), bit_planes(rows)) == rows @ anchors.T).all()


def test_all_pairs_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr("perigee.llm.hard_negatives.SHARD_ROWS", 90)
    monkeypatch.setattr("perigee.llm.hard_negatives.BLOCK_ANCHORS", 7)
    random = np.random.default_rng(2)
    centres = random.normal(size=(4, 12))
    # One label has most rows, some vectors are copies.
    rows = []
    for i in range(400):
        label = int(min(random.integers(0, 9), 3))
        rows.append((i, label, (centres[label] + random.normal(size=12)).tolist() if i % 5 else centres[label].tolist(), "x"))
    anchors = list(range(0, 400, 13))
    expected = plain(rows, anchors)
    assert len(expected) > 100 and mined(spark, rows, anchors) == expected


@pytest.mark.parametrize("large", [False, True])
def test_odd_rows(spark, large):
    rows = [(0, 1, [1.0, 0.5], "x"), (1, 1, [1.0, 0.5], "x"), (1, 1, [1.0, 0.5], "x"), (2, 2, [0.8, 0.4], "x"), (3, 2, [0.8, 0.4], "x"),
            (4, None, [0.8, 0.4], "x"), (5, 2, None, "x"), (6, 2, [None, 1.0], "x"), (7, 2, [float("nan"), 1.0], "x"), (8, 2, [], "x"),
            (None, 2, [0.8, 0.4], "x"), (9, 3, [-1.0, -1.0], "x"), (10, 3, [1.0, 1.0], "x"), (11, 4, [0.0, 0.0], "x"), (12, 4, [0.0, 0.0], "x")]
    if large:  # beyond what a double's 53 bits hold, but within 64
        rows += [(13, 5, [2.0**45, 1.0], "x"), (14, 5, [2.0, 0.0], "x"), (15, 6, [1.5, 3.0], "x")]
    anchors = [r[0] for r in rows if r[0] is not None]
    assert mined(spark, rows, anchors) == plain(dict.fromkeys((r[0], r[1], tuple(r[2]) if r[2] else None) for r in rows), anchors)


def test_empty_table(spark):
    assert mined(spark, [], [1]) == []


def test_neither_anchors_nor_candidates_are_gathered_on_one_machine(spark):
    table = spark.createDataFrame([(i, i % 3, [float(i), 1.0], "x") for i in range(20)], SCHEMA)
    assert "Broadcast" not in mine_hard_negatives(table, table)._jdf.queryExecution().toString()
