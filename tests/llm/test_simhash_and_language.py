"""Fingerprint groups against comparing all pairs; language prediction on held-out documents."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from perigee.llm import simhash_dedup as simhash
from perigee.llm.language_id import identify_languages, predicted_languages, train_language_network


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(marks: dict[int, int], max_bits: int = 4) -> dict[int, int]:
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(marks, 2):
        if (marks[a] ^ marks[b]).bit_count() <= max_bits:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in marks}


def test_any_four_shared_bytes_contain_an_indexed_set():
    sets = simhash.shared_places()
    assert len(sets) == 20
    assert all(any({*s} <= {*four} for s in sets) for four in combinations(range(8), 4))


def test_documents_group_as_by_comparing_all_pairs(spark, root):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet").select("doc_id", "text", F.lit(1).alias("fp"))
    marks = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == marks
    assert {i: r.component_id for i, r in rows.items()} == plain_components(marks)


@pytest.mark.parametrize("list_members", [20_000, 3])
def test_links_connect_chains_and_dense_groups(spark, list_members):
    random = np.random.default_rng(5)
    base = random.integers(0, 2**64, 40, np.uint64)
    marks = {int(b) for b in base} | {0, 2**64 - 1}
    for b in base[:12]:
        at = int(b)
        for _ in range(15):  # a chain whose ends lie far apart
            for bit in random.choice(64, 4, replace=False):
                at ^= 1 << int(bit)
            marks.add(at)
    signed = [(m - 2**64 if m >= 2**63 else m,) for m in marks]
    links = simhash._index_links(spark.createDataFrame(signed, "fp long"), 4, list_members)
    roots = {r.node % 2**64: r.root % 2**64 for r in simhash.connected(links).collect()}
    groups = lambda m: sorted(sorted(k for k in marks if m.get(k, k) == g) for g in {m.get(k, k) for k in marks})
    assert groups(roots) == groups(plain_components({m: m for m in marks}))


def test_no_documents_and_documents_without_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    blank = spark.createDataFrame([(3, None), (5, ""), (None, " \n"), (9, "word")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(blank).collect()} == {(3, 3), (5, 3), (None, 3), (9, 9)}


def test_languages_of_held_out_documents(spark, root):
    rows = predicted_languages(spark, f"{root}/sf0.1").join(
        spark.read.parquet(f"{root}/sf0.1/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 1500 and (rows.lang == rows.lang_pred).mean() > 0.98
    assert rows.score.between(0, 1).all()


def test_texts_without_letters_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(None, "x"), ("", "x"), ("12 + 3", "x"), ("Das ist gut", "x")], "text string, score string")
    assert [r.lang_pred for r in identify_languages(docs, train_language_network(docs.withColumn("lang", F.lit("de")))).collect()] == ["und", "und", "und", "de"]
    assert train_language_network(docs.withColumn("lang", F.lit(None))) is None
    assert identify_languages(docs, None).where("lang_pred = 'und'").count() == 4


def test_filtered_predictions_run_the_network_once(spark):
    docs = spark.createDataFrame([("Das ist gut", "de"), ("this is good", "en")], "text string, lang string")
    found = identify_languages(docs, train_language_network(docs)).where("lang_pred <> 'und' AND score > 0.1")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == 2
