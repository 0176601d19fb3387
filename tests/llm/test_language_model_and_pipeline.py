"""Word model against plain counts; the corpus pipeline stage by stage."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from perigee.llm import language_model
from perigee.llm.language_model import score_texts, scored_documents


def words(text: str | None) -> list[bytes]:
    return [*"".join(c.lower() if c.isascii() else c for c in text or "").encode().split(), None]


@pytest.mark.parametrize("block", [8_000_000, 50_000])
def test_scores_match_plain_counts(spark, root, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
    monkeypatch.setattr(language_model, "RANGE_BYTES", block)
    texts = {r.doc_id: words(r.text) for r in spark.read.parquet(f"{root}/odd/documents.parquet").collect()}
    fold = {i: zlib.crc32(str(i).encode()) % 7 for i in texts}
    counts = Counter(w for i, t in texts.items() if fold[i] != 2 for w in t)
    total = sum(counts.values())
    rows = scored_documents(spark, f"{root}/odd").collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold[r.doc_id] == 2, len(t), sum(w in counts for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_model_is_a_distribution_over_next_words(spark):
    texts = ["a b a b c", "b a", "a b c c", None, ""] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(100 + i, t, 0) for i, t in enumerate(["", "a", "b", "c", "new"])], "doc_id long, text string, keep int")
    got = {r.doc_id: 10 ** r.score for r in score_texts(docs, F.col("keep") == 1, F.col("doc_id") % 3 == 0).collect()}
    assert all(0 < p < 1 for p in got.values())
    assert sum(got[i] for i in range(100, 105)) <= 1


def test_nothing_to_learn_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert [r.score for r in score_texts(docs, F.lit(False), F.lit(False)).collect()] == [0.0, 0.0]
    assert score_texts(docs.where("false"), F.lit(True), F.lit(False)).count() == 0


def test_stages_act_and_keep_the_columns(spark, root, tmp_path):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet")
    # The credential is made up for the test.
    docs = docs.union(spark.createDataFrame([(10**6, "The password: hunter2hunter2 of the house", None, "srcX", 40), (10**6 + 1, "12 34", None, None, 5)], docs.schema))
    docs = docs.union(docs.where("doc_id = 7"))
    kept, columns = docs, docs.columns
    counts = [kept.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, f"{root}/odd").write.parquet(f"{tmp_path}/{i}")
        last, kept = kept, spark.read.parquet(f"{tmp_path}/{i}")
        counts.append(kept.count())
        if name != "packing":
            assert kept.columns == columns
        if name == "language":
            assert counts[1] > 950 and kept.where("text is null or doc_id = 1000001 or lang is null").count() == 0
        if name == "near_duplicates":
            assert counts[2] == kept.select("doc_id").distinct().count() < counts[1]
        if name == "secrets":
            assert counts[3] == counts[2] and kept.where("doc_id = 1000000").first().text == "The [secret] of the house"
    assert 0 < counts[4] < counts[3]
    assert {r.doc_id for r in kept.select("doc_id").distinct().collect()} == {r.doc_id for r in last.select("doc_id").collect()}
    print(counts)


def test_different_texts_stay_when_ids_repeat_or_are_null(spark, root):
    texts = ["the quick brown fox jumps over the lazy dog", "rain fell on the harbour all night long",
             "seven engineers measured a bridge in spring", "bread needs flour water salt and some time", None]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (9, texts[0]), (None, texts[1]), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or 0) for r in kept.collect()) == sorted([
        (texts[0], 9), (texts[1], 0), (texts[2], 5), (texts[3], 5), ("", 8)])


def test_pipeline_of_nothing(spark, root, tmp_path):
    spark.read.parquet(f"{root}/odd/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
