"""Packing and the token store against plain encoding of whole texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perigee.llm.packing import TIERS, pack_documents
from perigee.llm.token_ids import TextEncoder, default_tokenizer
from perigee.llm.token_store import PerfectHash, fetch_documents, read_token_store, write_token_store

# Invented texts: empty, null, odd white space, special tokens, other scripts, one very long.
TEXTS = ["", None, "a", "The cat's  hat.\n\nIt's 42!", "x y z\x0bv\x0cw\x1cq\x85r", "<|endoftext|> and <|ENDOFTEXT|>",
         "ÀÉ ΣΑΣ İstanbul K̊ é 日本語 🙂", "\x00 �", "word " * 9000, "same text", "same text"] + \
        [f"document {i} " * (i % 97) for i in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {(i if i != 3 else None): [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


def test_words_encode_like_whole_texts():
    encoder, tokenizer = TextEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in TEXTS:
        ids = np.frombuffer(encoder.encode(text and text.encode()), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text


def test_packing_keeps_every_id_once_with_little_padding(docs, expected):
    rows = pack_documents(docs).collect()
    whole, sequences = {}, {}
    for r in rows:
        whole.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append(r)
    assert {d: [i for _, ids in sorted(p) for i in ids] for d, p in whole.items()} == expected
    padded, steps = 0, {}
    for s in sequences.values():
        s.sort(key=lambda r: r.offset)
        ends = np.cumsum([len(r.ids) // 4 for r in s]).tolist()
        assert [r.offset for r in s] == [0, *ends[:-1]]
        assert ends[-1] <= s[0].tier and s[0].tier in TIERS
        padded += ends[-1] < s[0].tier
        steps.setdefault(s[0].step_id, set()).add(s[0].tier)
    assert padded <= 3  # one per task
    assert all(len(t) == 1 for t in steps.values())


def test_packing_an_empty_table(docs):
    assert pack_documents(docs.where("false")).count() == 0


def test_store_round_trip_and_keyed_access(spark, docs, expected, tmp_path):
    folder = str(tmp_path / "store")
    write_token_store(docs, folder)
    rows = read_token_store(spark, folder).collect()
    assert {r.key: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == expected
    start = 0
    for r in sorted(rows, key=lambda r: (r.key is not None, r.key)):
        assert r.start == start
        start += r.n_tokens
    wanted = spark.createDataFrame([(5,), (8,), (200,), (10**9,), (-4,), (None,), (5,)], "doc_id long")
    got = fetch_documents(wanted, folder).collect()
    assert sorted(r.key for r in got) == [5, 5, 8, 200]
    assert all(zlib.crc32(r.ids) == zlib.crc32(np.array(expected[r.key], "<u4").tobytes()) for r in got)


def test_store_of_repeated_keys_and_of_nothing(spark, tmp_path):
    same = spark.range(40).select(F.lit(7).alias("doc_id"), F.col("id").cast("string").alias("text"))
    write_token_store(same, str(tmp_path / "same"))
    assert read_token_store(spark, str(tmp_path / "same")).count() == 40
    assert fetch_documents(same.limit(1), str(tmp_path / "same")).count() == 40
    write_token_store(same.where("false"), str(tmp_path / "none"))
    assert read_token_store(spark, str(tmp_path / "none")).count() == 0


def test_perfect_hash_is_minimal_and_one_to_one():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 50_000))
    slots = PerfectHash.build(keys).slots(keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))
