"""Token alignment against aligning each text by its sets of token ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from perigee.llm import token_alignment
from perigee.llm.token_alignment import align_block, align_documents, aligned_documents, token_pair

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
A, B = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
A.encode_special_tokens = True


def piece_bytes(i):
    piece = B.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if B.is_byte(i) else piece.replace("▁", " ").encode()


def byte_token(i, letters={}):
    if not letters:  # every byte's own letter, as the tokenizer writes it
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters.update({chr(b): b for b in printable})
        letters.update({chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*printable}))})
    return bytes(letters[c] for c in A.id_to_token(i))


def groups(text):
    """[(A ids, B ids)] of a text, or nothing if a tokenizer changes it."""
    if not text:
        return []
    a, b = A.encode(" " + text, add_special_tokens=False).ids, B.encode(text)
    bytes_a, bytes_b = [byte_token(i) for i in a], [piece_bytes(i) for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    out, ends = [], []
    for parts in (bytes_a, bytes_b):
        at = 0
        ends.append([at := at + len(p) for p in parts])
    start_a = start_b = 0
    for cut in sorted({*ends[0]} & {*ends[1]}):
        stop_a, stop_b = ends[0].index(cut, start_a) + 1, ends[1].index(cut, start_b) + 1
        out.append((a[start_a:stop_a], b[start_b:stop_b]))
        start_a, start_b = stop_a, stop_b
    return out


def expected(docs):
    aligned = [(i, groups(t)) for i, t in docs]
    held, rows = defaultdict(int), Counter()
    links = [Counter((a, b) for own_a, own_b in found for a in own_a for b in own_b) for _, found in aligned]
    for own in links:
        for pair in own:
            held[pair] += 1
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    for (i, found), own in zip(aligned, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        rows[(i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), own.total(),
              sum(n for p, n in own.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in own.items()),
              hashlib.sha256(text.encode()).hexdigest() if found else "")] += 1
    return rows


ODD = [None, "", " ", "  ", "a", "a ", " a", "a  b", "a   b ", "a\n b", "a\n  b", "\n", "x \n y", "don't 'll 's", "<|endoftext|> </s> <unk> <0x0A>",
       "under▁score and more", "é́    x \U0001f600\U0001f1e9\U0001f1ea", "a\x00b \x1c c", "日本語の文章 です", "\t\ttab", "a\r\n b",
       "﻿mark", "ﬁ ½ Å"]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab c.'\n\t 1é▁ <>|s日"), max_size=14), max_size=6))
def test_words_give_the_ids_of_whole_texts(texts):
    coder = token_pair(*PATHS)
    assert coder.by_word and coder.encode(texts) == [*coder._encode(texts)]


LONG = ["word by word, " * 300, "x" * 3000, "aab" * 700 + " end", "ab1 " * 40 + "é" * 900]


def test_lanes_and_large_groups_change_nothing(monkeypatch):
    texts = [t or "" for t in ODD + LONG]
    whole = align_block(token_pair(*PATHS), 0, [*range(len(texts))], texts)
    monkeypatch.setattr(token_alignment, "LANE_TOKENS", 3)
    monkeypatch.setattr(token_alignment, "GROUP_LINKS", 2)
    assert align_block(token_pair(*PATHS), 0, [*range(len(texts))], texts) == whole


@pytest.mark.parametrize("block_bytes", [60, 2**20])
def test_odd_texts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    docs = [*enumerate(ODD + LONG), (3, "a"), (3, "a"), (None, "a b")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, block int, pair string")
    assert Counter(tuple(r) for r in align_documents(table, *PATHS).collect()) == expected(docs)
    assert align_documents(table.where("false"), *PATHS).collect() == []


def test_all_documents(spark, root):
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/odd/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in aligned_documents(spark, f"{root}/odd").collect()) == expected(docs)
