"""Text rules and host verdicts against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from perigee.llm.host_rules import judge_by_host, judged_documents

SCHEMA = "doc_id long, text string, source string, host string, n_words string"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + n for i, w in enumerate(windows) if often[w] > 1 for n in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered))


def broken(m):
    words, chars, symbols, lines, same, repeated = m
    return (words < 50, 100 * repeated > 50 * words, 10 * symbols > words, 10 * same > 3 * lines, not 3 * words <= chars <= 10 * words)


def dropped_hosts(docs):
    """The beta prior by moments, written out host by host."""
    by_host = defaultdict(list)
    for _, text, host in docs:
        if host is not None:
            by_host[host].append(broken(measured(text)))
    total, out = sum(map(len, by_host.values())), set()
    for rule in range(5):
        counts = {h: (sum(b[rule] for b in bs), len(bs)) for h, bs in by_host.items()}
        mean = sum(f for f, _ in counts.values()) / max(total, 1)
        prior = total
        if 0 < mean < 1:
            spread = sum(n * (f / n - mean) ** 2 for f, n in counts.values()) / (mean * (1 - mean))
            free = len(counts) - 1
            alike = (spread - free) / max(total - sum(n * n for _, n in counts.values()) / total - free, 1)
            prior = 1 / min(max(alike, 1 / (1 + total)), 1) - 1
        out |= {h for h, (f, n) in counts.items() if (f + prior * mean) / (n + prior) > 0.5}
    return out


def check(docs, rows):
    bad = dropped_hosts(docs)
    expected = Counter()
    for doc, text, host in docs:
        m = measured(text)
        base = any(broken(m)[:2])
        expected[(doc, host, *m, base, host in bad, not base and host not in bad)] += 1
    got = Counter(tuple(r[c] for c in ["doc_id", "host", *MEASURES, "base_failed", "host_failed", "kept"]) for r in rows)
    assert got == expected
    return bad


def test_hosts_that_mostly_fail_are_dropped(spark):
    good = " ".join(f"word{i}" for i in range(80))
    table = " | ".join(f"cell{i}" for i in range(60))
    docs = [(i, good + f" {i}", f"good{i % 5}") for i in range(60)] + [(100 + i, table + f" {i}", "tables") for i in range(40)]
    docs += [(200, good, "tables"), (201, table, "once"), (202, good, None), (203, table, None)]
    rows = judge_by_host(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)).collect()
    assert check(docs, rows) >= {"tables"}
    kept = {r.doc_id for r in rows if r.kept}
    assert 200 not in kept and {0, 59, 202, 203} <= kept


def test_odd_texts(spark):
    texts = [None, "", " \t\n\r\x0b\x0c ", "a b", "a b c", "a b c a b c", "x x x x", "x x x x x", "a b c d a b c", "   x", "é # |é\n\né # |é\n é # |é",
             "same\nsame\r\nsame\n" * 3, "\U0001f600 b " * 40, "one two three four " * 5000, "<" * 30000]
    docs = [(i, t, "h" if i % 2 else None) for i, t in enumerate(texts)] + [(5, "a b c a b c", "h")] * 3
    check(docs, judge_by_host(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)).collect())


@pytest.mark.parametrize("bits", [3, 62])
def test_clashing_hashes_and_texts_beyond_the_keys(spark, monkeypatch, bits):
    monkeypatch.setattr("perigee.llm.host_rules.PLACE_BITS", bits)
    random = Random(5)
    docs = [(i, " ".join(random.choices("abc", k=random.randint(3, 60))), "h") for i in range(60)]
    check(docs, judge_by_host(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)).collect())


def test_empty_table(spark):
    assert judge_by_host(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_all_documents(spark, root, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
    check(docs, judged_documents(spark, f"{root}/{folder}").collect())
