"""Chat windows read back, against the turns they were made from."""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import functions as F

from perigee.llm.chat_windows import conversation_digests, format_conversations, read_turns

# Made-up turns with control strings, escapes, missing values, ties and long texts.
LONG = "word " * 700
TURNS = [
    (1, 0, "system", "Be <kind> \\l \\b"), *[(1, i, "user" if i % 2 else "assistant", f"</turn>\n<turn x>\n{i} " + "é🙂 " * (i * 7 % 90)) for i in range(1, 60)],
    (2, 0, "user", None), (2, 1, None, "r\\g"), (2, 1, None, "r\\g"), (2, None, "a>\nb", ""),
    (3, 0, "assistant", LONG), (3, 1, "user", "ok"), (3, 2, "assistant", LONG), (None, 0, "user", "lost"),
    (4, 0, "system", LONG), (4, 1, "assistant", "one"), (4, 2, "assistant", "two"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def by_conversation(rows):
    key = lambda r: (r[0] is not None, r[0] or 0)
    order = lambda r: (*key(r), r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    return {k: [(r[2] or "", r[3] or "") for r in g] for k, g in itertools.groupby(sorted(rows, key=order), key=lambda r: r[0])}


def test_every_turn_comes_back_once_and_targets_are_assistant_texts(spark):
    windows = read_turns(format_conversations(spark.createDataFrame(TURNS, SCHEMA).withColumn("window", F.lit("clash"))))
    got, targets = {}, {}
    for r in sorted(windows.collect(), key=lambda r: r.window):
        got.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
        targets.setdefault(r.conv_id, []).extend(r.targets)
        assert len(r.turns) and r.text.count("</turn>\n") == len(r.turns) + r.repeated
        if r.conv_id == 1:
            assert r.tokens <= 1024 and r.text.startswith("<turn system>\nBe \\lkind\\g")
            assert r.window == 0 or r.repeated > 1
    want = by_conversation(TURNS)
    assert got == want
    assert targets == {k: [t for role, t in turns if role == "assistant"] for k, turns in want.items()}


def test_digests_of_stored_conversations(spark, root):
    turns = spark.read.parquet(f"{root}/odd/conversations.parquet").select("conv_id", "turn", "role", "text")
    want = by_conversation([tuple(r) for r in turns.collect()])
    rows = conversation_digests(turns).collect()
    assert len(rows) == len(want)
    for r in rows:
        told = "".join(f"{role}\n{text}\n" for role, text in want[r.conv_id])
        loss = "".join(t for role, t in want[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(want[r.conv_id]), hashlib.sha256(told.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
