"""Format conversations as training windows of limited length, natively in Spark SQL.

Template, one block per turn::

    <turn ROLE>
    TEXT</turn>

Inside roles and texts a backslash, ``<`` and ``>`` become ``\\b``, ``\\l`` and ``\\g``, so no
text can hold a control string, and the change is undone exactly.

A conversation is cut between turns where the running sum of its turns' tokens
enters a new stretch of half the room; a turn longer than that stands alone. So a
window's new turns fit its room unless a single turn is longer. Every later window
repeats the opening system turn and the latest turns before it, up to
``history_tokens``. Only new assistant texts are trained on: the loss spans
leave out whatever is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 192
#: Tokens of the template around a turn.
TURN_TOKENS = 4
CODES = {"\\": "\\b", "<": "\\l", ">": "\\g"}
END = "</turn>\n"


def escape(text: Column) -> Column:
    for plain, code in CODES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _tokens(text: Column) -> Column:
    """Words and marks of a text, about what a tokenizer makes of it."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")) + TURN_TOKENS


def _windows_of_turns(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Number each turn's own window and the last one that repeats it."""
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = Window.partitionBy("conv").orderBy("start").rangeBetween(Window.currentRow, history)
    opening = F.when((F.col("role") == "system") & (F.col("place") == 1), F.col("tokens")).otherwise(0)
    placed = (
        turns.withColumn("tokens", _tokens(F.col("text")).cast("long"))
        .withColumns({"place": F.row_number().over(order), "start": F.coalesce(F.sum("tokens").over(before), F.lit(0))})
        .withColumn("half", F.greatest(F.floor((budget - history - F.first(opening).over(whole)) / 2), F.lit(1)))
        .withColumn("alone", F.col("tokens") > F.col("half"))
        .withColumn("stretch", F.struct(
            F.sum(F.col("alone").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("long_turns"),
            F.col("alone"), F.floor(F.col("start") / F.col("half")).alias("cell")))
        .withColumn("window", F.sum((F.lag("stretch").over(order) != F.col("stretch")).cast("int")).over(
            order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("window", F.coalesce("window", F.lit(0))))
    return placed.withColumn("last", F.when(
        (F.col("role") == "system") & (F.col("place") == 1), F.max("window").over(whole)).otherwise(F.max("window").over(near)))


def format_conversations(turns: DataFrame, budget_tokens: int = BUDGET_TOKENS,
                         history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``text``, ``loss_spans``, ``repeated``, ``tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    Turns are taken in order of ``turn``, nulls first, ties by role and text; repeated
    rows stay repeated turns. A null role or text is an empty one, and turns without
    ``conv_id`` form one conversation. ``loss_spans`` are ``{start, length}`` in code
    points of ``text``. ``repeated`` counts the blocks at its start that an earlier window had.
    The lengths of one conversation meet in one task, its texts only window by window.
    """
    read = turns.select(F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    used = (_windows_of_turns(read, budget_tokens, history_tokens)
            .select("conv", "place", "role", "text", "tokens", F.col("window").alias("own"),
                    F.explode(F.sequence("window", "last")).alias("window")))
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">\n"))
    blocks = used.select(
        "conv", "window", "tokens", F.struct(
            "place", head.alias("head"), escape(F.col("text")).alias("body"),
            (F.col("own") != F.col("window")).alias("old"),
            (F.col("role") == "assistant").alias("target")).alias("block"))
    grouped = blocks.groupBy("conv", "window").agg(
        F.array_sort(F.collect_list("block")).alias("blocks"), F.sum("tokens").alias("tokens"))
    spans = F.aggregate(
        "blocks", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
        lambda acc, b: F.struct(
            (acc["at"] + F.length(b["head"]) + F.length(b["body"]) + len(END)).alias("at"),
            F.when(b["target"] & ~b["old"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(b["head"])).alias("start"), F.length(b["body"]).alias("length")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return grouped.select(
        F.col("conv").alias("conv_id"), "window",
        F.array_join(F.transform("blocks", lambda b: F.concat(b["head"], b["body"], F.lit(END))), "").alias("text"),
        spans.alias("loss_spans"), F.size(F.filter("blocks", lambda b: b["old"])).alias("repeated"), "tokens")


def read_turns(windows: DataFrame) -> DataFrame:
    """Undo the formatting: add ``turns``, the ``{role, text}`` that are new in each window, and ``targets``, the texts under the loss."""
    blocks = F.split("text", END, -1)
    new = F.slice(blocks, F.col("repeated") + 1, F.size(blocks) - 1 - F.col("repeated"))
    return windows.withColumns({
        "turns": F.transform(new, lambda b: F.struct(
            unescape(F.substring(F.substring_index(b, ">\n", 1), len("<turn ") + 1, F.length(b))).alias("role"),
            unescape(F.substring(b, F.locate(">\n", b) + 2, F.length(b))).alias("text"))),
        "targets": F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the output back and digest each one's turns and trained texts."""
    told = read_turns(format_conversations(turns)).select(
        "conv_id", F.length("text").alias("chars"), F.struct(
            "window", F.size("turns").alias("n"), F.array_join("targets", "").alias("loss"),
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("told"),
        ).alias("part"))
    whole = told.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return whole.select(
        "conv_id", F.aggregate("parts.n", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_turns"),
        F.sha2(F.array_join("parts.told", ""), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars", F.size("parts").alias("n_windows"))
