"""Mix documents so that their tokens meet shares per source, language and topic.

``mix_documents`` meets given shares by iterative proportional fitting: the
tokens of every combination of categories are summed, then scaled to each target in
turn until all hold at once. The factor of a combination, times a common rate, is
the probability with which its documents are drawn. Only the combinations named by
the targets are counted apart (all else is one category per dimension), so the table
on the driver has at most the product of the targets' lengths, whatever the corpus holds.

``balance_documents`` derives the targets from the measured shares, lowering only those of
values that dominate the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.plans.workspace import cut_lineage

#: Category of everything that a target does not name, null included.
OTHER = "(other)"
ROUNDS, TOLERANCE = 200, 1e-9
#: Values with less than this share of all tokens are never thinned, which bounds how many are counted apart.
SMALL = 0.01
#: How far a value may be above an even share before it counts as dominant.
LEEWAY = 1.25

Targets = Mapping[str, Mapping[str, float]]


def rake(tokens: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Scale a table so that its shares along each axis meet the targets.

    Targets of categories without tokens are left out and the others keep their
    proportions. Where targets contradict each other, the last axis holds.
    """
    table = tokens / max(tokens.sum(), 1)
    for _ in range(ROUNDS):
        before = table
        for axis, target in enumerate(targets):
            rest = tuple(i for i in range(table.ndim) if i != axis)
            have = table.sum(axis=rest)
            want = np.where(have > 0, target, 0.0)
            factor = np.divide(want / (want.sum() or 1), have, out=np.zeros_like(have), where=have > 0)
            table = table * factor.reshape([-1 if i == axis else 1 for i in range(table.ndim)])
        if np.abs(table - before).max(initial=0) < TOLERANCE:
            break
    return table


def _category(name: str, target: Mapping[str, float]) -> Column:
    return F.when(F.col(name).isin([*target]), F.col(name).cast("string")).otherwise(F.lit(OTHER))


def _draw(key: Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends on ``key`` and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(2**53))


def mix_documents(docs: DataFrame, targets: Targets, tokens: Column, key: Column, share: float = 1.0,
                  seed: int = 17) -> DataFrame:
    """Add ``tokens``, ``probability`` and ``sampled``; existing columns of these names are replaced.

    ``targets`` maps columns to the wanted token share of each value; what
    is left of 1 goes to all other values together, null included. If nothing is left,
    they keep their measured share and the targets divide the rest. ``share`` 1 takes as many
    documents as possible while every probability is at most 1, so the
    shares hold in expectation; less takes that part of it. The draw depends on
    ``key`` and ``seed`` alone: repeated keys are drawn together and a
    retried task draws the same. An empty table stays empty.
    """
    counted = docs.withColumn("tokens", tokens.cast("long"))
    return _drawn(counted, counted.select(*targets, "tokens"), targets, key, share, seed)


def _drawn(counted: DataFrame, sums: DataFrame, targets: Targets, key: Column, share: float, seed: int) -> DataFrame:
    """``counted`` with probabilities that follow from ``sums``, the tokens by value of the targets' columns."""
    categories = [_category(name, target) for name, target in targets.items()]
    values = [[*target, OTHER] for target in targets.values()]
    table = np.zeros([len(v) for v in values])
    for row in sums.groupBy(*[c.alias(f"_{i}") for i, c in enumerate(categories)]).agg(F.sum("tokens")).collect():
        table[tuple(v.index(cell) for v, cell in zip(values, row[:-1]))] = row[-1] or 0
    wanted = []
    for axis, target in enumerate(targets.values()):
        named, left = np.array([*target.values()]), 1 - sum(target.values())
        if left < TOLERANCE:
            left = table.take(-1, axis).sum() / max(table.sum(), 1)
            named = named / named.sum() * (1 - left)
        wanted.append(np.array([*named, left]))
    factors = np.divide(rake(table, wanted), table, out=np.zeros_like(table), where=table > 0)
    rates = factors / (factors.max(initial=0) or 1) * share
    chances = F.create_map(*[F.lit(x) for at in np.argwhere(table > 0) for x in (
        "\x1f".join(v[i] for v, i in zip(values, at)), float(rates[tuple(at)]))]) if table.any() else None
    chance = F.lit(share) if chances is None else F.coalesce(
        F.try_element_at(chances, F.concat_ws("\x1f", *categories)), F.lit(share))
    return counted.withColumn("probability", chance).withColumn("sampled", _draw(key, seed) < F.col("probability"))


def balanced_targets(shares: Mapping[str, float], alike: float, most: Mapping[str, float]) -> dict[str, float]:
    """Target shares of the values above their limit; all others keep their proportions.

    No value keeps more tokens than ``alike`` of the whole, and none listed in ``most`` gets a larger
    share of what is kept. The shares left to the others never fall.
    """
    capped = {v: min(s, alike) for v, s in shares.items() if s > alike and v not in most}
    kept = 1 - sum(shares[v] - c for v, c in capped.items())
    limited = {v: limit for v, limit in most.items() if shares.get(v, 0) > limit}
    return {v: c / kept * (1 - sum(limited.values())) for v, c in capped.items()} | limited


def balance_documents(docs: DataFrame, balanced: Sequence[str], most: Targets, tokens: Column, key: Column,
                      seed: int = 17) -> DataFrame:
    """Add ``tokens``, ``probability`` and ``sampled``, with targets that follow from the measured shares.

    A value of a ``balanced`` column keeps at most a quarter more of all tokens than the chance that two
    random tokens share a value of that column: values of about equal size all keep their shares, and
    no column costs more than a quarter of the tokens. ``most`` maps other columns to the largest
    share of the kept tokens that a value may have. All else, null included, keeps its proportions.
    The targets are then met, and documents drawn, as in ``mix_documents``.
    """
    names = list(dict.fromkeys([*balanced, *most]))
    counted = docs.withColumn("tokens", tokens.cast("long"))
    sums = cut_lineage(counted.groupBy(*[F.col(n).cast("string").alias(n) for n in names]).agg(F.sum("tokens").cast("double").alias("tokens")))
    total = sums.agg(F.sum("tokens")).first()[0] or 1.0
    targets = {}
    for name in names:
        by_value = sums.where(F.col(name).isNotNull()).groupBy(name).agg((F.sum("tokens") / total).alias("share"))
        alike = 1.0
        if name in balanced:
            alike = max(LEEWAY * (by_value.agg(F.sum(F.col("share") * F.col("share"))).first()[0] or 0.0), SMALL)
        large = by_value.where((F.col("share") > alike) | F.col(name).isin([*most.get(name, {})]))
        targets[name] = balanced_targets({r[0]: r[1] for r in large.collect()}, alike, most.get(name, {}))
    return _drawn(counted, sums, targets, key, 1.0, seed)


#: Columns in which no value shall dominate the corpus.
CORPUS_BALANCED = ("source", "lang")
#: No more than a tenth of tables and of texts with odd symbols.
CORPUS_MOST: Targets = {"topic": {"table": 0.05, "symbols": 0.05}}


def text_topic(text: Column) -> Column:
    """A coarse topic from a text's form: ``table``, ``symbols``, or ``prose``."""
    return (F.when(text.contains(" | "), "table").when(text.rlike("[*$%&#]{3}"), "symbols").otherwise("prose"))


def document_key(doc_id: Column, text: Column) -> Column:
    """What a document's draw depends on: its id, or its text where it has none."""
    return F.coalesce(doc_id.cast("long"), F.xxhash64(text))


def word_count(text: Column) -> Column:
    """Words of a text as a cheap measure of its tokens, with one for its end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def sampled_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance all documents by source, language and topic and say which are drawn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("topic", text_topic(F.col("text")))
    mixed = balance_documents(docs, CORPUS_BALANCED, CORPUS_MOST, word_count(F.col("text")),
                              document_key(F.col("doc_id"), F.col("text")))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")
