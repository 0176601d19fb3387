"""Mine hard negatives: for an anchor and one of its positives, near vectors of other labels.

All scores are inner products of whole numbers, found without multiplying. For every
eight dimensions of an anchor, a table holds the sum of each subset of its components.
Candidates are kept as bit planes: the byte for eight dimensions at one binary digit is
the index of the subset that has this digit set. Adding up the looked-up sums and
doubling from digit to digit gives the full score, exactly.

Candidates lie in shards of limited size, anchors in blocks, and every block is sent to every shard
(once for rows of the anchors' labels, once for the others), so no label, no anchors and no
candidates are ever gathered in one place. Only each shard's best rows go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.llm.vector_shards import each_block, shard_count, usable
from perigee.plans.workspace import cut_lineage

SCALE = 256
SHARD_ROWS, BLOCK_ANCHORS = 32768, 256
#: Candidates scored at a time, so that their sums stay in the processor's cache.
STEP_ROWS = 256
GROUP = 8
PACKED = "shard long, ids binary, labels binary, planes binary, digits int"
ROW = "id long, label long, vector array<double>"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(256 x) as 64-bit integers, or as Python's where one would not fit."""
    if np.abs(vectors).max(initial=0) < 2.0**54:
        return np.floor(vectors * SCALE).astype(np.int64)
    return np.array([[int(x) * SCALE if abs(x) >= 2.0**53 else int(np.floor(x * SCALE)) for x in row] for row in vectors], object)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Binary digits of two's complement, most significant first: (digits, groups of dimensions, rows) bytes."""
    digits = 1 + max((int(n).bit_length() for n in (numbers.max(initial=0), numbers.min(initial=0))), default=0)
    planes = [np.packbits(((numbers >> d) & 1).astype(np.uint8), axis=1, bitorder="little").T for d in reversed(range(digits))]
    return np.stack(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for each group of eight dimensions, the sum of every subset of components."""
    padded = np.concatenate([anchors, np.zeros((len(anchors), -anchors.shape[1] % GROUP), anchors.dtype)], axis=1)
    grouped = padded.reshape(len(anchors), -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((len(grouped), 2**GROUP, len(anchors)), anchors.dtype)
    for i in range(GROUP):
        sums[:, 2**i:2**(i + 1)] = sums[:, :2**i] + grouped[:, i, None]
    return sums


def table_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of every candidate (rows) with every anchor (columns), by lookups, shifts and additions."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for low in range(0, len(scores), STEP_ROWS):
        total = scores[low:low + STEP_ROWS]
        looked_up = np.empty_like(total)
        for place, plane in enumerate(planes[:, :, low:low + STEP_ROWS]):
            total += total
            for table, subset in zip(sums, plane):
                np.take(table, subset, axis=0, out=looked_up, mode="clip")
                if place:
                    total += looked_up
                else:  # the sign digit of two's complement
                    total -= looked_up
    return scores


def _tables(anchors: np.ndarray, digits: int) -> np.ndarray:
    """Subset sums in the smallest type that holds every score with candidates of so many digits."""
    largest = max((sum(abs(int(x)) for x in row) for row in anchors), default=0) << digits
    return subset_sums(anchors.astype(np.int32 if largest < 2**31 else np.int64 if largest < 2**63 else object))


def _packed(shard: tuple, table: pa.Table) -> pa.Table:
    """A shard as one row, its candidates ordered by label, then id."""
    ids, labels = (table.column(c).to_numpy().astype("<i8") for c in ("id", "label"))
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((ids, labels))
    planes = bit_planes(whole_numbers(vectors[order]))
    return pa.table({"shard": [shard[0].as_py()], "ids": [ids[order].tobytes()], "labels": [labels[order].tobytes()],
                     "planes": [planes.tobytes()], "digits": pa.array([len(planes)], pa.int32())})


def _long(score) -> int:
    if not -2**63 <= score < 2**63:
        raise OverflowError("an inner product does not fit a 64-bit score")
    return int(score)


class _Shard:
    def __init__(self, row: dict):
        self.ids, self.labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
        self.digits = row["digits"]
        self.planes = np.frombuffer(row["planes"], np.uint8).reshape(self.digits, -1, len(self.ids))

    def span(self, label: int) -> tuple[int, int]:
        return tuple(np.searchsorted(self.labels, [label, label + 1]))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    rows = np.arange(len(scores))
    if len(scores) > k:
        rows = rows[scores >= np.partition(scores, -k)[-k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))][:k]


def _positives(shard: _Shard, anchors: list[dict], k: int) -> Iterator[tuple]:
    """The best rows with the anchor's own label, label by label."""
    anchors = sorted(anchors, key=lambda a: a["label"])
    labels = np.array([a["label"] for a in anchors])
    for label in np.unique(labels):
        low, high = shard.span(label)
        if low == high:
            continue
        chosen = anchors[np.searchsorted(labels, label):np.searchsorted(labels, label, "right")]
        sums = _tables(whole_numbers(np.array([a["vector"] for a in chosen])), shard.digits)
        scores, ids = table_scores(sums, shard.planes[:, :, low:high]), shard.ids[low:high]
        for anchor, column in zip(chosen, np.ascontiguousarray(scores.T)):
            yield from ((anchor["id"], ids[at], _long(column[at])) for at in _best(column, ids, k + 1) if ids[at] != anchor["id"])


def _negatives(shard: _Shard, anchors: list[dict], k: int, lowest: int, highest: int) -> Iterator[tuple]:
    """The best rows of other labels within the score limits that each positive sets."""
    sums = _tables(whole_numbers(np.array([a["vector"] for a in anchors])), shard.digits)
    for anchor, column in zip(anchors, np.ascontiguousarray(table_scores(sums, shard.planes).T)):
        limits = [(p, -(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in anchor["positives"]]
        # Most rows score below every limit; the rest is looked at for each positive.
        near = np.flatnonzero(column >= min(least for _, least, _ in limits))
        low, high = shard.span(anchor["label"])
        near = near[(near < low) | (near >= high)]
        scores, ids = column[near], shard.ids[near]
        for positive, least, most in limits:
            fits = np.flatnonzero((scores >= least) & (scores <= most))
            for at in fits[_best(scores[fits], ids[fits], k)]:
                yield anchor["id"], positive["id"], ids[at], positive["score"], _long(scores[at])


def _answered(anchors: DataFrame, packed: DataFrame, shards: int, answer: Callable, schema: str) -> DataFrame:
    """``answer(shard, anchors)`` for every block of anchors and every shard."""
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    asked = (anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors")).select("anchors"))
    names = [part.split()[0] for part in schema.split(", ")]

    def answered(shard: _Shard, block: dict) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*answer(shard, block["anchors"]))) or [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return each_block(asked, packed, shards, _Shard, answered, schema)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its nearest ``positives``.

    A negative's score lies between ``lowest`` and ``highest`` percent of the positive's: near enough
    to be hard, far enough not to be a positive with a wrong label. Scores are inner products of
    floor(256 x); higher ones come first, ties by smaller id. Columns: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id or label, and vectors that are null, empty or hold null or non-finite
    components, take no part. Rows with the same id count once (the one with the smallest label and
    vector). An anchor without positives, or a positive without such negatives, gives no rows. A
    score beyond 64 bits stops the job if it is among the best. Other columns are not read.
    """
    def clean(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
        return (named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
                .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"))

    rows, asked = cut_lineage(clean(vectors)), cut_lineage(clean(anchors))
    shards = shard_count(vectors.sparkSession, rows.count(), SHARD_ROWS)
    packed = cut_lineage(rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard")).applyInArrow(_packed, PACKED))

    def ranked(found: DataFrame, by: list[str], score: str, tie: str, k: int) -> DataFrame:
        best = Window.partitionBy(*by).orderBy(F.desc(score), tie)
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    near = _answered(asked, packed, shards, lambda shard, block: _positives(shard, block, positives),
                       "anchor_id long, positive_id long, score long")
    chosen = (ranked(near, ["anchor_id"], "score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives")))
    # Both sides grow with the anchors: neither is sent to every machine.
    hard = _answered(cut_lineage(asked.join(chosen.hint("merge"), "id")), packed, shards,
                       lambda shard, block: _negatives(shard, block, negatives, lowest, highest),
                       "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
