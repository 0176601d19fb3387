"""Nearest-vector searches shard by shard: what the searches for near vectors share.

Equal vectors are one entry with its smallest ids, as many as a result can hold, so a vector
that very many rows share costs no more than any other. Entries are dealt by hash into
shards of limited size, queries into blocks. A shard's index is one row, and so is a block; both
are packed in the smallest exact type. Every block is sent to every shard's partition, where the
index comes first and the blocks stream past it: no side is gathered on one machine, and no index
is copied for each block. Only each shard's best answers go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.plans.workspace import cut_lineage

#: The most vectors in a shard, and components; fewer vectors if that lets every core have a shard of some size.
SHARD_VECTORS, SHARD_COMPONENTS, SMALL_SHARD = 32768, 2**22, 4096
BLOCK_QUERIES = 1024


class Shard(NamedTuple):
    """Distinct vectors as rows of ``vectors``; ids of row i: ``ids[starts[i]:starts[i + 1]]``, ascending."""

    vectors: np.ndarray
    ids: np.ndarray
    starts: np.ndarray


def usable(vector: Column) -> Column:
    """False for null and empty vectors and those with null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def pack(table: pa.Table, column: str = "vector") -> tuple[bytes, str, np.ndarray]:
    """Vectors of a table as bytes of the smallest type that holds them exactly, its name, and as doubles."""
    values = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("<f8")
    matrix = values.reshape(len(table), -1) if len(table) else values.reshape(0, 1)
    with np.errstate(all="ignore"):
        kind = next(t for t in ("<i2", "<f4", "<f8") if (matrix.astype(t) == matrix).all())
    return matrix.astype(kind).tobytes(), kind, matrix


def unpack(row: dict, rows: int) -> np.ndarray:
    return np.frombuffer(row["vectors"], row["kind"]).astype("<f8").reshape(rows, -1)


def shard_count(spark: SparkSession, rows: int, most: int) -> int:
    """Shards for so many rows: none above ``most``, and one per core while they are not small."""
    return max(1, -(-rows // most), min(spark.sparkContext.defaultParallelism, rows // SMALL_SHARD))


def each_block(blocks: DataFrame, index: DataFrame, shards: int, load: Callable[[dict], object],
               answer: Callable[[object, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``answer(load(index row), block)`` for every row of ``blocks`` and every shard of ``index``."""
    sent = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    tagged = index.withColumn("is_block", F.lit(False)).unionByName(
        sent.withColumn("is_block", F.lit(True)), allowMissingColumns=True)
    index_columns, block_columns = index.columns, [*blocks.columns]

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                is_block, number = (batch.column(c)[i].as_py() for c in ("is_block", "shard"))
                row = {c: batch.column(c)[i].as_py() for c in (block_columns if is_block else index_columns)}
                if not is_block:
                    held, shard = load(row), number
                elif shard == number:  # else the shard has no rows
                    yield from answer(held, row)

    return (tagged.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "is_block")
            .mapInArrow(answered, schema))


def search_shards(vectors: DataFrame, queries: DataFrame, k: int, build: Callable[[np.ndarray], bytes],
                  load: Callable[[np.ndarray, bytes], object],
                  search: Callable[[np.ndarray, np.ndarray, object, int], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]],
                  score_type: str, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` best ids for every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``, all of one length. ``build`` makes a shard's index and
    ``load`` prepares it once for all blocks. ``search`` gets queries, vectors, what was loaded and how many
    to find, and gives, part by part, the rows of queries, the rows found for them and their scores.
    A query never finds its own id. Ties go to smaller ids.
    Rows without an id take no part; equal rows count once, and so does an id among the queries.
    """
    keep = k + 1  # the query itself may be among them
    vectors, queries = vectors.where(F.col("id").isNotNull()), queries.where(F.col("id").isNotNull())
    queries = cut_lineage(queries.groupBy("id").agg(F.min("vector").alias("vector")))
    nth = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    entries = (vectors.withColumn("nth", nth).where(F.col("nth") <= keep)
               .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    entries = cut_lineage(entries)
    size = entries.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("length")).first()
    shards = shard_count(vectors.sparkSession, size["rows"], min(shard_vectors, max(1, SHARD_COMPONENTS // (size["length"] or 1))))

    def indexed(table: pa.Table) -> pa.Table:
        packed, kind, matrix = pack(table)
        ids = table.column("ids").combine_chunks()
        return pa.table({"shard": [table.column("shard")[0].as_py()], "vectors": [packed], "kind": [kind],
                         "ids": [ids.flatten().to_numpy().astype("<i8").tobytes()],
                         "starts": [np.cumsum([0, *ids.value_lengths().to_pylist()]).astype("<i8").tobytes()],
                         "index": [build(matrix)]})

    # One partition for each shard: building an index is the long part.
    index = cut_lineage(
        entries.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("long")).repartition(shards, "shard")
        .groupBy("shard").applyInArrow(indexed, "shard long, vectors binary, kind string, ids binary, starts binary, index binary"))

    def block(table: pa.Table) -> pa.Table:
        packed, kind, _ = pack(table)
        return pa.table({"vectors": [packed], "kind": [kind], "asked": [table.column("id").to_numpy().astype("<i8").tobytes()]})

    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).applyInArrow(
        block, "vectors binary, kind string, asked binary")

    def loaded(row: dict) -> tuple[Shard, object]:
        starts = np.frombuffer(row["starts"], "<i8")
        shard = Shard(unpack(row, len(starts) - 1), np.frombuffer(row["ids"], "<i8"), starts)
        return shard, load(shard.vectors, row["index"])

    def answer(held: tuple[Shard, object], row: dict) -> Iterator[pa.RecordBatch]:
        (shard, index), ids = held, np.frombuffer(row["asked"], "<i8")
        for query, found, scores in search(unpack(row, len(ids)), shard.vectors, index, keep):
            order = np.lexsort((shard.ids[shard.starts[found]], -scores, query))
            query, found, scores = query[order], found[order], scores[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < keep
            query, found, scores = query[best], found[best], scores[best]
            many = shard.starts[found + 1] - shard.starts[found]
            at = np.repeat(shard.starts[found] - np.cumsum(many) + many, many) + np.arange(many.sum())
            columns = np.repeat(ids[query], many), shard.ids[at], np.repeat(scores, many)
            other = columns[0] != columns[1]
            yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in columns], ["query_id", "vec_id", "score"])

    found = each_block(asked, index, shards, loaded, answer, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
