"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within 4 of 64 bits agree on at least 4 of their 8 bytes. An inverted
index over byte positions finds such pairs: its lists hold fingerprints that
share three bytes in the same places, for 20 sets of places chosen so that any 4
shared bytes contain one whole set. Within a list the shared bytes of a pair are
tallied, pairs below the guaranteed 4 are dropped, and the bits of the rest are counted.

Copies never multiply: equal fingerprints are one entry, and a list returns links
to one member of each linked group instead of all pairs. Lists too long for one task
are dealt out again by midpoint: two fingerprints within 4 bits are both within 2
bits of some third value, which only a limited number can be.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from perigee.plans.workspace import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Members of an index list that one task compares with each other.
LIST_MEMBERS = 20_000
#: Hashes tallied, and pairs compared, at a time.
CHUNK = 1 << 16
ONES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    bounds = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = bounds[:n].tolist(), (bounds[-n:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i:i + CHUNK], ends[i:i + CHUNK])],
                          "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id``, ``fp``: the fingerprint's 64 bits as a signed long."""
    key = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(hashed, f"id {key}, fp long")


def shared_places() -> list[tuple[int, ...]]:
    """20 sets of 3 of the 8 byte positions; any 4 positions contain one of them.

    Positions fall into three classes (i mod 3). A set lies in one class, or has two
    positions in a class and one in the next.
    """
    sets = []
    for places in combinations(range(8), 3):
        classes = sorted(p % 3 for p in places)
        pair = classes[1]
        other = classes[0] + classes[2] - pair
        if len({*classes}) < 3 and other in (pair, (pair + 1) % 3):
            sets.append(places)
    return sets


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of a's members (rows) and b's (columns) are linked."""
    differ = a[:, None] ^ b[None, :]
    folded = differ | (differ >> np.uint64(4))
    folded |= folded >> np.uint64(2)
    folded |= folded >> np.uint64(1)
    other_bytes = np.bitwise_count(folded & ONES)
    return (other_bytes <= max_bits) & (np.bitwise_count(differ) <= max_bits)


def link_list(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link every member to the first one of its linked group within this list."""
    left, a, b = members, [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        edge = np.array([root])
        while len(edge) and len(left):
            reached = np.zeros(len(left), bool)
            step = max(1, 16 * CHUNK // len(left))
            for i in range(0, len(edge), step):
                reached |= _near(edge[i:i + step], left, max_bits).any(axis=0)
            edge, left = left[reached], left[~reached]
            a.append(edge)
            b.append(np.full(len(edge), root))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links(lists: DataFrame, max_bits: int) -> DataFrame:
    """Links within each row's ``members``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link_list(np.unique(m.values.to_numpy().view(np.uint64)), max_bits) for m in batch.column(0)]
            a, b = (np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in zip(*found)) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return lists.mapInArrow(link, "a long, b long")


def _index_links(distinct: DataFrame, max_bits: int, list_members: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits``, directly or through others."""
    masks = [sum(0xFF << 8 * p for p in places) for places in shared_places()]
    masks = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("places"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(masks)])
    same = Window.partitionBy("key")
    shared = cut_lineage(distinct.select("fp", F.explode(keys).alias("key"))
                         .withColumn("members", F.count(F.lit(1)).over(same)).where("members > 1"))
    short = shared.where(F.col("members") <= list_members).groupBy("key").agg(F.collect_list("fp").alias("list"))
    # All values within half of max_bits of a member of a long list; the list of a value is short.
    bits = [1 << i if i < 63 else -2**63 for i in range(64)]
    near = [0]
    for _ in range(-(-max_bits // 2)):
        near = [*{m ^ b for m in near for b in bits} | {*near}]
    long = shared.where(F.col("members") > list_members).select("fp").distinct()
    middles = (long.withColumn("middle", F.explode(F.transform(F.lit(near), lambda m: F.col("fp").bitwiseXOR(m))))
               .groupBy("middle").agg(F.collect_list("fp").alias("list")).where(F.size("list") > 1))
    return _links(short.select("list").unionByName(middles.select("list")), max_bits)


def connected(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for all nodes ``a``, ``b`` of the links but the roots; roots are the least of their component.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its least one, then every node's smaller neighbours are. Each step is an
    aggregation and a join, so a node with very many links is no group in memory.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = cut_lineage(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(low.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, list_members: int = LIST_MEMBERS) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Documents are linked at ``max_bits`` (up to 4) or fewer differing bits; the
    component is named by the least id that can be reached over links. Texts without
    words, null ones included, have fingerprint zero and are linked like others. Null
    ids take part but never name a component, unless it has no other. Repeated rows stay repeated.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees shared bytes for up to 4 differing bits")
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected(_index_links(distinct.select("fp"), max_bits, list_members))
    rooted = (distinct.join(roots, distinct.fp == roots.node, "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = rooted.join(named, "root").select("fp", "component_id")
    return marked.join(names, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-equal fingerprints of their 4-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
