"""Token ids in binary shard files with constant-time access by document key.

A store is a folder of shards in ascending key order. ``*.ids`` holds nothing
but the ids, back to back, little-endian, in 16 bits where the vocabulary
allows and else in 32. ``*.idx`` (NumPy's npz format) maps keys to positions:

* ``bits``, ``ranks``, ``sizes``: a minimal perfect hash. Level after level, keys that
  land alone on a bit keep it and the others go to the next level; the number
  of set bits before a key's own bit is its slot.
* ``prints``, ``rows``, ``copies``: per slot a fingerprint, which turns away keys
  that the shard does not hold, the first document with the key, and how many have it.
* ``keys``, ``starts``: per document its key and the ids before it (one more at the end).
  ``nulls`` documents without a key come first and are reached only by reading all.

``manifest`` is a Parquet table with a row per shard, written last. Files are
named for the task attempt that wrote them and count only if the manifest
names them, so retried and speculative tasks do no harm.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perigee.llm.token_ids import default_tokenizer, text_encoder
from perigee.plans.workspace import new_folder

BATCH_BYTES = 16_000_000
BITS_PER_KEY = 2


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys; different keys never share one (it can be undone)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct integer keys to 0..n-1; other keys get any slot or -1."""

    def __init__(self, bits: np.ndarray, ranks: np.ndarray, sizes: np.ndarray):
        self.bits, self.ranks, self.sizes = bits, ranks, sizes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = -(-BITS_PER_KEY * len(left) // 64) * 64
            at = (_mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            hits = np.bincount(at, minlength=size)
            levels.append(hits == 1)
            left = left[hits[at] > 1]
        flat = np.concatenate(levels) if levels else np.zeros(0, bool)
        words = np.packbits(flat, bitorder="little").view(np.uint64)
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        return cls(words, ranks, np.array([len(x) for x in levels], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = (_mix(keys[left], level) % np.uint64(size)).astype(np.int64) + base
            word, inside = bit >> 6, (bit & 63).astype(np.uint64)
            hit = (self.bits[word] >> inside) & np.uint64(1) == 1
            before = np.bitwise_count(self.bits[word] & ((np.uint64(1) << inside) - np.uint64(1)))
            found[left[hit]] = (self.ranks[word] + before)[hit]
            left, base = left[~hit], base + size
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Where each document of a shard lies in its payload."""

    def __init__(self, arrays):
        self.__dict__.update({name: arrays[name] for name in
                              ("keys", "starts", "nulls", "prints", "rows", "copies")})
        self.hash = PerfectHash(arrays["bits"], arrays["ranks"], arrays["sizes"])

    @staticmethod
    def pack(keys: list[int | None], lengths: list[int]) -> bytes:
        """The index of documents given in key order, those without a key first."""
        nulls = keys.count(None)
        filled = np.array(keys[nulls:], np.int64)
        distinct, first, copies = np.unique(filled, return_index=True, return_counts=True)
        hashed = PerfectHash.build(distinct)
        order = np.empty(len(distinct), np.int64)
        order[hashed.slots(distinct)] = np.arange(len(distinct))
        out = io.BytesIO()
        np.savez(out, keys=np.concatenate([np.zeros(nulls, np.int64), filled]), nulls=nulls,
                 starts=np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]),
                 bits=hashed.bits, ranks=hashed.ranks, sizes=hashed.sizes,
                 prints=_fingerprints(distinct)[order], rows=(first + nulls)[order], copies=copies[order])
        return out.getvalue()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; 0 documents if it isn't here."""
        if not len(self.rows):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        slots = self.hash.slots(keys)
        first = self.rows[slots]
        here = (slots >= 0) & (self.prints[slots] == _fingerprints(keys)) & (self.keys[first] == keys)
        return np.where(here, first, 0), np.where(here, self.copies[slots], 0)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder: a plain path or any address that pyarrow knows."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1)
                                  if folder.startswith("file:/") and not folder.startswith("file://") else folder)


@lru_cache(maxsize=4)
def _index(folder: str, shard: str) -> ShardIndex:
    files, root = _open(folder)
    with files.open_input_file(f"{root}/{shard}.idx") as f:
        return ShardIndex(np.load(io.BytesIO(f.read())))


def write_token_store(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_path: str | None = None) -> None:
    """Encode every whole text, end id last, into a new store at ``folder``.

    The key is an integer column. Documents without a key come first; repeated
    keys are all kept, side by side in no set order, and split over shards if
    they are many. A null text is an empty one. An empty table gives a store without documents.
    """
    path = tokenizer_path or default_tokenizer()
    dtype = "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 2**16 else "<u4"
    width = np.dtype(dtype).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path, dtype)
        task = TaskContext.get()
        shard = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}"
        keys, lengths, out = [], [], None
        files, root = _open(folder)
        for batch in batches:
            if out is None and batch.num_rows:
                files.create_dir(root)
                out = files.open_output_stream(f"{root}/{shard}.ids")
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py())
                out.write(ids)
                keys.append(key)
                lengths.append(len(ids) // width)
        if out is None:
            return
        out.close()
        with files.open_output_stream(f"{root}/{shard}.idx") as f:
            f.write(ShardIndex.pack(keys, lengths))
        known = [k for k in keys if k is not None]
        yield pa.RecordBatch.from_pylist([{
            "part": task.partitionId(), "shard": shard, "width": width, "documents": len(keys), "ids": sum(lengths),
            "first_key": known[0] if known else None, "last_key": known[-1] if known else None}], schema=pa.schema([
                ("part", pa.int32()), ("shard", pa.string()), ("width", pa.int32()), ("documents", pa.int64()),
                ("ids", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64())]))

    # The second column only spreads a key that very many documents share.
    texts = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("binary").alias("text"))
    shards = (texts.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key").mapInArrow(
        write, "part int, shard string, width int, documents long, ids long, first_key long, last_key long"))
    shards.write.parquet(f"{folder}/manifest")


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest, a row per shard, with the ids of all shards before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder}/manifest")
            .withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0))))


def _documents(payload, index: ShardIndex, rows, width: int, base: int) -> Iterator[pa.RecordBatch]:
    """Read the given documents of a shard, in batches of limited size."""
    out, size = [], 0
    for row in rows:
        a, b = int(index.starts[row]), int(index.starts[row + 1])
        ids = payload.read_at((b - a) * width, a * width)
        if width == 2:
            ids = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
        out.append((None if row < index.nulls else int(index.keys[row]), base + a, b - a, ids))
        size += len(ids)
        if size >= BATCH_BYTES:
            yield _batch(out)
            out, size = [], 0
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["key", "start", "n_tokens", "ids"])


DOCUMENT = "key long, start long, n_tokens long, ids binary"


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store, each found through the index: key, start, n_tokens, ids (32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (s for b in batches for s in b.to_pylist()):
            files, root = _open(folder)
            index = _index(folder, shard["shard"])
            first, copies = index.find(np.unique(index.keys[index.nulls:]))
            rows = np.repeat(first, copies) + _counted(copies)
            with files.open_input_file(f"{root}/{shard['shard']}.ids") as payload:
                yield from _documents(payload, index, [*range(int(index.nulls)), *rows.tolist()],
                                      shard["width"], shard["base"])

    shards = _shards(spark, folder).select("shard", "width", "base")
    # One task per shard; a shard's size was bounded when it was written.
    return shards.repartition(spark.sparkContext.defaultParallelism * 4, "shard").mapInArrow(read, DOCUMENT)


def _counted(copies: np.ndarray) -> np.ndarray:
    """0, 1, ... for each group of so many copies."""
    ends = np.cumsum(copies)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - copies, copies)


def fetch_documents(keys: DataFrame, folder: str, key_col: str = "doc_id") -> DataFrame:
    """The documents of the wanted keys, read one by one at the places the index gives.

    Keys that the store does not hold, and null keys, give no row; a key asked
    for twice is answered twice. The driver holds a row per shard.
    """
    shards = [s.asDict() for s in _shards(keys.sparkSession, folder).orderBy("part").collect()
              if s["first_key"] is not None]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        for batch in batches:
            wanted = np.sort(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64))
            for s in shards:
                here = wanted[np.searchsorted(wanted, s["first_key"]):np.searchsorted(wanted, s["last_key"], "right")]
                if len(here):
                    index = _index(folder, s["shard"])
                    first, copies = index.find(here)
                    rows = np.repeat(first, copies) + _counted(copies)
                    with files.open_input_file(f"{root}/{s['shard']}.ids") as payload:
                        yield from _documents(payload, index, rows.tolist(), s["width"], s["base"])

    wanted = keys.select(F.col(key_col).cast("long").alias("key")).where("key IS NOT NULL")
    return wanted.repartitionByRange("key").mapInArrow(fetch, DOCUMENT)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of all documents, read them back by key and return their places and checksums."""
    folder = new_folder(spark, "token-store")
    write_token_store(spark.read.parquet(f"{data_dir}/documents.parquet"), folder)
    return read_token_store(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
