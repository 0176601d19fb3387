"""Score texts by a word model: deleted interpolation of bigram, unigram and uniform estimates.

A text is its words and an end mark; the mark is also the context of the next text's first word.
The weights of the three estimates depend on how often the context occurs (in powers of
two). Expectation-maximisation learns them on a part of the learning texts, against
counts from which that part is deleted.

Counts of word pairs need more room than any task has, so texts are stored in blocks of limited
size. A block asks for the counts of its distinct words and pairs, as sorted
64-bit hashes cut into ranges. Each range sums what all blocks hold and answers every
block in the order it asked. Frequent words weigh no more than rare ones: a block names each once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from perigee.plans.workspace import new_folder

#: Text bytes in a block, and in all blocks for each range of hashes.
BLOCK_BYTES, RANGE_BYTES = 8_000_000, 12_000_000
END = np.uint64(xxh64_intdigest(b" "))
#: Roles of texts: counted, counted and used for the weights, only scored.
COUNTED, DELETED, SCORED = 0, 1, 2
CONTEXTS, EM_ROUNDS = 32, 60
#: Steps per factor of two in which probability ratios are told apart when weights are learned.
RATIO_STEPS = 8


def text_blocks(docs: DataFrame, id_col: str, text_col: str, role: Column) -> DataFrame:
    """Rows of many compressed texts with one role each: ``block``, ``role``, ``ids``, ``lengths``, ``texts``."""
    key = docs.schema[id_col].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        kept: dict[int, list] = {COUNTED: [], DELETED: [], SCORED: []}
        size, id_type = dict.fromkeys(kept, 0), pa.null()

        def block(role: int) -> pa.RecordBatch:
            nonlocal number
            ids, texts = zip(*kept[role])
            number, kept[role], size[role] = number + 1, [], 0
            packed = pa.compress(b"".join(texts), "zstd", asbytes=True)
            return pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([role], pa.int32()), pa.array([ids], pa.list_(id_type)),
                pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([packed], pa.binary())],
                ["block", "role", "ids", "lengths", "texts"])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, text, role in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py() or b""
                kept[role].append((key, text))
                size[role] += len(text) + 100
                if size[role] >= BLOCK_BYTES:
                    yield block(role)
        yield from (block(role) for role in kept if kept[role])

    return docs.select(F.col(id_col), F.col(text_col).cast("binary"), role.alias("role")).mapInArrow(
        gather, f"block long, role int, ids array<{key}>, lengths array<long>, texts binary")


def _tokens(lengths: np.ndarray, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block's texts, an end mark after each, and the texts' first places."""
    texts = pa.decompress(packed, int(lengths.sum()), "zstd", asbytes=True) if lengths.sum() else b""
    parts, at = [], 0
    for n in lengths.tolist():
        words = texts[at:at + n].lower().split()
        parts += [np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), END[None]]
        at += n
    sizes = [len(p) + 1 for p in parts[::2]]
    return np.concatenate(parts), np.cumsum([0, *sizes[:-1]])


def _keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each token, its context and the pair; pairs are odd, single words even."""
    before = np.concatenate([END[None], tokens[:-1]])
    pair = before * np.uint64(0x9E3779B97F4A7C15) + tokens
    pair = (pair ^ (pair >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    single = ~np.uint64(1)
    return tokens & single, before & single, (pair ^ (pair >> np.uint64(32))) | np.uint64(1)


def _ask(ranges: int):
    """Each block's distinct hashes and their counts, by range."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            tokens, _ = _tokens(np.array(row["lengths"]), row["texts"])
            word, _, pair = _keys(tokens)
            keys, counts = np.unique(np.concatenate([word, pair]), return_counts=True)
            cuts = np.searchsorted(keys, (np.arange(1, ranges) * (2**64 // ranges)).astype(np.uint64)) if ranges > 1 else []
            parts = [(i, k, c) for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts.astype("<u4"), cuts))) if len(k)]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _, _ in parts], pa.int32()), pa.array([row["block"]] * len(parts), pa.int64()),
                pa.array([row["role"]] * len(parts), pa.int32()), pa.array([k.tobytes() for _, k, _ in parts], pa.binary()),
                pa.array([c.tobytes() for _, _, c in parts], pa.binary())], ["range", "block", "role", "keys", "counts"])

    return ask


ANSWER = ("block long, range int, counts binary, fewer binary, tokens long, types long, fewer_tokens long, fewer_types long")


def _answer(table: pa.Table) -> pa.Table:
    """Sum a range over all blocks; ``fewer`` leaves out the deleted part. One more row has the totals of single words."""
    role = np.array(table.column("role").to_pylist())
    keys = [np.frombuffer(k, "<u8") for k in table.column("keys").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, "<u4") for c in table.column("counts").to_pylist()])
    sizes = [len(k) for k in keys]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    role_of = np.repeat(role, sizes)
    sums = {name: np.bincount(at, counts * (role_of <= last), len(distinct)).astype("<u4")
            for name, last in (("counts", DELETED), ("fewer", COUNTED))}
    single = distinct & np.uint64(1) == 0
    ends = np.cumsum(sizes)[:-1]
    pack = lambda x: pa.compress(x.tobytes(), "zstd", asbytes=True)
    number = table.column("range")[0].as_py()
    rows = [{"block": b, "range": number, "counts": pack(sums["counts"][i]),
             "fewer": pack(sums["fewer"][i]) if r == DELETED else None}
            for b, r, i in zip(table.column("block").to_pylist(), role, np.split(at, ends))]
    totals = {f"{prefix}{what}": int(value) for prefix, s in (("", sums["counts"]), ("fewer_", sums["fewer"]))
              for what, value in (("tokens", s[single].sum(dtype=np.int64)), ("types", np.count_nonzero(s[single])))}
    schema = pa.schema([("block", pa.int64()), ("range", pa.int32()), ("counts", pa.binary()), ("fewer", pa.binary()),
                        *[(f"{p}{w}", pa.int64()) for p in ("", "fewer_") for w in ("tokens", "types")]])
    return pa.Table.from_pylist([*rows, {"range": number} | totals], schema=schema)


def _counts(tokens: np.ndarray, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token, its context and the pair, from the answers to this block."""
    word, before, pair = _keys(tokens)
    keys = np.unique(np.concatenate([word, pair]))
    parts = sorted(zip(answers.column("range").to_pylist(), answers.column(column).to_pylist()))
    counts = np.concatenate([np.frombuffer(_unpack(packed), "<u4") for _, packed in parts]).astype(np.float64)
    return tuple(counts[np.searchsorted(keys, k)] for k in (word, before, pair))


def _unpack(packed: bytes) -> bytes:
    return pa.input_stream(pa.py_buffer(packed), compression="zstd").read()


def _estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: int, types: int):
    """Context class of each token and its bigram, unigram and uniform estimates."""
    context = np.where(before > 0, 1 + np.log2(np.maximum(before, 1)).astype(int), 0)
    bigram = np.divide(pair, before, out=np.zeros_like(pair), where=before > 0)
    return np.minimum(context, CONTEXTS - 1), bigram, word / max(tokens, 1), 1 / (types + 1)


def learn_weights(context: np.ndarray, ratios: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of (bigram, unigram, uniform) for each context class, by expectation-maximisation.

    ``ratios`` are the estimates divided by the uniform one, ``n`` how often they occurred.
    Every class starts from, and is drawn slightly to, even weights, so none becomes 0.
    """
    weights = np.full((CONTEXTS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    for _ in range(EM_ROUNDS):
        share = weights[context] * ratios
        share *= (n / share.sum(axis=1))[:, None]
        gathered = np.stack([np.bincount(context, s, CONTEXTS) for s in share.T], axis=1) + (weights > 0) * 0.5
        weights = gathered / gathered.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn: Column, weigh: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all whole texts by a model of those for which ``learn`` holds.

    ``weigh`` marks the part of them on which the weights are learned. Columns: the id,
    ``n_tokens``, ``n_known`` (tokens that were learned), ``train_tokens``, ``base_score`` (unigrams
    with one added to each count) and ``score`` (the interpolated model). A null text is an empty
    one: its end mark. Null and repeated ids are scored row by row. With nothing to learn
    from, every estimate is uniform. Counts hold for hashes of words, which differ but for a chance of about 1 in 2**63 a pair.
    """
    spark, key = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    folder = new_folder(spark, "language-model")
    role = F.when(~F.coalesce(learn, F.lit(False)), SCORED).when(weigh, DELETED).otherwise(COUNTED)
    text_blocks(docs, id_col, text_col, role).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    ranges = max(1, -(-size // RANGE_BYTES))
    asked = blocks.mapInArrow(_ask(ranges), "range int, block long, role int, keys binary, counts binary")
    asked.groupBy("range").applyInArrow(_answer, ANSWER).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    totals = answers.where("block IS NULL").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
        "tokens", "types", "fewer_tokens", "fewer_types")]).first()
    answers = answers.where("block IS NOT NULL").select("block", "range", "counts", "fewer")

    def ratios(block: pa.Table, told: pa.Table) -> pa.Table:
        tokens, _ = _tokens(np.array(block.column("lengths")[0].as_py()), block.column("texts")[0].as_py())
        context, two, one, even = _estimates(*_counts(tokens, told, "fewer"), totals["fewer_tokens"], totals["fewer_types"])
        step = lambda p: np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-300) / even) * RATIO_STEPS), -10_000).astype(int)
        found, n = np.unique(np.stack([context, step(two), step(one)]), axis=1, return_counts=True)
        return pa.table({"context": pa.array(found[0], pa.int32()), "two": pa.array(found[1], pa.int32()),
                         "one": pa.array(found[2], pa.int32()), "n": pa.array(n, pa.int64())})

    # The classes are few: contexts times steps of two ratios.
    seen = (blocks.where(F.col("role") == DELETED).groupBy("block").cogroup(answers.where("fewer IS NOT NULL").groupBy("block"))
            .applyInArrow(ratios, "context int, two int, one int, n long")
            .groupBy("context", "two", "one").agg(F.sum("n").alias("n")).toPandas())
    ratio = lambda s: np.where(s > -10_000, 2.0 ** (s / RATIO_STEPS), 0.0)
    weights = learn_weights(seen.context.to_numpy(int), np.stack(
        [ratio(seen.two.to_numpy(float)), ratio(seen.one.to_numpy(float)), np.ones(len(seen))], axis=1), seen.n.to_numpy(float))

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        tokens, starts = _tokens(np.array(block.column("lengths")[0].as_py()), block.column("texts")[0].as_py())
        word, before, pair = _counts(tokens, told, "counts")
        context, two, one, even = _estimates(word, before, pair, totals["tokens"], totals["types"])
        w = weights[context] if totals["tokens"] else np.array([[0.0, 0.0, 1.0]])
        logs = np.log10(w[:, 0] * two + w[:, 1] * one + w[:, 2] * even)
        base = np.log10((word + 1) / (totals["tokens"] + totals["types"] + 1))
        each = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            id_col: block.column("ids").combine_chunks().flatten(), "n_tokens": each(np.ones(len(tokens), int)),
            "n_known": each((word > 0).astype(int)), "train_tokens": np.full(len(starts), totals["tokens"]),
            "base_score": each(base), "score": each(logs)})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"{id_col} {key}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = lambda key: F.crc32(key.cast("string").cast("binary")) % 7
    scored = score_texts(docs, fold(F.col("doc_id")) != 2, fold(F.col("doc_id")) == 3)
    return scored.select("doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
