"""Hierarchical packing of documents into training windows of several lengths.

Context sizes form tiers (64, 128, ... 2048 tokens by default). A document's
full windows of the longest size stand alone; what remains is routed to the
smallest tier that holds it. Each tier, longest first, opens a window per piece
and fills the gap with whole pieces of shorter tiers, cutting one piece where
nothing fits whole. Only windows without a gap are emitted, so padding is
limited to one window per task. Windows of one tier are then grouped into steps
of similar attention cost, so the ranks of a training step finish together.

Packing needs no shuffle: every task packs the documents it reads, in memory
that does not grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perigee.llm.token_ids import default_tokenizer, text_encoder

TIERS = (64, 128, 256, 512, 1024, 2048)
STEP_WINDOWS = 8
ID_BYTES = 4
#: Tokens gathered before a round of packing; a task's memory is a few times this.
ROUND_TOKENS = 1_000_000
#: Bytes of ids in one batch handed back to Spark.
BATCH_BYTES = 16_000_000


@dataclass(slots=True)
class Piece:
    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * ID_BYTES
        return (Piece(self.doc, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc, self.start + tokens, self.ids[at:], self.doc_tokens))


@dataclass
class TierPacker:
    """Packs one task's pieces; ``windows`` yields (tier, step, pieces)."""

    tiers: tuple[int, ...] = TIERS
    step_windows: int = STEP_WINDOWS
    pool: dict[int, list[Piece]] = field(init=False)
    ready: dict[int, list[list[Piece]]] = field(init=False)
    waiting: int = 0
    steps: int = 0

    def __post_init__(self):
        self.tiers = tuple(sorted(self.tiers))
        self.pool = {t: [] for t in self.tiers}
        self.ready = {t: [] for t in self.tiers}

    def add(self, piece: Piece) -> None:
        """Take a document: full longest windows stand alone, the rest is routed to its tier."""
        longest, size = self.tiers[-1], self.tiers[-1] * ID_BYTES
        self.waiting += piece.length
        whole = piece.length // longest
        for i in range(whole):
            ids = piece.ids[i * size:(i + 1) * size]
            self.ready[longest].append([Piece(piece.doc, piece.start + i * longest, ids, piece.doc_tokens)])
        self._route(piece.cut(whole * longest)[1] if whole else piece)

    def _route(self, piece: Piece) -> None:
        if piece.ids:
            self.pool[next(t for t in self.tiers if piece.length <= t)].append(piece)

    def _fill(self, tier: int, window: list[Piece], gap: int) -> int:
        """Fill a window's gap from this and shorter tiers, whole pieces first; returns what is left."""
        below = [t for t in reversed(self.tiers) if t <= tier]
        for t in below:
            while gap and self.pool[t] and self.pool[t][-1].length <= gap:
                window.append(self.pool[t].pop())
                gap -= window[-1].length
        for t in reversed(below):
            if gap and self.pool[t]:
                head, tail = self.pool[t].pop().cut(gap)
                window.append(head)
                self._route(tail)
                return 0
        return gap

    def pack(self) -> Iterator[tuple[int, int, list[Piece]]]:
        """One round: emit every window that can be filled, keep the other pieces."""
        rest: list[Piece] = []
        for t in self.tiers:
            self.pool[t].sort(key=lambda p: p.length)
        for tier in reversed(self.tiers):
            while self.pool[tier]:
                window = [self.pool[tier].pop()]
                if self._fill(tier, window, tier - window[0].length):
                    rest += window
                else:
                    self.ready[tier].append(window)
        for piece in rest:
            self._route(piece)
        self.waiting = 0
        yield from self._steps(whole_steps=True)

    def finish(self) -> Iterator[tuple[int, int, list[Piece]]]:
        """Cut what is left into full windows of ever shorter tiers; only the last may need padding."""
        yield from self.pack()
        left = [p for t in reversed(self.tiers) for p in self.pool[t]]
        self.pool = {t: [] for t in self.tiers}
        tokens = sum(p.length for p in left)
        while tokens:
            tier = max((t for t in self.tiers if t <= tokens), default=self.tiers[-1])
            window, gap = [], min(tier, tokens)
            tokens -= gap
            while gap:
                piece = left.pop()
                if piece.length > gap:
                    piece, tail = piece.cut(gap)
                    left.append(tail)
                window.append(piece)
                gap -= piece.length
            self.ready[tier].append(window)
        yield from self._steps(whole_steps=False)

    def _steps(self, whole_steps: bool) -> Iterator[tuple[int, int, list[Piece]]]:
        """Deal windows of a tier into steps of neighbouring attention cost (squares of piece lengths)."""
        for tier, windows in self.ready.items():
            windows.sort(key=lambda w: sum(p.length ** 2 for p in w), reverse=True)
            end = len(windows) - len(windows) % self.step_windows if whole_steps else len(windows)
            for i in range(0, end, self.step_windows):
                for window in windows[i:i + self.step_windows]:
                    yield tier, self.steps, window
                self.steps += 1
            self.ready[tier] = windows[end:]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_path: str | None = None, tiers: tuple[int, ...] = TIERS,
                   step_windows: int = STEP_WINDOWS) -> DataFrame:
    """Pack whole documents into windows; one row per piece of a document.

    Columns: the document's id, ``start`` (its ids before the piece), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, ``tier`` (the sequence's length in tokens) and ``step_id``.

    A null or empty text is one end id. Null and repeated ids are packed like
    any other; an empty table gives no rows. Other columns are not read.
    """
    path = tokenizer_path or default_tokenizer()
    key = docs.schema[id_col]
    schema = T.StructType([
        T.StructField(id_col, key.dataType), T.StructField("start", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("tier", T.IntegerType()), T.StructField("step_id", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(path), TierPacker(tiers, step_windows)
        first = TaskContext.get().partitionId() << 40
        rows, size, sequence, id_type = [], 0, first, pa.null()

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows))
            kinds = (id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], schema.fieldNames())

        def windows() -> Iterator[tuple[int, int, list[Piece]]]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.encode(text.as_py())
                    packer.add(Piece(doc, 0, ids, len(ids) // ID_BYTES))
                    if packer.waiting >= ROUND_TOKENS:
                        yield from packer.pack()
            yield from packer.finish()

        for tier, step, window in windows():
            offset = 0
            for p in window:
                rows.append((p.doc, p.start, p.ids, p.doc_tokens, sequence, offset, tier, first + step))
                offset += p.length
            sequence += 1
            size += offset * ID_BYTES
            if size >= BATCH_BYTES:
                yield flush()
                rows, size = [], 0
        if rows:
            yield flush()

    return docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text")).mapInArrow(pack, schema)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and describe every piece with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_id")
