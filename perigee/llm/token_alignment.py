"""Align the tokens of two tokenizers over the same texts and count which ids correspond.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text
is cut into groups; all tokens of a group are linked with each other. All documents of a
block are merged at once: one state vector holds, for every document, the next token of
either tokenizer, each step moves the pointer whose token ends first (both, where they end
together, which is a cut), and finished documents leave the vector. A long text enters as
several lanes that begin at shared cuts, so the number of steps does not grow with it.

How many documents link two ids is counted over the whole corpus. A block holds each of
its pairs once, so what is shuffled grows with the blocks' vocabularies, not with the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perigee.plans.workspace import new_folder

#: Bytes of text merged at once; a longer document is a block of its own.
BLOCK_BYTES = 2 * 2**20
LANE_TOKENS = 256
#: Bits of a pair's number for the id of B; as many are left for the id of A, and the document's place goes before.
ID_BITS = 20
#: Larger groups are counted by distinct ids, so a long run without a shared cut costs no more than its tokens.
GROUP_LINKS = 1024
WORDS_KEPT, LONGEST_WORD = 200_000, 64
#: How byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spaces next to other white space, where words cannot be encoded one by one.
NOT_BY_WORD = re.compile(r"  |\s \s| \Z")
SPACE_AT_SPACE = re.compile(r" (?:\s|\Z)")  # found much sooner, and in every such text
FIELDS = {name: pa.int64() for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")} | {"groups_sha256": pa.string()}
DOCUMENT = "struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>"
BLOCK = f"block long, docs array<{DOCUMENT}>, pairs array<long>, holders array<int>, places binary, counts binary, sizes binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class TokenPair:
    """Encodes space + text with a byte-level tokenizer (A) and a piece tokenizer that adds the space itself (B).

    No token of either reaches over the end of a word into the next space, so words are encoded
    one by one and remembered. Texts with unusual spaces are encoded whole.
    """

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.size_a, self.size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.bytes_a = [_byte_level(self.a.id_to_token(i) or "") for i in range(self.size_a)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        self.lengths_a, self.lengths_b = (np.array([*map(len, t)], np.int64) for t in (self.bytes_a, self.bytes_b))
        self.by_word = not any(re.search("[^▁]▁", self.b.id_to_piece(i)) for i in range(self.size_b))
        # The same vocabulary and split in a library that is several times faster on single words.
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            t: i for i, t in enumerate(self.bytes_a) if not self.a.get_added_tokens_decoder().get(i)})
        #: Packed ids of A and B for words seen before.
        self.words: dict[str, tuple[bytes, bytes]] = {}
        #: Ids as text with the mark that follows, "," or "|" for A, "," or ";" for B: letters in rows, and which are used.
        marked = [b"%d%c" % (i, m) for n, marks in ((self.size_a, b",|"), (self.size_b, b",;")) for i in range(n) for m in marks]
        self.marked = np.array(marked).view(np.uint8).reshape(len(marked), -1)
        self.marked_used = self.marked > 0

    def _encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Packed ids of whole texts, or None where the tokens' bytes differ from the text."""
        found_a = self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)
        for text, a, ids_b in zip(texts, found_a, self.b.encode(texts, num_threads=1)):
            whole = f" {text}".encode()
            same = b"".join([self.bytes_a[i] for i in a.ids]) == whole == b"".join([self.bytes_b[i] for i in ids_b])
            yield (np.array(a.ids, np.int32).tobytes(), np.array(ids_b, np.int32).tobytes()) if same and text else None

    def _learn(self, words: list[str]) -> set[str]:
        """Remember the ids of new words; returns those whose tokens' bytes differ from the word."""
        texts = [f" {w}" for w in words]
        sides = [*map(self.fast.encode_ordinary, texts)], self.b.encode(words, num_threads=1)
        packed = []
        for ids in sides:
            data = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
            stops = np.cumsum([0, *map(len, ids)]) * 4
            packed.append([data[i:j] for i, j in pairwise(stops.tolist())])
        self.words.update(zip(words, zip(*packed)))
        back = lambda ids: b"".join(map(self.bytes_b.__getitem__, ids))
        return {w for w, t, ids in zip(words, texts, sides[1]) if t.encode() != back(ids)}

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Packed ids by A and B of each text; None for texts without tokens."""
        unusual = lambda t: SPACE_AT_SPACE.search(t) and NOT_BY_WORD.search(t)
        split = [t.split(" ") if self.by_word and not unusual(f" {t}") else None for t in texts]
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        new = [*set(chain.from_iterable(filter(None, split))) - self.words.keys()]
        odd, out = self._learn(new) if new else set(), []
        for text, words in zip(texts, split):
            if words is None or (odd and not odd.isdisjoint(words)):
                out += self._encode([text])
            else:
                found = [*map(self.words.__getitem__, words)]
                out.append((b"".join([f[0] for f in found]), b"".join([f[1] for f in found])))
        for word in odd.union(w for w in new if len(w) > LONGEST_WORD):
            del self.words[word]
        return out


def _byte_level(token: str) -> bytes:
    """The bytes that a byte-level token stands for: printable ones are themselves, the others follow from U+0100."""
    return bytes(_BYTE_OF.get(c, 63) for c in token)


_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


@lru_cache(maxsize=1)
def token_pair(path_a: str, path_b: str) -> TokenPair:
    """The encoders of this Python process; Spark reuses workers, so tasks share their words."""
    return TokenPair(path_a, path_b)


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, firsts_a: np.ndarray, firsts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of every lane: those of the documents, and some behind shared cuts within long ones."""
    inner = np.arange(LANE_TOKENS, len(ends_a), LANE_TOKENS)
    at = np.searchsorted(ends_b, ends_a[inner - 1])
    shared = ends_b[at] == ends_a[inner - 1]
    return np.unique(np.concatenate([firsts_a, inner[shared]])), np.unique(np.concatenate([firsts_b, at[shared] + 1]))


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of A and of B before each cut, for lanes that begin at tokens ``a`` and ``b``."""
    stop, cuts_a, cuts_b = np.append(a[1:], len(ends_a)), [], []
    a, b = a.copy(), b.copy()
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        a += end_a <= end_b
        b += end_b <= end_a
        cut = end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        left = a < stop
        if not left.all():
            a, b, stop = a[left], b[left], stop[left]
    return tuple(np.sort(np.concatenate([[0], *cuts]).astype(np.int64)) for cuts in (cuts_a, cuts_b))


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair of ids of every document, and how many links it has.

    A pair's number holds the document's place, the id of A and the id of B, from high to low bits.
    """
    n_a, n_b = np.diff(cuts_a), np.diff(cuts_b)
    links = n_a * n_b
    code = lambda a, b, d: d << 2 * ID_BITS | a.astype(np.int64) << ID_BITS | b
    one, some, large = links == 1, np.flatnonzero((links > 1) & (links <= GROUP_LINKS)), np.flatnonzero(links > GROUP_LINKS)
    group = np.repeat(some, links[some])
    nth = np.arange(len(group)) - np.repeat(np.cumsum(links[some]) - links[some], links[some])
    keys, counts = np.unique(np.concatenate([
        code(ids_a[cuts_a[:-1][one]], ids_b[cuts_b[:-1][one]], doc[one]),
        code(ids_a[cuts_a[group] + nth // n_b[group]], ids_b[cuts_b[group] + nth % n_b[group]], doc[group])]), return_counts=True)
    for g in large:
        (own_a, times_a), (own_b, times_b) = (np.unique(ids[cuts[g]:cuts[g + 1]], return_counts=True) for ids, cuts in ((ids_a, cuts_a), (ids_b, cuts_b)))
        keys = np.concatenate([keys, code(own_a[:, None], own_b, doc[g]).ravel()])
        counts = np.concatenate([counts, np.outer(times_a, times_b).ravel()])
    if len(large):
        keys, place = np.unique(keys, return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, counts)
        counts = total
    return keys, counts


def align_block(coder: TokenPair, block: int, doc_ids: list, texts: list[str]) -> pa.RecordBatch:
    """Tokens, groups and links of some documents, as one row."""
    encoded = coder.encode(texts)
    held = [e for e in encoded if e]
    ids_a, ids_b = (np.frombuffer(b"".join(e[side] for e in held), np.int32) for side in (0, 1))
    n_a, n_b = (np.array([len(e[side]) // 4 for e in held], np.int64) for side in (0, 1))
    docs, keys, counts = [(0, 0, 0, 0, "")] * len(held), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if held:
        ends_a, ends_b = np.cumsum(coder.lengths_a[ids_a]), np.cumsum(coder.lengths_b[ids_b])
        stops_a, stops_b = np.cumsum(n_a), np.cumsum(n_b)
        cuts_a, cuts_b = merge_in_lockstep(ends_a, ends_b, *lanes(ends_a, ends_b, stops_a - n_a, stops_b - n_b))
        last = np.searchsorted(cuts_a, stops_a)
        groups, in_a, in_b = np.diff(last, prepend=0), np.diff(cuts_a), np.diff(cuts_b)
        links = np.diff(np.cumsum(np.append(0, in_a * in_b))[last], prepend=0)
        # Ids in reading order: the tokens of A of a group, then those of B.
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        marks_a, marks_b = 2 * ids_a.astype(np.int64), 2 * (ids_b.astype(np.int64) + coder.size_a)
        marks_a[cuts_a[1:] - 1] += 1
        marks_b[cuts_b[1:] - 1] += 1
        order[np.arange(len(ids_a)) + np.repeat(cuts_b[:-1], in_a)] = marks_a
        order[np.arange(len(ids_b)) + np.repeat(cuts_a[1:], in_b)] = marks_b
        used = coder.marked_used[order]
        text = coder.marked[order][used].tobytes()
        stops = np.append(0, np.cumsum(used.sum(axis=1)))[np.append(0, stops_a + stops_b)]
        digests = [hashlib.sha256(text[i:j - 1]).hexdigest() for i, j in pairwise(stops.tolist())]
        docs = list(zip(n_a.tolist(), n_b.tolist(), groups.tolist(), links.tolist(), digests))
        keys, counts = linked_pairs(ids_a, ids_b, cuts_a, cuts_b, np.repeat(np.arange(len(held)), groups))
    doc, pair = keys >> 2 * ID_BITS, keys & (1 << 2 * ID_BITS) - 1
    known = np.unique(pair)
    places = np.searchsorted(known, pair).astype(np.int32)
    filled = iter(docs)
    rows = [dict(zip(FIELDS, (i, *(next(filled) if e else (0, 0, 0, 0, "")))))
            for i, e in zip(doc_ids, encoded)]
    sizes = np.zeros(len(encoded), np.int32)
    sizes[[i for i, e in enumerate(encoded) if e]] = np.bincount(doc, minlength=len(held))
    return pa.RecordBatch.from_arrays([
        pa.array([block]), pa.array([rows], pa.list_(pa.struct(FIELDS.items()))), pa.array([known], pa.list_(pa.int64())),
        pa.array([np.bincount(places, minlength=len(known)).astype(np.int32)], pa.list_(pa.int32())),
        *[pa.array([pack(*x)], pa.binary()) for x in ((np.diff(places, prepend=0), "<i4"), (counts, "<i8"), (sizes, "<i4"))]],
        ["block", "docs", "pairs", "holders", "places", "counts", "sizes"])


def pack(numbers: np.ndarray, kind: str) -> bytes:
    data = numbers.astype(kind).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


def _sum_links(block: pa.Table, common: pa.Table) -> pa.Table:
    """Put the corpus-wide counts on the links of a block's documents; a count is negative if its id has a more common pair."""
    row = {name: block.column(name)[0].as_py() for name in ("places", "counts", "sizes")}
    places, counts, sizes = unpack(row["places"], "<i4"), unpack(row["counts"], "<i8"), unpack(row["sizes"], "<i4")
    held = np.zeros(len(common), np.int64)
    held[common.column("place").to_numpy()] = common.column("held").to_numpy()
    of_link = held[np.cumsum(places)]
    stops = np.cumsum(sizes, dtype=np.int64)
    per_doc = lambda x: np.diff(np.append(0, np.cumsum(x))[stops], prepend=0)
    docs = block.column("docs").combine_chunks().flatten()
    columns = dict(zip(FIELDS, docs.flatten()))
    columns |= {"n_best": per_doc(counts * (of_link > 0)), "count_sum": per_doc(counts * np.abs(of_link))}
    return pa.table({name.split()[0]: columns[name.split()[0]] for name in RESULT.split(", ")})


def align_documents(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: tokens, groups and links, and how common its links are in the corpus.

    ``n_links`` counts the pairs of an A and a B token that share a group. The count of a pair of ids is
    the number of documents that link them; ``count_sum`` adds it up over the links and ``n_best`` counts the
    links whose A id has no pair with a higher count. ``groups_sha256`` is the digest of all groups, written
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that a tokenizer does not give back
    byte by byte, have no tokens: zeros and ''. Repeated rows are documents of their own. Other columns
    are not read.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, number = token_pair(path_a, path_b), TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield align_block(coder, number, ids, texts)
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield align_block(coder, number, ids, texts)

    spark = docs.sparkSession
    folder = new_folder(spark, "token-alignment")
    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(blocks, BLOCK).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # An A id has at most as many pairs as B has ids, so a window over them stays small.
    of_id = Window.partitionBy(F.shiftrightunsigned("pair", ID_BITS))
    common = (stored.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
              .agg(F.sum("p.holders").alias("held"))
              .withColumn("held", F.when(F.col("held") == F.max("held").over(of_id), F.col("held")).otherwise(-F.col("held"))))
    in_block = stored.select("block", F.posexplode("pairs").alias("place", "pair")).join(common, "pair").select("block", "place", "held")
    return (spark.read.parquet(folder).select("block", "docs", "places", "counts", "sizes").groupBy("block")
            .cogroup(in_block.groupBy("block")).applyInArrow(_sum_links, RESULT))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level and a piece tokenizer over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
