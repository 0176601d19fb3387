"""Language of a text by a small convolutional network over its bytes.

Filters two, three and four bytes wide slide over windows of fixed length; each
keeps its strongest answer, and a softmax layer weighs these. It is trained in
NumPy on the driver, on a limited sample of labelled texts. A text's language is the
one with the highest log probability averaged over all its windows.

A filter on single bytes is a table from byte to weight, so answers are sums of
table rows. For prediction, tables of neighbouring bytes are added up beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTHS, FILTERS, WINDOW_BYTES = (2, 3, 4), 12, 256
#: Labelled texts used for training, and the part of each that is read, from a place set by its hash.
TRAINING_TEXTS, TRAINING_CHARACTERS = 4_000, 512
EPOCHS, BATCH, RATE = 6, 64, 0.05
#: Windows predicted at a time.
CHUNK = 1_000
UNKNOWN = "und"


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts as rows of fixed length, the last of each padded with zeros, and each text's first row."""
    rows = [max(1, -(-len(t) // WINDOW_BYTES)) for t in texts]
    padded = b"".join(t.ljust(n * WINDOW_BYTES, b"\0") for t, n in zip(texts, rows))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.cumsum([0, *rows[:-1]])


@dataclass
class ByteNetwork:
    """``tables[w]`` holds a (w, 256, filters) weight for each width; ``out`` and ``bias`` the softmax layer."""

    labels: list[str]
    tables: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, texts: list[bytes], labels: list[str]) -> ByteNetwork:
        names = sorted(set(labels))
        random = np.random.default_rng(0)
        net = cls(names, {w: random.normal(0, 0.3 / w, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                  random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
        rows, starts = windows_of(texts)
        wanted = np.repeat([names.index(x) for x in labels], np.diff([*starts, len(rows)]))
        sums = [np.full_like(p, 1e-3) for p in (*net.tables.values(), net.out, net.bias)]
        for _ in range(EPOCHS):
            order = random.permutation(len(rows))
            for i in range(0, len(rows), BATCH):
                net._learn(rows[order[i:i + BATCH]], wanted[order[i:i + BATCH]], sums)
        return net

    def _learn(self, rows: np.ndarray, wanted: np.ndarray, sums: list[np.ndarray]) -> None:
        """One AdaGrad step; only a filter's strongest place has a gradient."""
        places, strongest = [], []
        for w, table in self.tables.items():
            n = WINDOW_BYTES - w + 1
            answers = sum(table[k][rows[:, k:k + n]] for k in range(w))
            places.append(answers.argmax(axis=1))
            strongest.append(answers.max(axis=1))
        pooled = np.maximum(np.concatenate(strongest, axis=1), 0)
        error = _softmax(pooled @ self.out + self.bias)
        error[np.arange(len(rows)), wanted] -= 1
        error /= len(rows)
        back = (error @ self.out.T) * (pooled > 0)
        gradients = []
        for i, (w, table) in enumerate(self.tables.items()):
            part, gradient = back[:, i * FILTERS:(i + 1) * FILTERS], np.zeros_like(table)
            for k in range(w):
                read = np.take_along_axis(rows, places[i] + k, axis=1)
                np.add.at(gradient[k], (read, np.arange(FILTERS)), part)
            gradients.append(gradient)
        gradients += [pooled.T @ error, error.sum(axis=0)]
        for value, gradient, total in zip((*self.tables.values(), self.out, self.bias), gradients, sums):
            total += gradient ** 2
            value -= RATE * gradient / np.sqrt(total)

    def predictor(self):
        """A function from texts to (text, language) log probabilities."""
        pairs = {w: [(t[k][:, None] + t[k + 1][None, :]).reshape(65536, FILTERS) for k in range(0, w - 1, 2)]
                 for w, t in self.tables.items()}

        def predict(texts: list[bytes]) -> np.ndarray:
            rows, starts = windows_of(texts)
            logs = []
            for chunk in np.split(rows, range(CHUNK, len(rows), CHUNK)):
                two = chunk[:, :-1].astype(np.int32) << 8 | chunk[:, 1:]
                pooled = []
                for w, tables in pairs.items():
                    n = WINDOW_BYTES - w + 1
                    answers = np.take(tables[0], two[:, :n], axis=0)
                    for k, table in enumerate(tables[1:], 1):
                        answers += np.take(table, two[:, 2 * k:2 * k + n], axis=0)
                    if w % 2:
                        answers += np.take(self.tables[w][-1], chunk[:, w - 1:w - 1 + n], axis=0)
                    pooled.append(answers.max(axis=1))
                logs.append(np.log(_softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.out + self.bias) + 1e-9))
            counts = np.diff([*starts, len(rows)])
            return np.add.reduceat(np.concatenate(logs), starts, axis=0) / counts[:, None]

        return predict


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_language_network(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                           texts: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """Train on at most ``texts`` labelled rows with letters, chosen by hash; None if there are none.

    The sample is all that reaches the driver: about ``texts`` times 512 characters.
    """
    text = F.col(text_col)
    place = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - TRAINING_CHARACTERS, F.lit(1))).cast("int") + 1
    known = labelled.where(F.col(lang_col).isNotNull())
    # Thinned out first: every task sends its share of the ordered sample to the driver.
    part = min(1.0, 2 * texts / max(1, known.count()))
    rows = (known.sample(part, seed=0).where(text.rlike(r"\p{L}"))
            .select(F.lower(F.substring(text, place, F.lit(TRAINING_CHARACTERS))).alias("part"), F.col(lang_col).cast("string").alias("lang"))
            .orderBy(F.xxhash64("part"), "lang").limit(texts).collect())
    return ByteNetwork.train([r.part.encode() for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); all other columns stay, like-named ones are replaced.

    Whole texts are read. A text that is null or has no letters, and every text if
    nothing could be learned, is ``und`` with score 0.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = network.predictor()
        for texts in batches:
            known = [t for t in texts if t is not None]
            labels, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if known:
                logs = predict(known)
                at = np.flatnonzero(texts.notna())
                for i, best in zip(at, logs.argmax(axis=1)):
                    labels[i] = network.labels[best]
                scores[at] = _softmax(logs).max(axis=1)
            yield pd.DataFrame({"lang_pred": labels, "score": scores})

    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.lower(F.col(text_col)).cast("binary"))
    # As a nondeterministic function it runs once per text, even where the caller filters by its result.
    found = docs.withColumn("_identified", identify.asNondeterministic()(text))
    return found.withColumns({"lang_pred": F.col("_identified.lang_pred"), "score": F.col("_identified.score")}).drop("_identified")


def held_out(key: Column, folds: int = 5) -> Column:
    """True for a fixed fifth of the keys, on which nothing is learned."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from four fifths of the labelled documents and predict the language of all."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id")))
    network = train_language_network(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), network).select("doc_id", "held_out", "lang_pred", "score")
