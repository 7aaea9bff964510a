"""Text quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random index vector; a word's vector is the
sum of the index vectors of its neighbours over the whole corpus. Words are hashed to a
fixed number of rows, so the table of vectors has the same size for any corpus, and tasks
send sums only. A document is pooled to the mean of its word vectors and the mean change
from word to word; a network with one hidden and one output layer, fitted on a bounded
sample of labelled documents, scores it, and a temperature fitted on a part of that sample
which the network has not seen makes the scores probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import bounded_sample, mix

WORDS = re.compile(r"\w+|[^\w\s]+")
ROWS, DIM, NONZERO = 1 << 14, 32, 4
#: Rows of the vector table that travel together, and words handled at a time.
BLOCK, AT_A_TIME = 256, 1 << 18
REMEMBERED = 500_000


class WordRows(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = row = zlib.crc32(word.encode()) % ROWS
        return row


def word_rows(text: str | None, rows: WordRows) -> np.ndarray:
    words = WORDS.findall(text or "")
    return np.fromiter(map(rows.__getitem__, words), np.int32, len(words))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero entries of each row's index vector."""
    with np.errstate(over="ignore"):
        x = mix(np.arange(1, ROWS * NONZERO + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(ROWS, NONZERO)
    return (x % np.uint64(DIM)).astype(np.int64), np.where(x >> np.uint64(63), 1.0, -1.0)


def word_vectors(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors (zero for unseen rows) learned from the neighbours of all words of all texts."""

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, sign = index_vectors()
        total, rows = np.zeros(ROWS * DIM), WordRows()

        def add(words: np.ndarray) -> None:
            for own, near in ((words[:-1], words[1:]), (words[1:], words[:-1])):
                for k in range(NONZERO):
                    total[:] += np.bincount(own.astype(np.int64) * DIM + at[near, k], sign[near, k], ROWS * DIM)

        for batch in batches:
            held, size = [], 0
            for t in batch[text]:
                held.append(word_rows(t, rows))
                size += len(held[-1])
                if size > AT_A_TIME:
                    add(np.concatenate(held))
                    held, size = [], 0
            if size:
                add(np.concatenate(held))
        blocks = total.astype("<i4").reshape(-1, BLOCK * DIM)
        yield pd.DataFrame({"block": np.arange(len(blocks)), "sums": [b.tobytes() for b in blocks]})

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch["block"], batch["sums"]):
                total[block] = total.get(block, 0) + np.frombuffer(sums, "<i4").astype("<i8")
        yield pd.DataFrame({"block": list(total), "sums": [v.tobytes() for v in total.values()]})

    partial = texts.select(text).mapInPandas(contexts, "block long, sums binary")
    sums = np.zeros((ROWS // BLOCK, BLOCK * DIM))
    for row in partial.repartition("block").mapInPandas(summed, "block long, sums binary").collect():
        sums[row.block] = np.frombuffer(row.sums, "<i8")
    vectors = sums.reshape(ROWS, DIM)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(text: str | None, vectors: np.ndarray, rows: WordRows) -> np.ndarray:
    """Mean word vector and mean absolute change between neighbouring words; zeros without words."""
    words = word_rows(text, rows)
    out = np.zeros(2 * DIM)
    for i in range(0, len(words), AT_A_TIME):
        own = vectors[words[i : i + AT_A_TIME + 1]]
        out[:DIM] += own[:AT_A_TIME].sum(0)
        out[DIM:] += np.abs(np.diff(own, axis=0)).sum(0)
    return out / max(1, len(words))


@dataclass
class QualityModel:
    vectors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = (pooled - self.shift) / self.scale
        return np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit_network(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, width: int = 32, epochs: int = 60, seed: int = 7) -> QualityModel:
    """Fit the two layers by Adam on four fifths of the rows, the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    cut = len(x) - len(x) // 5
    train, held = order[:cut], order[cut:]
    dim = x.shape[1]
    m = QualityModel(vectors, x.mean(0), x.std(0) + 1e-6, rng.normal(0, (2 / dim) ** 0.5, (dim, width)), np.zeros(width), rng.normal(0, width**-0.5, width), 0.0)
    names = ("hidden", "hidden_bias", "out", "out_bias")
    first, second, step = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            z = (x[part] - m.shift) / m.scale
            a = np.maximum(z @ m.hidden + m.hidden_bias, 0)
            error = (1 / (1 + np.exp(-np.clip(a @ m.out + m.out_bias, -30, 30))) - y[part]) / len(part)
            back = np.outer(error, m.out) * (a > 0)
            grads = {"hidden": z.T @ back + 1e-4 * m.hidden, "hidden_bias": back.sum(0), "out": a.T @ error + 1e-4 * m.out, "out_bias": error.sum()}
            step += 1
            for n in names:
                first[n] = 0.9 * first[n] + 0.1 * grads[n]
                second[n] = 0.999 * second[n] + 0.001 * grads[n] ** 2
                setattr(m, n, getattr(m, n) - 0.003 * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8))
    if len(held):
        logits, sign = m.logits(x[held]), np.where(y[held] == 1, -1, 1)
        choices = np.geomspace(0.5, 20, 60)
        m.temperature = float(min(choices, key=lambda t: np.logaddexp(0, sign * logits / t).mean()))
    return m


def fit(documents: DataFrame, labelled: DataFrame, text: str = "text", label: str = "label") -> QualityModel:
    """Word vectors from all ``documents``; the network from ``labelled``, which the driver gathers as vectors: pass a bounded sample.

    ``labelled`` needs ``text`` and a 0/1 ``label``; rows with a null label are left out.
    Without any labelled row every score is 0.5.
    """
    vectors = word_vectors(documents, text)

    @F.pandas_udf("array<double>")
    def pooled(texts: pd.Series) -> pd.Series:
        rows = WordRows()
        return pd.Series([pool(t, vectors, rows) for t in texts], dtype=object)

    rows = labelled.where(F.col(label).isNotNull()).select(pooled(text).alias("x"), F.col(label).cast("double").alias("y")).collect()
    if not rows:
        zeros = np.zeros(2 * DIM)
        return QualityModel(vectors, zeros, zeros + 1, np.zeros((2 * DIM, 1)), np.zeros(1), np.zeros(1), 0.0)
    return fit_network(vectors, np.array([r.x for r in rows]), np.array([r.y for r in rows]))


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_labelled: int = 20_000) -> DataFrame:
    """text and label of at most ``max_labelled`` labelled documents, chosen by a hash of their key.

    Of several labels for a document the mean decides, half or more being 1.
    """
    one = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg((F.avg(label) >= 0.5).cast("int").alias("label"))
    chosen = bounded_sample(one, max_labelled, key, of=one.count()).withColumnRenamed(key, "_key")
    # Bounded by max_labelled rows of two numbers.
    return documents.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(F.col(text).alias("text"), "label")


def score(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a text is good. Null and empty texts have no words and get the score of zero vectors."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = WordRows()
        for texts in batches:
            x = np.array([pool(t, model.vectors, rows) for t in texts]).reshape(-1, 2 * DIM)
            yield pd.Series(model.probability(x))

    return scored(text)
