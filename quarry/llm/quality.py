"""Quality classifier on learned subword embeddings.

Every word and every run of 3 to 5 characters is hashed to a row of an embedding table; a
document is the average of its rows, and a softmax over two classes gives its score. The
table and the output layer are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled documents. The output is linear in the average, so scoring uses one
number per table row: its embedding times the difference of the two output vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import SPACED, Words, ragged, slices, split_words

BUCKETS = 1 << 17
MIX = np.uint32(0x9E3779B1)


def features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows of all features of a batch and the text each belongs to, one kind of feature at a time.

    Character runs may span the space between words. Row 0 stands for a word that repeats the
    one before it, whatever the word.
    """
    joined = words.joined.astype(np.uint32)
    size = words.bounds[np.append(words.first, len(words.bounds) - 1)]
    owner = np.repeat(np.arange(len(words.counts)), np.diff(size))
    code = joined * MIX
    for n in range(2, 6):
        code = (code[:-1] ^ joined[n - 1 :]) * MIX
        if n > 2:
            inside = owner[: len(code)] == owner[n - 1 :]
            yield _row(code, n)[inside], owner[: len(code)][inside]
    if len(words.bounds) > 1:
        starts = words.bounds[:-1]
        place = np.arange(len(joined)) - np.repeat(starts, np.diff(words.bounds))
        whole = np.add.reduceat((joined + np.uint32(1)) * _powers(place), starts, dtype=np.uint32)
        rows = words.rows
        yield _row(whole, 1), rows
        again = np.flatnonzero((whole[1:] == whole[:-1]) & (rows[1:] == rows[:-1])) + 1
        yield np.zeros(len(again), np.int64), rows[again]


def _row(code: np.ndarray, kind: int) -> np.ndarray:
    code = (code + np.uint32(kind)) * np.uint32(0x85EBCA6B)
    return ((code ^ (code >> np.uint32(15))) % np.uint32(BUCKETS - 1) + np.uint32(1)).astype(np.int64)


def _powers(place: np.ndarray) -> np.ndarray:
    """Powers of an odd number by the place of a character in its word."""
    with np.errstate(over="ignore"):
        table = np.cumprod(np.full(1024, 0x01000193, np.uint32), dtype=np.uint32)
    return table[place % 1024]


@dataclass
class Model:
    """Contribution of each table row to the difference of the two class scores, and its constant part."""

    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text; texts without words get that of the constant part."""
        words = split_words(texts, SPACED)
        total, count = np.zeros(len(words.counts)), np.zeros(len(words.counts))
        for row, owner in features(words):
            total += np.bincount(owner, self.weight[row], len(total))
            count += np.bincount(owner, minlength=len(total))
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def train(
    docs: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text", label_col: str = "label",
    sample: int = 2500, dimensions: int = 12, epochs: int = 5, rate: float = 0.6, seed: int = 42,
) -> Model:
    """Fit the classifier on at most ``sample`` documents labelled 0 or 1.

    The sample has the lowest hashes of key and seed, so it is random but repeatable; only its
    texts are moved. Rows with a null label or key are left out; null texts count as empty. With
    one class or none, every text gets that class's share (one half without labels).
    """

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1):
                rows = np.concatenate([np.zeros(0, np.int64), *[r for r, _ in features(split_words(part.column("text"), SPACED))]])
                row, count = np.unique(rows, return_counts=True)
                one = np.array([len(row)])
                share = (count / max(1, len(rows))).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("h"), part.column("label"), ragged(row.astype(np.int32), one), ragged(share, one)],
                    names=["h", "label", "row", "share"],
                )

    order = F.xxhash64(F.lit(seed), F.col(key_col))
    picked = (
        labels.where(F.col(label_col).isNotNull() & F.col(key_col).isNotNull())
        .select(F.col(key_col).alias("k"), F.col(label_col).cast("int").alias("label"), order.alias("h"))
        .orderBy("h", "k", "label").limit(sample)
    )
    texts = docs.select(F.col(key_col).alias("k"), F.col(text_col).alias("text")).join(F.broadcast(picked), "k")
    table = texts.select("h", "label", "text").repartition(-(-sample // 100)).mapInArrow(sparse, "h long, label int, row array<int>, share array<float>")
    table = table.toArrow().sort_by([("h", "ascending"), ("label", "ascending")])
    labelled = table.column("label").to_numpy()
    if len(set(labelled)) < 2:
        share = float(np.clip(labelled.mean() if len(labelled) else 0.5, 0.01, 0.99))
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    documents = [
        (rows.values.to_numpy(), shares.values.to_numpy())
        for rows, shares in zip(table.column("row"), table.column("share"))
    ]
    return descend(documents, labelled, dimensions, epochs, rate, seed)


def descend(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int, epochs: int, rate: float, seed: int) -> Model:
    """Stochastic gradient descent, one document at a time, with a falling learning rate."""
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    output, bias = np.zeros((2, dimensions), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(labels), 0
    for _ in range(epochs):
        for n in random.permutation(len(labels)):
            row, share = documents[n]
            pace = np.float32(rate * (1 - step / steps))
            step += 1
            mean = share @ table[row]
            z = output @ mean + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[labels[n]] -= 1
            back = output.T @ error
            output -= pace * np.outer(error, mean)
            bias -= pace * error
            # A row's part of the mean is tiny; steps by its root let rare features learn too.
            table[row] -= pace * np.sqrt(share)[:, None] * back
    return Model(table @ (output[1] - output[0]), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """Adds the probability of class 1 as column ``name``; the model's size is fixed by its table."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.append_column(name, pa.array(sent.value.score(part.column(text_col))))

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())]))
