"""A quality classifier on random-indexing word vectors.

Random indexing gives every word a fixed sparse random vector; the vector of a
word's meaning is the sum of the random vectors of its neighbours over a
sample of texts. Words share a bounded table by their hash, so the model has
one size for any corpus and knows a vector for any word. A text is pooled into
the mean of its word vectors and the mean step between neighbours, which is
small where words repeat. A network of two layers turns this into a score, and
a temperature fitted on rows that it hasn't seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.labelled import labelled_sample
from tablewright.llm.texts import NOT_SPACE, byte_class, find_words, pieces

SAMPLE_ROWS = 8000
BUCKETS = 1 << 15
DIMENSIONS = 48
HIDDEN = 32

_LETTERS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class QualityModel:
    words: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        logits = forward(self.layers, (pooled - self.mean) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def tokens(column: pa.Array, piece_bytes: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words and of the runs of signs, in order, and each text's bounds in them."""
    for texts in pieces(column, piece_bytes):
        words, signs = find_words(texts, _LETTERS), find_words(texts, NOT_SPACE & ~_LETTERS)
        order = np.argsort(np.concatenate([words.starts, signs.starts]), kind="stable")
        yield (np.concatenate([words.hashes, signs.hashes])[order] % np.uint64(BUCKETS)).astype(np.int64), words.bounds + signs.bounds


def learn_word_vectors(column: pa.Array, reach: int = 2) -> np.ndarray:
    """Per bucket, the normalized sum of the random vectors of its neighbours."""
    random = np.random.default_rng(7)
    index = random.choice(np.array([-1, 0, 0, 0, 0, 1], np.float32), (BUCKETS, DIMENSIONS))
    sums = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for found, bounds in tokens(column):
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        around = np.zeros((len(found), DIMENSIONS), np.float32)
        for step in range(1, reach + 1):
            same = (text[step:] == text[:-step])[:, None]
            around[step:] += index[found[:-step]] * same
            around[:-step] += index[found[step:]] * same
        order = np.argsort(found, kind="stable")
        firsts = np.flatnonzero(np.diff(found[order], prepend=-1))
        if len(firsts):
            sums[found[order][firsts]] += np.add.reduceat(around[order], firsts)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    # A bucket that the sample lacks keeps its own random vector.
    own = index / np.linalg.norm(index, axis=1, keepdims=True).clip(1)
    return np.where(length > 0, sums / np.maximum(length, 1e-9), own).astype(np.float32)


def pool(column: pa.Array, words: np.ndarray) -> np.ndarray:
    """Mean vector and mean absolute step of each text; zeros for a text without words."""
    parts = [np.zeros((0, 2 * DIMENSIONS), np.float32)]
    for found, bounds in tokens(column):
        sizes = np.diff(bounds)
        pooled = np.zeros((len(sizes), 2 * DIMENSIONS), np.float32)
        full = sizes > 0
        if full.any():
            vectors = words[found]
            steps = np.abs(np.diff(vectors, axis=0, append=vectors[-1:]))
            steps[bounds[1:][full] - 1] = 0
            at, n = bounds[:-1][full], sizes[full][:, None]
            pooled[full, :DIMENSIONS] = np.add.reduceat(vectors, at) / n
            pooled[full, DIMENSIONS:] = np.add.reduceat(steps, at) / np.maximum(n - 1, 1)
        parts.append(pooled)
    return np.concatenate(parts)


def forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, first_bias, second, second_bias = layers
    hidden = np.maximum(x @ first + first_bias, 0)
    return hidden, (hidden @ second + second_bias)[:, 0]


def train(x: np.ndarray, y: np.ndarray, epochs: int = 40, rate: float = 0.003, batch: int = 64) -> list[np.ndarray]:
    """Two layers by Adam on the logistic loss, with a little weight decay."""
    random = np.random.default_rng(11)
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, (1 / HIDDEN) ** 0.5, (HIDDEN, 1)), np.zeros(1)]
    mean, square, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        order = random.permutation(len(y))
        for at in range(0, len(y), batch):
            own = order[at : at + batch]
            hidden, logits = forward(layers, x[own])
            error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[own]) / len(own))[:, None]
            back = (error @ layers[2].T) * (hidden > 0)
            step += 1
            for k, slope in enumerate((x[own].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                slope = slope + 1e-4 * layers[k]
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.001 * (slope * slope - square[k])
                layers[k] = layers[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text") -> QualityModel | None:
    """A model from up to ``most`` labelled rows, a fifth of which set the temperature; None without both labels."""
    texts, y = labelled_sample(documents, labels, label, most, doc_id, text)
    if len(np.unique(y)) < 2:
        return None
    words = learn_word_vectors(texts)
    x = pool(texts, words)
    mean, scale = x.mean(0), x.std(0) + 1e-3
    spare = np.arange(len(y)) % 5 == 0
    layers = train((x[~spare] - mean) / scale, y[~spare])
    logits = forward(layers, (x[spare] - mean) / scale)[1]
    loss = lambda t: np.logaddexp(0, -np.where(y[spare] == 1, 1, -1) * logits / t).mean() if spare.any() else 0
    return QualityModel(words, mean, scale, layers, min(np.geomspace(0.5, 8, 41), key=loss))


def score_quality(documents: DataFrame, model: QualityModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every row; a null text is empty. Without a model, all score 0.5."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = sent.value
            scores = model.scores(pool(batch["text"], model.words)) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores.astype(float), (scores >= 0.5).astype(np.int32)], ["doc_id", "score", "predicted"])

    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return documents.mapInArrow(score, "doc_id long, score double, predicted int")
