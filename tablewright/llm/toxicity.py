"""Toxicity by the nearest labelled examples.

A text is a TF-IDF vector over the terms that tell labels apart: words and how
words begin, chosen by a chi-square test on labelled rows among those that stand
nearly always with the rarer label. Its score comes from
the examples of highest cosine, weighted by it, and these are returned as
evidence. Examples lie in inverted lists in blocks, each with the largest
weight of every term; a block whose bound is below the nearest found so far
can't hold a nearer one and is skipped, so the search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.labelled import labelled_sample
from tablewright.llm.texts import byte_class, find_words, pieces, ranges, word_hashes

SAMPLE_ROWS = 8000
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64

#: Bytes of the beginnings that count as terms, and the chi-square that a term needs.
BEGINNINGS = (4, 5)
MIN_CHI_SQUARE = 20.0

#: Of the texts that have a term, how many must have the rarer label.
MIN_SHARE = 0.75

_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all terms of a piece of the column, and the text each stands in."""
    for texts in pieces(column):
        words = find_words(texts, _LETTERS, lower=True)
        text = np.repeat(np.arange(texts.first, texts.last), np.diff(words.bounds))
        found, owners = [words.hashes], [text]
        for length in BEGINNINGS:
            longer = words.ends - words.starts > length
            if longer.any():
                found.append(word_hashes(texts.data, words.starts[longer], words.starts[longer] + length, lower=True) + np.uint64(length))
                owners.append(text[longer])
        yield np.concatenate(found), np.concatenate(owners)


@dataclass
class Examples:
    """Chosen terms with their weights, and the examples' inverted lists.

    The list of term t in block b is examples[edges[t, b] : edges[t, b + 1]],
    with their weights; bounds[t, b] is the largest of these.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    labels: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray
    without: float

    def vectors(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(text, terms, weights) of every text that has any of the terms; weights have length 1."""
        for found, owners in terms(column):
            at = np.minimum(np.searchsorted(self.vocabulary, found), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == found
            pairs, counts = np.unique(owners[known] * len(self.vocabulary) + at[known], return_counts=True)
            text, term = np.divmod(pairs, len(self.vocabulary))
            weight = (1 + np.log(counts)) * self.idf[term]
            edges = np.append(np.flatnonzero(np.diff(text, prepend=-1)), len(text))
            for i, j in zip(edges, edges[1:]):
                yield int(text[i]), term[i:j], weight[i:j] / np.linalg.norm(weight[i:j])

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above 0, nearest first, and their cosines."""
        limits = weight @ self.bounds[term]
        order = np.argsort(-limits, kind="stable")
        ids, cosines = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order) and limits[order[at]] > 0 and (len(ids) < k or limits[order[at]] >= cosines[-1]):
            chosen = np.sort(order[at : at + step])
            scores = np.zeros((len(chosen), BLOCK_EXAMPLES))
            first, end = self.edges[term][:, chosen], self.edges[term][:, chosen + 1]
            listed = ranges(first.ravel(), (end - first).ravel())
            row = np.repeat(np.tile(np.arange(len(chosen)), len(term)), (end - first).ravel())
            of_term = np.repeat(weight, (end - first).sum(1))
            np.add.at(scores, (row, self.examples[listed] % BLOCK_EXAMPLES), of_term * self.weights[listed])
            found = (chosen[:, None] * BLOCK_EXAMPLES + np.arange(BLOCK_EXAMPLES)).ravel()
            ids, cosines = np.concatenate([ids, found]), np.concatenate([cosines, scores.ravel()])
            best = np.lexsort((ids, -cosines))[:k]
            best = best[cosines[best] > 0]
            ids, cosines = ids[best], cosines[best]
            at, step = at + step, step * 2
        return ids, cosines

    def score(self, ids: np.ndarray, cosines: np.ndarray) -> float:
        """Votes weighted by cosine; one more vote at the rate of texts without any term keeps scores off 0 and 1."""
        return float((cosines @ self.labels[ids] + 0.5 * self.without) / (cosines.sum() + 0.5))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text") -> Examples | None:
    """An index of up to ``most`` labelled rows; None without both labels or without a term that tells them apart."""
    texts, y = labelled_sample(documents, labels, label, most, doc_id, text)
    if len(np.unique(y)) < 2:
        return None
    present = [np.unique(np.stack([found, owners.astype(np.uint64)]), axis=1) for found, owners in terms(texts)]
    found, owners = np.concatenate(present, axis=1)
    vocabulary, at, counts = np.unique(found, return_inverse=True, return_counts=True)
    positive = np.bincount(at, y[owners.astype(np.int64)], len(vocabulary))
    n, p = len(y), y.mean()
    # Chi-square of having the term against having the label.
    expected = counts * p
    square = (positive - expected) ** 2 * n / (expected * (1 - p) * np.maximum(n - counts, 1))
    rarer = positive if p <= 0.5 else counts - positive
    chosen = (square >= MIN_CHI_SQUARE) & (counts > 2) & (rarer >= MIN_SHARE * counts)
    if not chosen.any():
        return None
    model = Examples(vocabulary[chosen], np.log(1 + n / counts[chosen]), y, np.zeros(0, int), np.zeros(0), np.zeros((0, 0), int), np.zeros((0, 0)), 0.0)
    rows = list(model.vectors(texts))
    blocks = -(-n // BLOCK_EXAMPLES)
    term = np.concatenate([t for _, t, _ in rows])
    example = np.repeat([i for i, _, _ in rows], [len(t) for _, t, _ in rows])
    weight = np.concatenate([w for *_, w in rows])
    model.bounds = np.zeros((len(model.vocabulary), blocks))
    np.maximum.at(model.bounds, (term, example // BLOCK_EXAMPLES), weight)
    order = np.lexsort((example, term))
    model.examples, model.weights = example[order], weight[order]
    places = np.arange(len(model.vocabulary))[:, None] * blocks + np.arange(blocks + 1)
    model.edges = np.searchsorted(term[order] * blocks + model.examples // BLOCK_EXAMPLES, places)
    others = np.delete(y, [i for i, *_ in rows])
    model.without = float((others.sum() + p) / (len(others) + 1))
    return model


def score_toxicity(documents: DataFrame, model: Examples | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, predicted, nearest_label, nearest_cosine, n_nearest) for every row.

    A text without any of the chosen terms, as an empty or null one, scores
    the rate at which such examples are toxic. Without a model, all score 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model, n = sent.value, len(batch)
            scores, nearest, cosine, count = np.full(n, model.without if model else 0.0), np.full(n, None), np.zeros(n), np.zeros(n, np.int32)
            for k, term, weight in model.vectors(batch["text"]) if model else ():
                ids, cosines = model.nearest(term, weight)
                if len(ids):
                    scores[k], nearest[k], cosine[k], count[k] = model.score(ids, cosines), int(model.labels[ids[0]]), cosines[0], len(ids)
            columns = [batch["doc_id"], scores, (scores >= 0.5).astype(np.int32), pa.array(nearest, pa.int32()), cosine, count]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "nearest_label", "nearest_cosine", "n_nearest"])

    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return documents.mapInArrow(score, "doc_id long, score double, predicted int, nearest_label int, nearest_cosine double, n_nearest int")
