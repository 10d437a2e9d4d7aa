"""Text quality by a vote of the nearest labelled documents in a latent-semantic space.

Terms are pairs of neighbouring characters, by class, and the ways in which
words follow one another.  Their weighted counts in a bounded sample of
labelled documents give the latent space.  The sample's vectors go to every
task, which computes the exact cosines of all its documents with all of them,
block by block, and weights the labels of the nearest by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from .texts import TextSlice, kept_in_worker, labelled_sample, with_columns, words

SAMPLE_ROWS = 4096  # bounds what is collected and broadcast: 4096 labelled vectors
DIMENSIONS = 48
NEIGHBOURS = 15

# Letters have a class each, without regard to case but for a mark of capitals; so has common punctuation.
_CLASSES = np.full(256, 1, dtype=np.int64)
_CLASSES[128:] = 2
_CLASSES[48:58] = 3
_CLASSES[65:91] = 4
_CLASSES[97:123] = np.arange(5, 31)
for _i, _mark in enumerate(b" \n.,!?|#%&*$:;-/()'\""):
    _CLASSES[_mark] = 31 + _i
_WIDTH = 52
_PAIRS = _WIDTH * _WIDTH
REPEATS, ALONE = _PAIRS, _PAIRS + 1
TERMS = _PAIRS + 2


def term_counts(part: TextSlice) -> np.ndarray:
    """Counts of all terms: one row per text."""
    counts = np.zeros((part.size, TERMS), dtype=np.float32)
    classes = _CLASSES[part.data]
    pairs = classes[:-1] * _WIDTH + classes[1:]
    hashes, firsts = words(part)
    again = np.append(False, hashes[1:] == hashes[:-1])
    seen = np.append(0, np.cumsum(again))
    for i in range(part.size):
        start, end = part.bounds[i], part.bounds[i + 1]
        if end > start:
            counts[i, :_PAIRS] = np.bincount(pairs[start : end - 1], minlength=_PAIRS)
            counts[i, REPEATS] = 4 * (seen[firsts[i + 1]] - seen[firsts[i]])
            counts[i, ALONE] = 1
    return counts


@dataclass
class QualityModel:
    """Term weights, the latent space, and the labelled vectors in it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; that of an empty text is zero."""
        shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * self.weights
        return _unit(shares @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of good labels among the nearest; 0 for an empty text."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similar = self.place(counts) @ self.vectors.T
        near = np.argpartition(-similar, min(NEIGHBOURS, similar.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        votes = np.maximum(np.take_along_axis(similar, near, axis=1), 0).astype(np.float64) ** 8
        return np.clip((votes * self.labels[near]).sum(axis=1) / np.maximum(votes.sum(axis=1), 1e-12), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id") -> QualityModel:
    """Fits the model on at most ``SAMPLE_ROWS`` labelled documents.

    Without any labelled text the model scores every document 0.5.
    """
    sample = labelled_sample(docs, labels, label, key, SAMPLE_ROWS)
    rows = with_columns(sample, lambda part: [[c.astype(np.float16).tobytes() for c in np.sqrt(term_counts(part))]], {"terms": "binary"})
    found = rows.select("terms", "label").toPandas()
    if found.empty:
        nothing = np.zeros((0, DIMENSIONS), dtype=np.float32)
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, DIMENSIONS), np.float32), nothing, np.zeros(0))
    counts = np.stack([np.frombuffer(t, dtype=np.float16) for t in found["terms"]]).astype(np.float32) ** 2
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = QualityModel(weights, np.eye(TERMS, dtype=np.float32), None, found["label"].to_numpy())
    placed = model.place(counts)
    model.axes = np.random.default_rng(7).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)
    for _ in range(6):  # turns the axes towards the strongest directions of the sample
        model.axes, _ = np.linalg.qr(placed.T @ (placed @ model.axes))
    model.vectors = model.place(counts)
    return model


def score_quality(docs: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """Adds each document's score from 0 to 1; a null or empty text scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_columns(docs, lambda part: [kept_in_worker(shared).score(term_counts(part))], {name: "double"})
