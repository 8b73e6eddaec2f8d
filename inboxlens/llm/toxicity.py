"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams.

A document's features are the different hashes of its words, word pairs and pairs
that skip one word. Per-coordinate learning rates adapt to how often a feature is
seen, and the L1 term keeps all but the telling features at exactly zero, so the
model that executors receive is a short list of buckets and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.labelled import labelled_sample
from inboxlens.llm.words import NON_ALPHANUMERIC, Words, mix, slices, split_words, unique


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature bucket, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int


def feature_buckets(words: Words, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: buckets, and the text that each belongs to."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    shift = np.uint64(64 - bits)
    yield (mix(words.hashes) >> shift).astype(np.int64), owner
    for gap, salt in ((1, 0x51), (2, 0xA7)):
        pairs = mix(words.hashes[:-gap] * np.uint64(5) + mix(words.hashes[gap:] + np.uint64(salt)))
        same = owner[:-gap] == owner[gap:]
        yield (pairs[same] >> shift).astype(np.int64), owner[:-gap][same]


def _document_features(texts: pa.Array, bits: int) -> Iterator[np.ndarray]:
    for _, part in slices(texts):
        words = split_words(part, NON_ALPHANUMERIC)
        kinds = list(feature_buckets(words, bits))
        buckets = np.concatenate([b for b, _ in kinds])
        owners = np.concatenate([o for _, o in kinds])
        order = np.argsort(owners, kind="stable")
        bounds = np.searchsorted(owners[order], np.arange(len(part) + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield unique(buckets[order[a:b]])


def train(
    found: list[np.ndarray],
    targets: np.ndarray,
    bits: int,
    alpha: float,
    beta: float,
    l1: float,
    l2: float,
    epochs: int,
) -> ToxicityModel:
    """FTRL-proximal passes over documents given as arrays of different buckets."""
    z, n, root = np.zeros(2**bits), np.zeros(2**bits), np.zeros(2**bits)
    rate = float(np.clip(targets.mean(), 1e-3, 1 - 1e-3)) if len(targets) else 1e-3
    bias, bias_n = float(np.log(rate / (1 - rate))), 1.0

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + root[at]) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(found)):
            at = found[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - targets[i]
            grown = n[at] + error * error
            new_root = np.sqrt(grown)
            z[at] += error - (new_root - root[at]) / alpha * w
            n[at], root[at] = grown, new_root
            bias_n += error * error
            bias -= alpha * error / np.sqrt(bias_n)
    kept = np.flatnonzero(np.abs(z) > l1)
    return ToxicityModel(kept.astype(np.int32), weights(kept), bias, bits)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 12_000,
    bits: int = 22,
    alpha: float = 3.0,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 0.1,
    epochs: int = 3,
) -> ToxicityModel:
    """Learn from at most ``max_labelled`` labelled documents outside the held-out fifth.

    Without usable labels the model has no weights and calls every text harmless.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype(np.int32) for x in _document_features(batch.column("text"), bits)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int32()), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "label", "buckets"]
            )

    sample = labelled_sample(documents, labels, "toxic", max_labelled)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    # Training visits rows in order, so theirs must not depend on how Spark spreads them.
    rows = sample.mapInArrow(extract, f"doc_id {id_type}, label int, buckets array<int>").toArrow().sort_by("doc_id")
    targets = rows.column("label").to_numpy() > 0
    found = [x.values.to_numpy() for chunk in rows.column("buckets").chunks for x in chunk]
    return train(found, targets, bits, alpha, beta, l1, l2, epochs)


def _score(text: str, model: ToxicityModel) -> Column:
    """Scores of a text column. Python gets this column alone and gives back only numbers; rows stay in Spark's memory."""
    shared = SparkSession.active().sparkContext.broadcast((model.buckets, model.weights))
    bias, bits = model.bias, model.bits

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets, weights = shared.value
        place = np.zeros(2**bits, np.int32)
        place[buckets] = np.arange(1, len(buckets) + 1)
        for texts in batches:
            total = np.full(len(texts), bias)
            for row, part in slices(texts):
                words = split_words(part, NON_ALPHANUMERIC)
                hits = []
                for found, owner in feature_buckets(words, bits):
                    known = place[found]
                    telling = np.flatnonzero(known)
                    hits.append(owner[telling] * (len(buckets) + 1) + known[telling])
                once = unique(np.concatenate(hits))
                owner, known = np.divmod(once, len(buckets) + 1)
                if len(once):
                    total[row : row + len(part)] += np.bincount(owner, weights[known - 1], len(part))
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    # A deterministic function would be computed again for each filter on its result.
    return F.arrow_udf(score, "double").asNondeterministic()(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) for every whole text; null and empty texts get the bias alone.

    All columns are kept; an existing ``toxicity`` column is replaced. The model goes
    to executors as a sparse list bounded by ``2 ** bits`` entries.
    """
    return documents.drop("toxicity").withColumn("toxicity", _score("text", model))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents scored below ``threshold``, with their columns unchanged."""
    return documents.where(_score("text", fit_toxicity(documents, labels)) < threshold)
