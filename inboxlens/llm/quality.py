"""Text quality by similarity-weighted votes of the nearest labelled documents.

A document's terms are the shapes of its character trigrams (16 classes: lower case,
upper case, digits, kinds of punctuation, ...) and repeated words. TF-IDF weights and a
truncated singular value decomposition of a labelled sample turn them into a short
latent-semantic vector. The labelled vectors are broadcast, and every document is
compared with all of them by exact cosines, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.labelled import labelled_sample
from inboxlens.llm.words import slices, split_words

#: Character classes by example; bytes above ASCII are class 6, all others class 15.
_CLASSES = [
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".",
    "", ",;:", "'\"-", "!?", "|/\\", "%$", "&@", "#*", "()[]{}<>",
]
_TERMS = 16**3 + 2
_BLOCK = 512


def _class_table() -> np.ndarray:
    table = np.full(256, 15, np.int64)
    for number, characters in enumerate(_CLASSES):
        table[list(characters.encode())] = number
    table[128:] = 6
    return table


@dataclass(frozen=True)
class QualityModel:
    """Term weights, the latent basis, and the labelled vectors with their labels."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of term counts, at most 512 whole texts each, in order."""
    table = _class_table()
    for _, part in slices(texts):
        words = split_words(part)
        owner = np.repeat(np.arange(len(part)), np.diff(words.first))
        repeats = [
            np.bincount(owner[gap:][(words.hashes[gap:] == words.hashes[:-gap]) & (owner[gap:] == owner[:-gap])], minlength=len(part))
            for gap in (1, 2)
        ]
        classes = table[words.data]
        codes = classes[:-2] * 256 + classes[1:-1] * 16 + classes[2:]
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(part).to_numpy(zero_copy_only=False))])
        for low in range(0, len(part), _BLOCK):
            high = min(low + _BLOCK, len(part))
            counts = np.zeros((high - low, _TERMS), np.float32)
            for row in range(low, high):
                inside = codes[sizes[row] : max(sizes[row], sizes[row + 1] - 2)]
                counts[row - low, :-2] = np.bincount(inside, minlength=_TERMS - 2)
                counts[row - low, -2:] = [r[row] for r in repeats]
            yield counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = 4_000, dimensions: int = 48) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents outside the held-out fifth."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for counts in term_counts(batch.column("text")):
                label = batch.column("label").slice(row, len(counts)).cast(pa.int32())
                flat = pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), _TERMS).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(counts)), label, flat], ["doc_id", "label", "counts"])
                row += len(counts)

    sample = labelled_sample(documents, labels, "quality", max_labelled)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(count, f"doc_id {id_type}, label int, counts array<float>").toArrow().sort_by("doc_id")
    targets = (rows.column("label").to_numpy() > 0).astype(np.float32)
    counts = np.concatenate([np.zeros(0, np.float32), *(c.values.to_numpy() for c in rows.column("counts").chunks)]).reshape(-1, _TERMS)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _weighted(counts, idf)
    start = np.random.default_rng(3).standard_normal((_TERMS, dimensions + 8)).astype(np.float32)
    for _ in range(4):  # subspace iteration towards the leading right singular vectors
        start, _ = np.linalg.qr(weighted.T @ (weighted @ start))
    _, _, turn = np.linalg.svd(weighted @ start, full_matrices=False)
    basis = np.ascontiguousarray((start @ turn.T)[:, :dimensions])
    return QualityModel(idf, basis, _unit(weighted @ basis), targets)


def score_quality(documents: DataFrame, model: QualityModel, neighbours: int = 15) -> DataFrame:
    """Add ``quality`` (0 to 1) for every whole text; null counts as empty.

    A text without terms, such as an empty one, has no neighbours and gets the share of good
    labels; of equally near documents, those with smaller ids vote.
    All columns are kept; an existing ``quality`` column is replaced. What is broadcast
    is bounded by the labelled sample. Without labelled documents every score is 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.drop("quality")
    schema = source.withColumn("quality", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        k = min(neighbours, len(fitted.labels))
        for batch in batches:
            scores = [np.zeros(0)]
            for counts in term_counts(batch.column("text")):
                if not k:
                    scores.append(np.full(len(counts), 0.5))
                    continue
                # Rounding makes equal vectors tie whatever block they are in; the place then decides.
                cosines = np.round(_unit(_weighted(counts, fitted.idf) @ fitted.basis) @ fitted.vectors.T, 5).astype(np.float64)
                nearest = np.argpartition(cosines * -1e5 + np.arange(len(fitted.labels)) / len(fitted.labels), k - 1, axis=1)[:, :k]
                votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6) ** 4
                found = (votes * fitted.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
                scores.append(np.where(counts.any(axis=1), found, fitted.labels.mean()))
            found = pa.array(np.clip(np.concatenate(scores), 0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "quality"])

    return source.mapInArrow(score, schema)
