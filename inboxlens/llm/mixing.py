"""Mix documents so that domains reach target shares of all tokens.

A classifier fitted on labelled documents gives every document soft memberships of the
domains. Projected-gradient least squares then finds a nonnegative rate for each document
such that the expected tokens of every domain match its target. Tokens are those of the
tokenizer that the mixture is meant for, as languages differ in tokens per word; they are
counted once and stored with the documents. A rate depends on the memberships and the
residuals of earlier steps only, so a step is one aggregate over two narrow columns, and no
rates are stored in between.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.encoding import word_encoder
from inboxlens.llm.labelled import labelled_sample
from inboxlens.llm.words import NON_ALPHANUMERIC, mix, slices, split_words
from inboxlens.session import new_output_dir

_BITS = 15
_EVIDENCE_WORDS = 2.0


@dataclass(frozen=True)
class DomainModel:
    """Log-likelihoods of word buckets by domain, and log shares of the domains."""

    domains: tuple[str, ...]
    likelihoods: np.ndarray
    shares: np.ndarray


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - _BITS)).astype(np.int64)


def fit_domains(documents: DataFrame, domains: list[str], label: str = "lang", max_labelled: int = 4_000) -> DomainModel:
    """Learn from at most ``max_labelled`` documents whose ``label`` names a domain.

    A domain that none of them has gets no share of any document, unless that holds for all.
    """
    labels = documents.select("doc_id", F.col(label).alias("domain")).where(F.col("domain").isin(domains))
    sample = labelled_sample(documents, labels, "domain", max_labelled).toArrow()
    owner = {name: k for k, name in enumerate(domains)}
    counts, seen = np.ones((len(domains), 2**_BITS)), np.zeros(len(domains))
    for batch in sample.to_batches():
        names = batch.column("label").to_pylist()
        for row, part in slices(batch.column("text")):
            words = split_words(part, NON_ALPHANUMERIC)
            found = _buckets(words.hashes)
            for i in range(len(part)):
                k = owner[names[row + i]]
                counts[k] += np.bincount(found[words.first[i] : words.first[i + 1]], minlength=2**_BITS)
                seen[k] += 1
    likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
    seen = seen if seen.any() else np.ones(len(domains))
    with np.errstate(divide="ignore"):
        return DomainModel(tuple(domains), likelihoods.astype(np.float32), np.log(seen / seen.sum()))


def add_memberships(documents: DataFrame, model: DomainModel, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens`` and ``membership`` (one share per domain, sum 1) for every whole text.

    Evidence counts as that of two words at most, so that shares stay soft. A null or empty
    text gets the domains' overall shares. Existing columns of these names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast((model, file.read()))  # domains x 2**15 numbers, a vocabulary file
    source = documents.drop("n_tokens", "membership")
    schema = source.withColumns({"n_tokens": F.lit(0).cast("long"), "membership": F.array(F.lit(0.0))}).schema

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, definition = shared.value
        encoder = word_encoder(definition)
        for batch in batches:
            sizes, members = [np.zeros(0, np.int64)], [np.zeros((0, len(fitted.domains)))]
            for _, part in slices(batch.column("text")):
                sizes.append(np.diff(encoder.encode(part)[1]))
                words = split_words(part, NON_ALPHANUMERIC)
                found, counts = _buckets(words.hashes), np.diff(words.first)
                owner = np.repeat(np.arange(len(part)), counts)
                evidence = np.stack([np.bincount(owner, row[found], len(part)) for row in fitted.likelihoods], axis=1)
                evidence *= (np.minimum(counts, _EVIDENCE_WORDS) / np.maximum(counts, 1))[:, None]
                evidence += fitted.shares
                likely = np.exp(evidence - evidence.max(axis=1, keepdims=True))
                members.append(likely / likely.sum(axis=1, keepdims=True))
            shares = np.concatenate(members)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * shares.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(sizes)), pa.ListArray.from_arrays(offsets, pa.array(shares.ravel()))],
                [*batch.schema.names, "n_tokens", "membership"],
            )

    return source.mapInArrow(classify, schema)


def rate(steps: list[np.ndarray]) -> Column:
    """The rate of a document after projected-gradient steps from 1."""
    value = F.lit(1.0)
    for step in steps:
        moved = sum((F.col("membership")[k] * float(x) for k, x in enumerate(step)), value)
        value = F.greatest(F.lit(0.0), moved)
    return value


def fit_rates(members: DataFrame, weights: np.ndarray, tolerance: float = 1e-4, max_steps: int = 12) -> list[np.ndarray]:
    """Steps that bring the domains' expected tokens to shares ``weights`` of a common total.

    The total is the smallest for which no domain has to shrink. Residuals are whitened by
    the second moments of the memberships, so a few steps suffice.
    """
    size = len(weights)
    tokens = F.col("n_tokens").cast("double")
    share = [F.col("membership")[k] for k in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = members.agg(*(F.sum(tokens * share[i] * share[j]) for i, j in pairs)).first()
    moments = np.zeros((size, size))
    for (i, j), value in zip(pairs, sums):
        moments[i, j] = moments[j, i] = value or 0.0
    current = moments.sum(axis=1)
    goal = weights / weights.sum() * np.max(current / np.maximum(weights / weights.sum(), 1e-12))
    whiten = np.linalg.pinv(moments)
    steps: list[np.ndarray] = []
    while np.abs(current - goal).max() > tolerance * max(goal.sum(), 1.0) and len(steps) < max_steps:
        steps.append(whiten @ (goal - current))
        reached = members.select(tokens.alias("t"), "membership", rate(steps).alias("rate"))
        current = np.array([x or 0.0 for x in reached.agg(*(F.sum(F.col("t") * F.col("rate") * s) for s in share)).first()])
    missed = np.abs(current - goal).max() / max(goal.sum(), 1.0)
    if missed > tolerance:
        warnings.warn(f"after {len(steps)} steps a domain still misses its share of all tokens by {missed:.2%}", stacklevel=2)
    return steps


def mix_documents(documents: DataFrame, targets: dict[str, float], tokenizer_file: str, label: str = "lang") -> DataFrame:
    """Add ``n_tokens``, ``membership``, ``rate`` and ``copies`` to every document.

    ``targets`` maps each domain to its positive share of all tokens. ``copies`` rounds the
    rate up or down by a hash of the row, so that expected totals hold, but never below 1:
    no document is lost. Existing columns of these names are replaced. The share of a domain
    without labelled documents goes to the others in proportion, with a warning.
    """
    spark = documents.sparkSession
    model = fit_domains(documents, list(targets), label)
    present = np.isfinite(model.shares)
    if not present.all():
        absent = ", ".join(name for name, found in zip(targets, present) if not found)
        warnings.warn(f"no documents are labelled {absent}; the other domains share its tokens", stacklevel=2)
    folder = new_output_dir(spark, "memberships")
    add_memberships(documents.drop("rate", "copies"), model, tokenizer_file).write.parquet(folder)
    members = spark.read.parquet(folder)
    steps = fit_rates(members, np.array(list(targets.values()), float) * present)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return members.withColumn("rate", rate(steps)).withColumn(
        "copies", F.greatest(F.lit(1), F.floor(F.col("rate") + chance).cast("int"))
    )


def repeat_documents(documents: DataFrame, targets: dict[str, float], tokenizer_file: str) -> DataFrame:
    """The mixture itself: each document as many times as its ``copies``, columns unchanged."""
    others = F.struct(*(name for name in documents.columns if name != "text"))  # texts are stored once
    kept = documents.select("doc_id", "text", *(["lang"] if "lang" in documents.columns else []), others.alias("row"))
    mixed = mix_documents(kept, targets, tokenizer_file)
    repeated = mixed.select("text", "row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("text", "row.*").select(*documents.columns)
