"""Corpus operators applied to whole tables: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import alignment, clusters, exact_dedup, licenses, mixing, near_dedup, packing, quality, token_counts, toxicity, vectors
from inboxlens.llm.labelled import held_out


#: Shares of all tokens that the mixture gives to each language.
LANGUAGE_SHARES = {"en": 0.55, "es": 0.15, "fr": 0.15, "de": 0.15}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer_file() -> str:
    """The tokenizer that documents are mixed and packed for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; called toxic from 0.5."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; called good from 0.3."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, _table(spark, folder, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), word_tokenizer_file())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rates and copies that bring the languages to their shares of all tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return mixing.mix_documents(documents, LANGUAGE_SHARES, word_tokenizer_file()).drop("text")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal document that stays."""
    return exact_dedup.find_duplicates(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), size=3, percent=90)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.98 or more."""
    return vectors.linked_vectors(_table(spark, folder, "embeddings"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of tokens in which a byte-level and a sentencepiece tokenizer agree, for every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.alignment_facts(_table(spark, folder, "documents"), *files)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding of 64 finite components."""
    return clusters.cluster_vectors(_table(spark, folder, "embeddings"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))
