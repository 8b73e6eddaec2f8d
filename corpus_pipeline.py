"""Prepare a training corpus: filter, deduplicate, mix and pack documents, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from inboxlens.llm.queries import LANGUAGE_SHARES, word_tokenizer_file
from inboxlens.session import new_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier calls toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group that shares four fifths of its five-word shingles."""
    return near_dedup.keep_one_of_each(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rarer languages until each has its share of all tokens."""
    return mixing.repeat_documents(docs, LANGUAGE_SHARES, word_tokenizer_file())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, word_tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact deduplication", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents, each reading what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
