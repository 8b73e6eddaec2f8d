"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of ids that no model learns from; a null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(True))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows (doc_id, text, label) outside the held-out fifth.

    The ids are chosen by hash, so a rerun takes the same ones; the rows' order is open. Ids with a null or
    contradictory label are left out, and of rows that repeat an id one is used.
    """
    ids = (
        labels.where(F.col(label).isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select(F.col("doc_id").alias("sample_id"), "label")
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(ids), F.col("doc_id") == F.col("sample_id"))  # at most max_rows ids
        .groupBy("sample_id")
        .agg(F.max(F.coalesce("text", F.lit(""))).alias("text"), F.first("label").alias("label"))
        .select(F.col("sample_id").alias("doc_id"), "text", "label")
    )
