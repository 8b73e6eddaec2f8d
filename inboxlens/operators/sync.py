"""Incremental sync joins: which listed or landed ids are already stored.

Each is an equi join on an id. Only the id columns of the stored table are
read, so the scan is pruned to one or two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.messages import join_labels, json_long
from inboxlens.schemas import EMAIL_COLUMNS


def _listed_messages(listing: DataFrame) -> DataFrame:
    """Distinct listed message ids with their thread (a message never changes thread)."""
    return listing.groupBy(F.col("id").alias("msg_id")).agg(F.min("threadId").alias("thread_id"))


def known_messages(listing: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct listed ids that are already stored (exact comparison)."""
    ids = stored.select("msg_id")
    return _listed_messages(listing).join(ids, "msg_id", "left_semi")


def new_messages(listing: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct listed ids that are not stored yet."""
    ids = stored.select("msg_id")
    return _listed_messages(listing).join(ids, "msg_id", "left_anti")


def known_threads(stored: DataFrame) -> DataFrame:
    """Distinct stored thread ids."""
    return stored.select("thread_id").distinct()


def new_threads(listing: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed threads with no stored message; a thread with any stored message is skipped whole."""
    listed = listing.groupBy(F.col("threadId").alias("thread_id")).agg(
        F.count_distinct("id").alias("listed_messages")
    )
    return listed.join(stored.select("thread_id").distinct(), "thread_id", "left_anti")


def sync_summary(listing: DataFrame, stored: DataFrame, by: str = "message") -> DataFrame:
    """One row: listed keys already stored, new keys, stored size, and the total after the sync.

    ``by="message"`` counts distinct message ids against stored rows (ids are
    unique in the stored table); ``by="thread"`` counts distinct thread ids
    against stored threads. Only the match of listed and stored keys is a
    join, and an inner one, so a short listing can be broadcast and the
    stored keys need no shuffle.
    """
    if by == "message":
        listed = listing.select(F.col("id").alias("k")).distinct()
        keys = stored_keys = stored.select(F.col("msg_id").alias("k"))
    elif by == "thread":
        listed = listing.select(F.col("threadId").alias("k")).distinct()
        keys = stored.select(F.col("thread_id").alias("k"))
        stored_keys = keys.distinct()
    else:
        raise ValueError(f"by must be 'message' or 'thread', not {by!r}")
    known = listed.join(keys, "k").agg(F.count_distinct("k").alias("n"))
    counts = (
        known.select(F.lit("known").alias("what"), "n")
        .unionByName(listed.agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit("listed")))
        .unionByName(stored_keys.agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit("stored")))
        .agg(*(F.max(F.when(F.col("what") == what, F.col("n"))).alias(what) for what in ("known", "listed", "stored")))
    )
    return counts.select(
        F.lit(by).alias("by"),
        "known",
        (F.col("listed") - F.col("known")).alias("new"),
        "stored",
        (F.col("stored") + F.col("listed") - F.col("known")).alias("total"),
    )


def unseen(rows: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose ``key`` is not a stored ``msg_id``."""
    return rows.join(stored.select(F.col("msg_id").alias(key)), key, "left_anti")


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert or wholly replace stored rows by ``msg_id``; incoming rows win."""
    kept = stored.join(incoming.select("msg_id"), "msg_id", "left_anti")
    return kept.select(*EMAIL_COLUMNS).unionByName(incoming.select(*EMAIL_COLUMNS))


def changed_labels(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored messages whose newest landed version carries different label text."""
    landed = latest.select(
        F.col("id").alias("msg_id"),
        join_labels(F.col("labelIds")).alias("landed_label_ids"),
        json_long(F.col("historyId")).alias("landed_history_id"),
    )
    both = stored.select(
        "msg_id",
        F.col("label_ids").alias("stored_label_ids"),
        F.col("history_id").alias("stored_history_id"),
    ).join(landed, "msg_id", "inner")
    return both.where(~F.col("stored_label_ids").eqNullSafe(F.col("landed_label_ids"))).select(
        "msg_id", "stored_label_ids", "landed_label_ids", "stored_history_id", "landed_history_id"
    )
