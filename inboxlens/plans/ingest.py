"""Ingest plans: landed records to the stored table, as DataFrame transformations.

Message mode keeps the newest version of each landed id, skips ids already
stored (stored rows are never refreshed), derives addresses and appends.
Thread mode keeps the latest record of each thread, skips threads with any
stored message, and inserts or replaces its messages by id.

The exchanges are the version choice (by message or thread id) and the anti
join against the stored ids; both hash on the same key, so the join reuses
the aggregate's partitioning. Addresses are derived only for rows that
survive the anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.messages import first_header, list_has_label
from inboxlens.operators.enrich import enrich_addresses, update_addresses, with_addresses
from inboxlens.operators.flatten import (
    flatten_messages,
    latest_batch_versions,
    latest_message_versions,
    split_batches,
    version_order,
)
from inboxlens.operators.selection import cap_threads, subject_mentions
from inboxlens.operators.sync import unseen, upsert
from inboxlens.schemas import DERIVED_COLUMNS, EMAIL_COLUMNS, HEADER_NAMES, MESSAGE_COLUMNS


def enriched_rows(messages: DataFrame) -> DataFrame:
    """Stored-table rows of message records with derived address columns."""
    return enrich_addresses(flatten_messages(messages))


def message_sync(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """The table after a message-mode sync: stored rows plus enriched new ids."""
    new_rows = enriched_rows(unseen(latest_message_versions(landed), stored))
    return stored.select(*EMAIL_COLUMNS).unionByName(new_rows)


def append_new_messages(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """New ids only, flattened with empty derived columns: the rows an append adds."""
    return flatten_messages(unseen(latest_message_versions(landed), stored))


def upsert_messages(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows replaced or added by the newest landed version of each id."""
    return upsert(stored, flatten_messages(latest_message_versions(landed)))


def ingest_and_enrich(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """A message-mode sync followed by enrichment of every row of the result.

    Equal to enriching the synced table; each side of the union is enriched
    on its own, so the stored rows are parsed where they are read.
    """
    new_rows = enriched_rows(unseen(latest_message_versions(landed), stored))
    return enrich_addresses(stored).unionByName(new_rows)


def address_update(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows whose derived columns are overwritten from the newest landed versions.

    Records of messages that are not stored are left out before any header is parsed.
    """
    known = landed.join(stored.select(F.col("msg_id").alias("id")), "id", "left_semi")
    parsed = with_addresses(flatten_messages(latest_message_versions(known))).select(
        "msg_id", *DERIVED_COLUMNS
    )
    return update_addresses(stored, parsed)


def label_threads_messages(landed: DataFrame, label: str = "INBOX") -> DataFrame:
    """Enriched chosen records of the threads in which a chosen record carries ``label``.

    The threads are found from labels alone, so full records are read once.
    """
    labels = latest_message_versions(landed, ["threadId", "labelIds"])
    threads = labels.where(list_has_label(F.col("labelIds"), label)).select("threadId").distinct()
    return enriched_rows(latest_message_versions(landed).join(threads, "threadId", "left_semi"))


def latest_thread_records(threads: DataFrame) -> DataFrame:
    """One landed record per thread id: the latest landed."""
    best = threads.groupBy("id").agg(
        F.max_by(F.struct("historyId", "messages"), F.col("landed_at")).alias("r"),
        F.max("landed_at").alias("landed_at"),
    )
    return best.select("id", "r.historyId", "r.messages", "landed_at")


def _thread_messages(records: DataFrame) -> DataFrame:
    """Messages of thread records, one per message id (newest version if repeated)."""
    msgs = records.select(F.posexplode("messages").alias("pos", "m")).select(
        *[F.col("m").getField(c).alias(c) for c in MESSAGE_COLUMNS], "pos"
    )
    value_cols = [c for c in MESSAGE_COLUMNS if c != "id"]
    best = msgs.groupBy("id").agg(
        F.max_by(F.struct(*value_cols), version_order(F.col("historyId"), F.bitwise_not(F.col("pos")))).alias("r")
    )
    return best.select("id", *[F.col("r").getField(c).alias(c) for c in value_cols])


def new_thread_rows(
    threads: DataFrame,
    stored: DataFrame | None = None,
    label: str | None = None,
    subject_word: str | None = None,
    max_threads: int | None = None,
) -> DataFrame:
    """Enriched messages of landed threads that ``stored`` has no message of.

    Of these threads, only those are taken in which some message carries ``label`` and
    some message, the same or another, mentions ``subject_word`` in its subject; then at
    most the ``max_threads`` most recently active ones. A filter that is None lets all pass.
    """
    latest = latest_thread_records(threads)
    if stored is not None:
        known = stored.select(F.col("thread_id").alias("id")).distinct()
        latest = latest.join(known, "id", "left_anti")
    if label is not None:
        latest = latest.where(F.exists("messages", lambda m: list_has_label(m.getField("labelIds"), label)))
    if subject_word is not None:
        latest = latest.where(
            F.exists(
                "messages",
                lambda m: subject_mentions(
                    subject_word, first_header(m.getField("payload").getField("headers"), HEADER_NAMES["subject"])
                ),
            )
        )
    rows = enriched_rows(_thread_messages(latest))
    return rows if max_threads is None else cap_threads(rows, max_threads).select(*EMAIL_COLUMNS)


def batch_response_sync(batches: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table after ingesting batch responses, and the rejected parts."""
    bodies, rejects = split_batches(batches)
    new_rows = enriched_rows(unseen(latest_batch_versions(bodies), stored))
    return stored.select(*EMAIL_COLUMNS).unionByName(new_rows), rejects
