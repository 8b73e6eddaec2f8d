"""One archive of every message, whichever way its versions came in.

A message's versions are its landed message records, its places in landed thread records,
its accepted parts of batch responses and its stored row. They share one order, in which a
greater history id is newer, then a later arrival. Records are flattened before the one
shuffle by message id, and its map-side step keeps a single version per id and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.addresses import normalized_addresses
from inboxlens.functions.messages import first_header, has_label, list_has_label
from inboxlens.functions.times import utc_datetime
from inboxlens.operators.flatten import flat_columns, read_threads, unpack_batches
from inboxlens.schemas import BASE_COLUMNS


def _newness(source: int, arrived: Column, record: str | None = None, batch: str | None = None, position: str | None = None) -> Column:
    """Sorts the newest version first: greatest history id, latest arrival, then source, record and place."""
    return F.struct(
        F.col("history_id").isNull().alias("no_history"),
        F.bitwise_not(F.col("history_id")).alias("history"),
        arrived.isNull().alias("no_arrival"),
        F.bitwise_not(F.unix_micros(arrived)).alias("arrival"),
        F.lit(source).alias("source"),
        *(
            (F.col(name) if name else F.lit(None)).cast(kind).alias(part)
            for part, kind, name in (("record", "string", record), ("batch", "long", batch), ("position", "int", position))
        ),
    )


def message_versions(
    messages: DataFrame, threads: DataFrame, batches: DataFrame, stored: DataFrame | None = None, extra: Sequence[Column] = ()
) -> DataFrame:
    """Every version of every message that has an id: the 13 stored columns, ``extra``, ``arrived_at`` and ``newness``.

    Of a message's versions, the least ``newness`` is the newest. The stored row counts as the
    earliest arrival and has none. ``extra`` columns are computed from landed message records.
    """

    def landed(rows: DataFrame, arrived: str, source: int, **place: str) -> DataFrame:
        rows = rows.where(F.col("id").isNotNull())
        flat = rows.select(*flat_columns(), *extra, F.col(arrived).alias("arrived_at"), *place.values())
        return flat.withColumn("newness", _newness(source, F.col("arrived_at"), **place)).drop(*place.values())

    found = (
        landed(messages, "landed_at", 0)
        .unionByName(landed(read_threads(threads), "landed_at", 1, record="thread_record_id", position="position"))
        .unionByName(landed(unpack_batches(batches, keep_received_at=True), "received_at", 2, batch="batch_id", position="position"))
    )
    if stored is None:
        return found
    rows = stored.where(F.col("msg_id").isNotNull()).select(*BASE_COLUMNS, F.lit(None).cast("timestamp").alias("arrived_at"))
    return found.unionByName(rows.withColumn("newness", _newness(3, F.col("arrived_at"))))


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per message id: its newest version, without ``arrived_at`` and ``newness``."""
    kept = [c for c in versions.columns if c not in ("msg_id", "arrived_at", "newness")]
    best = versions.groupBy("msg_id").agg(F.min_by(F.struct(*kept), "newness").alias("newest"))
    return best.select("msg_id", "newest.*")


def sync_status(listing: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per id that is listed, landed or stored, with what the next sync should do about it.

    ``status`` is 'fetch' for an id that is only listed, 'store' for one that landed but is not
    stored, 'refresh' where a landed version has a greater history id than the stored row, else
    'current'. ``entry_id`` and ``page_no`` are those of an id's first listing entry.
    """
    is_stored = F.col("newness.source") == 3
    seen = versions.select("msg_id", "history_id", is_stored.alias("stored"))
    entries = listing.where(F.col("id").isNotNull()).select(F.col("id").alias("msg_id"), F.struct("entry_id", "page_no").alias("entry"))
    ids = seen.unionByName(entries, allowMissingColumns=True).groupBy("msg_id").agg(
        F.min("entry").alias("entry"),
        F.coalesce(F.bool_or(~F.col("stored")), F.lit(False)).alias("is_landed"),
        F.coalesce(F.bool_or("stored"), F.lit(False)).alias("is_stored"),
        F.max(F.when(~F.col("stored"), F.col("history_id"))).alias("landed"),
        F.max(F.when(F.col("stored"), F.col("history_id"))).alias("kept"),
    )
    newer = F.col("landed").isNotNull() & (F.col("kept").isNull() | (F.col("landed") > F.col("kept")))
    status = F.when(~F.col("is_landed") & ~F.col("is_stored"), "fetch").when(~F.col("is_stored"), "store").when(newer, "refresh").otherwise("current")
    return ids.select(
        "msg_id", F.col("entry").isNotNull().alias("is_listed"), "is_landed", "is_stored", status.alias("status"), "entry.entry_id", "entry.page_no"
    )


def fetch_batches(statuses: DataFrame, size: int = 100) -> DataFrame:
    """The ids to fetch: msg_id, page_no, batch_no; a batch holds ``size`` ids of one listing page in listing order."""
    in_page = Window.partitionBy("page_no").orderBy("entry_id", "msg_id")
    batch = F.ceil(F.row_number().over(in_page) / F.lit(size)).cast("long")
    return statuses.where("status = 'fetch'").select("msg_id", "page_no", batch.alias("batch_no"))


def label_history(versions: DataFrame) -> DataFrame:
    """One row per message and state, a run of versions with the same set of labels, oldest first.

    ``first_seen_at`` is unknown (NULL) for a state that the stored row belongs to.
    """
    labels = F.array_sort(F.array_distinct(F.filter(F.split(F.coalesce("label_ids", F.lit("")), ","), lambda x: x != "")))
    # Copies of a record fall together here, before any window sees them.
    distinct = versions.select("msg_id", "newness", "arrived_at", labels.alias("labels")).distinct()
    by_age = Window.partitionBy("msg_id").orderBy(F.desc("newness"))
    aged = distinct.select(
        "*", F.lag("labels").over(by_age).alias("before"), F.lead("labels").over(by_age).isNull().alias("last")
    ).withColumn("opens", F.col("before").isNull() | (F.col("before") != F.col("labels")))
    states = aged.withColumn("state_no", F.sum(F.col("opens").cast("long")).over(by_age)).groupBy("msg_id", "state_no").agg(
        F.min("labels").alias("labels"),
        F.max(F.when(F.col("opens"), F.col("before"))).alias("before"),
        F.min("arrived_at").alias("first_seen_at"),
        F.bool_or(F.col("newness.source") == 3).alias("stored"),
        F.bool_or("last").alias("is_current"),
    )
    nothing = F.array().cast("array<string>")
    return states.select(
        "msg_id",
        "state_no",
        "labels",
        F.coalesce(F.array_sort(F.array_except("labels", "before")), nothing).alias("added"),
        F.coalesce(F.array_sort(F.array_except("before", "labels")), nothing).alias("removed"),
        F.when(~F.col("stored"), F.col("first_seen_at")).alias("first_seen_at"),
        "is_current",
    )


def open_conversations(archive: DataFrame) -> DataFrame:
    """Threads whose last message waits for an answer: by 'them' if it was sent, by 'me' if a correspondent sent it.

    A correspondent is an address that some sent message went to. Threads that end with mail from
    anybody else, such as newsletters, are left out.
    """
    sent = F.coalesce(has_label(F.col("label_ids"), "SENT"), F.lit(False))
    rows = archive.withColumn("sent", sent)
    written_to = F.split(F.concat_ws(",", "to_addr", "cc_addr", "bcc_addr"), ",")
    known = rows.where("sent").select(F.explode(written_to).alias("address")).where("address != ''").distinct()
    timed = rows.where(F.col("thread_id").isNotNull() & F.col("date_ts").isNotNull())
    last = timed.groupBy("thread_id").agg(
        F.min_by(F.struct("sent", "from_addr", "to_addr", "date_ts", "raw_subject"), F.struct(F.bitwise_not("date_ts"), "msg_id")).alias("m")
    ).select("thread_id", "m.*")
    theirs = last.where("not sent").withColumn("address", F.explode(F.split("from_addr", ",")))
    mine = theirs.join(known, "address", "left_semi").drop("address").distinct()
    waiting = last.where("sent").select("*", F.lit("them").alias("waiting_for"), F.col("to_addr").alias("contact")).unionByName(
        mine.select("*", F.lit("me").alias("waiting_for"), F.col("from_addr").alias("contact"))
    )
    return waiting.orderBy(F.desc("date_ts"), "thread_id").select(
        "thread_id", "waiting_for", "contact", utc_datetime(F.col("date_ts")).alias("last_email_date"), F.col("raw_subject").alias("last_raw_subject")
    )


def subscriptions(messages: DataFrame, threads: DataFrame, batches: DataFrame) -> DataFrame:
    """Senders of mail with a List-Unsubscribe header: messages, unread ones, last time, and the latest such header."""
    extra = [
        first_header(F.col("payload").getField("headers"), "List-Unsubscribe").alias("unsubscribe"),
        list_has_label(F.col("labelIds"), "UNREAD").alias("unread"),
    ]
    versions = message_versions(messages, threads, batches, extra=extra).select("msg_id", "raw_from", "date_ts", "unsubscribe", "unread", "newness")
    counted = newest_versions(versions).where(F.col("unsubscribe").isNotNull())
    latest = F.struct(F.col("date_ts").isNull(), F.bitwise_not("date_ts"), "msg_id")
    grouped = counted.groupBy(normalized_addresses(F.col("raw_from")).alias("email_from")).agg(
        F.count("*").alias("num_emails"),
        F.count_if("unread").alias("num_unread"),
        F.max("date_ts").alias("last"),
        F.min_by("unsubscribe", latest).alias("unsubscribe"),
    )
    return grouped.orderBy(F.desc("num_emails"), "email_from").select(
        "email_from", "num_emails", "num_unread", utc_datetime(F.col("last")).alias("last_email_date"), "unsubscribe"
    )
