"""Landed records to stored rows: header extraction, flattening, version choice.

All of these are narrow projections except the version choices, which shuffle
once by message id. Their partial aggregation runs map-side first, so repeated
copies of a record collapse inside each map task before the shuffle; even a
record landed so often that its copies make up a large share of the input
sends at most one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.messages import DIGITS, DECIMAL_INTEGER, first_header, join_labels, json_long
from inboxlens.schemas import DERIVED_COLUMNS, HEADER_NAMES, MESSAGE_COLUMNS


def _headers():
    return F.col("payload").getField("headers")


def extract_headers(messages: DataFrame) -> DataFrame:
    """``id``, ``landed_at`` and the first value of each of the seven read headers."""
    return messages.select(
        "id",
        "landed_at",
        first_header(_headers(), "From").alias("h_from"),
        first_header(_headers(), "To").alias("h_to"),
        first_header(_headers(), "Cc").alias("h_cc"),
        first_header(_headers(), "Bcc").alias("h_bcc"),
        first_header(_headers(), "Subject").alias("h_subject"),
        first_header(_headers(), "Delivered-To").alias("h_delivered_to"),
        first_header(_headers(), "Reply-To").alias("h_reply_to"),
    )


def flat_columns() -> list:
    """The 13 stored non-derived columns computed from a message record."""
    return [
        F.col("id").alias("msg_id"),
        F.col("threadId").alias("thread_id"),
        join_labels(F.col("labelIds")).alias("label_ids"),
        first_header(_headers(), HEADER_NAMES["from"]).alias("raw_from"),
        first_header(_headers(), HEADER_NAMES["to"]).alias("raw_to"),
        first_header(_headers(), HEADER_NAMES["cc"]).alias("raw_cc"),
        first_header(_headers(), HEADER_NAMES["bcc"]).alias("raw_bcc"),
        first_header(_headers(), HEADER_NAMES["delivered_to"]).alias("raw_delivered_to"),
        first_header(_headers(), HEADER_NAMES["reply_to"]).alias("raw_reply_to"),
        json_long(F.col("internalDate")).alias("date_ts"),
        first_header(_headers(), HEADER_NAMES["subject"]).alias("raw_subject"),
        F.col("sizeEstimate").cast("long").alias("size_est"),
        json_long(F.col("historyId")).alias("history_id"),
    ]


def flatten_messages(messages: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """One stored-table row per message record, derived address columns ``''``.

    Header values are kept byte for byte; numeric text that is absent or not
    an integer becomes NULL.
    """
    cols = flat_columns() + [F.lit("").alias(c) for c in DERIVED_COLUMNS]
    if keep_landed_at:
        cols.append(F.col("landed_at"))
    return messages.select(*cols)


def version_order(history_id_text, landed_at):
    """Ordering of record versions: history id as an integer (NULL lowest), then landing time."""
    return F.struct(json_long(history_id_text).alias("h"), landed_at.alias("t"))


def latest_message_versions(messages: DataFrame, columns: Sequence[str] = (*MESSAGE_COLUMNS, "landed_at")) -> DataFrame:
    """One landed record per message id: the greatest history id, then the latest landing.

    Records equal in id and landing time are identical, so the choice is
    complete and exact repeats collapse into one row. Only ``columns`` are
    read and shuffled, besides those that decide.
    """
    value_cols = [c for c in columns if c != "id"]
    best = messages.groupBy("id").agg(
        F.max_by(
            F.struct(*value_cols), version_order(F.col("historyId"), F.col("landed_at"))
        ).alias("r")
    )
    return best.select("id", *[F.col("r").getField(c).alias(c) for c in value_cols])


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Landed records whose headers, time or history id cannot be stored faithfully.

    ``reasons`` lists, in order, each of ``no_headers``, ``bad_internal_date``
    and ``bad_history_id`` that applies. Records without problems are absent.
    """
    checks = F.array(
        F.when(_headers().isNull(), F.lit("no_headers")),
        F.when(
            F.coalesce(~F.col("internalDate").rlike(DECIMAL_INTEGER), F.lit(True)),
            F.lit("bad_internal_date"),
        ),
        F.when(F.coalesce(~F.col("historyId").rlike(DIGITS), F.lit(True)), F.lit("bad_history_id")),
    )
    found = messages.select("id", "landed_at", F.array_compact(checks).alias("reasons"))
    return found.where(F.size("reasons") > 0)


def read_threads(threads: DataFrame) -> DataFrame:
    """One row per message of each landed thread record, tagged with the record."""
    exploded = threads.select(
        F.col("id").alias("thread_record_id"),
        "landed_at",
        F.posexplode("messages").alias("pos", "m"),
    )
    return exploded.select(
        "thread_record_id",
        "landed_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("m").getField(c).alias(c) for c in MESSAGE_COLUMNS],
    )


def _batch_parts(batches: DataFrame) -> DataFrame:
    return batches.select(
        "batch_id", "received_at", F.posexplode("parts").alias("pos", "part")
    ).select(
        "batch_id",
        "received_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        "part",
        (
            F.coalesce(F.col("part.statusCode") == "200", F.lit(False))
            & F.col("part.body").isNotNull()
            & F.col("part.body.id").isNotNull()
        ).alias("accepted"),
    )


def unpack_batches(batches: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Message bodies of successful parts (status exactly ``200`` with a body id)."""
    parts = _batch_parts(batches).where("accepted")
    cols = ["batch_id", "position"] + [F.col("part.body").getField(c).alias(c) for c in MESSAGE_COLUMNS]
    if keep_received_at:
        cols.append("received_at")
    return parts.select(*cols)


def batch_rejects(batches: DataFrame) -> DataFrame:
    """Parts with no usable message, with reason ``status`` or ``missing_id``."""
    parts = _batch_parts(batches).where(~F.col("accepted"))
    status_ok = F.coalesce(F.col("part.statusCode") == "200", F.lit(False))
    return parts.select(
        "batch_id",
        "position",
        F.col("part.statusCode").alias("status_code"),
        F.col("part.statusMessage").alias("status_message"),
        F.when(status_ok, F.lit("missing_id")).otherwise(F.lit("status")).alias("reason"),
    )


def split_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted bodies (with ``received_at``) and rejects of the same batch responses."""
    return unpack_batches(batches, keep_received_at=True), batch_rejects(batches)


def latest_batch_versions(bodies: DataFrame) -> DataFrame:
    """One accepted body per id: greatest history id, then latest batch, then first position."""
    value_cols = [c for c in MESSAGE_COLUMNS if c != "id"]
    order = F.struct(
        json_long(F.col("historyId")).alias("h"),
        F.col("received_at").alias("t"),
        F.bitwise_not(F.col("batch_id")).alias("b"),
        F.bitwise_not(F.col("position")).alias("p"),
    )
    best = bodies.groupBy("id").agg(F.max_by(F.struct(*value_cols), order).alias("r"))
    return best.select("id", *[F.col("r").getField(c).alias(c) for c in value_cols])
