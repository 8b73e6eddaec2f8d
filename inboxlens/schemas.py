"""Declared schemas for landed mail records and the stored ``emails`` table.

Every reader in this package passes one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Address roles in the order of the stored table's derived columns.
ROLES = ("from", "to", "cc", "bcc", "delivered_to", "reply_to")

# Address roles in the order of the exported address list (last two swapped).
EXPORT_ROLES = ("from", "to", "cc", "bcc", "reply_to", "delivered_to")

# Header name read for each stored raw column; names match case-sensitively.
HEADER_NAMES = {
    "from": "From",
    "to": "To",
    "cc": "Cc",
    "bcc": "Bcc",
    "subject": "Subject",
    "delivered_to": "Delivered-To",
    "reply_to": "Reply-To",
}

HEADER = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
)

PAYLOAD = T.StructType([T.StructField("headers", T.ArrayType(HEADER))])

MESSAGE_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("threadId", T.StringType()),
    T.StructField("labelIds", T.ArrayType(T.StringType())),
    T.StructField("payload", PAYLOAD),
    T.StructField("sizeEstimate", T.LongType()),
    T.StructField("historyId", T.StringType()),
    T.StructField("internalDate", T.StringType()),
]

MESSAGE = T.StructType(MESSAGE_FIELDS)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_FIELDS]

LANDED_MESSAGE = T.StructType(
    MESSAGE_FIELDS + [T.StructField("landed_at", T.TimestampType())]
)

LANDED_THREAD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("historyId", T.StringType()),
        T.StructField("messages", T.ArrayType(MESSAGE)),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

BATCH_PART = T.StructType(
    [
        T.StructField("statusCode", T.StringType()),
        T.StructField("statusMessage", T.StringType()),
        T.StructField("body", MESSAGE),
    ]
)

BATCH_RESPONSE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("errors", T.LongType()),
        T.StructField("parts", T.ArrayType(BATCH_PART)),
    ]
)

MESSAGE_LISTING = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("threadId", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

DERIVED_COLUMNS = [f"{role}_{part}" for role in ROLES for part in ("addr", "host", "2ld")]

BASE_COLUMNS = [
    "msg_id",
    "thread_id",
    "label_ids",
    "raw_from",
    "raw_to",
    "raw_cc",
    "raw_bcc",
    "raw_delivered_to",
    "raw_reply_to",
    "date_ts",
    "raw_subject",
    "size_est",
    "history_id",
]

_LONG_COLUMNS = {"date_ts", "size_est", "history_id"}

EMAILS = T.StructType(
    [
        T.StructField(name, T.LongType() if name in _LONG_COLUMNS else T.StringType())
        for name in BASE_COLUMNS + DERIVED_COLUMNS
    ]
)

EMAIL_COLUMNS = [f.name for f in EMAILS.fields]

REJECT = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("status_message", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
