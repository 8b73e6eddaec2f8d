"""Small made-up mailboxes built by the tests (all addresses and subjects are invented)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.schemas import DERIVED_COLUMNS, EMAILS, LANDED_MESSAGE

# msg_id, thread_id, label_ids, raw_from, raw_to, date_ts, raw_subject
GOLDEN = [
    ("m1", "t1", "INBOX", "Ann <Ann@Mail.Example.COM>", "me@example.org", 1704067200000, "hello"),
    ("m2", "t1", "SENT", "me@example.org", "ann@mail.example.com", 1704078000000, "re: hello"),
    ("m3", "t2", "INBOX", "ann@mail.example.com", "me@example.org", 1704240000000, "tie a"),
    ("m4", "t3", "", "ann@mail.example.com", "me@example.org", 1704240000000, "tie b"),
    ("m5", "t4", "", "bob@example.com", "me@example.org, ann@mail.example.com", 1704239999999, "just old"),
    ("m6", "t5", "", "o'brien@example.com", "me@example.org", 1704067200000, "bad from"),
    ("m7", "t6", "", "cat@news.example.co.uk", "me@example.org", 1719878400000, None),
    ("m8", "t6", "", "cat@news.example.co.uk", "me@example.org", 1719867600000, "first"),
]


def email_row(msg_id, thread_id, label_ids, raw_from, raw_to, date_ts, raw_subject, history_id=None):
    base = {
        "msg_id": msg_id,
        "thread_id": thread_id,
        "label_ids": label_ids,
        "raw_from": raw_from,
        "raw_to": raw_to,
        "raw_cc": None,
        "raw_bcc": None,
        "raw_delivered_to": None,
        "raw_reply_to": None,
        "date_ts": date_ts,
        "raw_subject": raw_subject,
        "size_est": 100,
        "history_id": history_id,
    }
    base.update({c: "" for c in DERIVED_COLUMNS})
    return tuple(base[f.name] for f in EMAILS.fields)


def golden_emails(spark: SparkSession, ids=None) -> DataFrame:
    rows = [email_row(*r) for r in GOLDEN if ids is None or r[0] in ids]
    return spark.createDataFrame(rows, EMAILS)


def message_record(msg_id, thread_id, labels, headers, internal_date, history_id, landed_at, size=100):
    """A landed message record; ``headers`` is a list of (name, value)."""
    payload = None if headers is None else {"headers": [{"name": n, "value": v} for n, v in headers]}
    return {
        "id": msg_id,
        "threadId": thread_id,
        "labelIds": labels,
        "payload": payload,
        "sizeEstimate": size,
        "historyId": history_id,
        "internalDate": internal_date,
        "landed_at": landed_at,
    }


def landed_messages(spark: SparkSession, records) -> DataFrame:
    cols = [f.name for f in LANDED_MESSAGE.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in records], LANDED_MESSAGE)


def golden_records(ids=None, landed_at=None):
    """Landed records of the golden mailbox messages."""
    import datetime as dt

    when = landed_at or dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    out = []
    for msg_id, thread_id, labels, raw_from, raw_to, date_ts, subject in GOLDEN:
        if ids is not None and msg_id not in ids:
            continue
        headers = [("From", raw_from), ("To", raw_to)]
        if subject is not None:
            headers.append(("Subject", subject))
        out.append(
            message_record(
                msg_id,
                thread_id,
                labels.split(",") if labels else [],
                headers,
                str(date_ts),
                "100",
                when,
            )
        )
    return out
