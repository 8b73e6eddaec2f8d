"""Replies per sender in a small made-up mailbox."""

from __future__ import annotations

from inboxlens.plans.reports import sender_reply_ratio
from inboxlens.schemas import EMAILS


def test_reply_ratio(spark):
    rows = [
        ("m1", "t1", "INBOX", "A <a@x.example>", 10), ("m2", "t1", "INBOX", "a@x.example", 20),
        ("m3", "t1", "SENT", "me@x.example", 30), ("m4", "t1", "SENT,UNREAD", "me@x.example", 15),
        ("m5", "t1", "SENT", "me@x.example", 10), ("m6", "t1", "SENT", "me@x.example", None),
        ("m7", "t1", "UNSENT", "b@x.example", 20), ("m8", "t2", None, "c@x.example", None),
        ("m9", "t2", "SENT", "me@x.example", 99), ("m10", "t3", "", None, 5),
    ]
    names = ("msg_id", "thread_id", "label_ids", "raw_from", "date_ts")
    table = [tuple(dict(zip(names, row)).get(field.name) for field in EMAILS.fields) for row in rows]
    found = {tuple(row) for row in sender_reply_ratio(spark.createDataFrame(table, EMAILS)).collect()}
    assert found == {("a@x.example", 2, 2, 1.0), ("b@x.example", 1, 1, 1.0), ("c@x.example", 1, 0, 0.0), ("", 1, 0, 0.0)}
