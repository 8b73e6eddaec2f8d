"""Contacts, filtered inbox syncs and the report overview in a small made-up mailbox."""

from __future__ import annotations

import datetime as dt

from inboxlens import jobs
from inboxlens.plans import reports
from inboxlens.schemas import EMAILS, LANDED_THREAD
from made_up_mail import email_row, golden_emails, message_record

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def landed_thread(thread_id, messages):
    """A landed thread of (id, labels, subject, time) messages."""
    records = [
        message_record(i, thread_id, labels, [("From", "a@x.example"), ("Subject", subject)], str(time), "1", T0)
        for i, labels, subject, time in messages
    ]
    return thread_id, "1", [{k: v for k, v in r.items() if k != "landed_at"} for r in records], T0


def test_contact_directory(spark):
    rows = [
        ("m1", "t", "", "Ann <Ann@mail.x.example>", "me@x.example, ME@x.example", 1704067200000, None),
        ("m2", "t", "", "me@x.example", "me@x.example, ann@mail.x.example", 1704153600000, None),
        ("m3", "t", "", "me@x.example", "ann@mail.x.example, not an address", None, None),
    ]
    found = reports.contact_directory(spark.createDataFrame([email_row(*r) for r in rows], EMAILS))
    first, last = "2024-01-01", "2024-01-02"
    assert {(*r[:5], r[5][:10], r[6][:10]) for r in found.collect()} == {
        ("ann@mail.x.example", "x.example", 1, 1, 2, first, last),
        ("me@x.example", "x.example", 2, 2, 3, first, last),
    }


def test_inbox_resync_filters_and_reruns(spark):
    threads = spark.createDataFrame(
        [
            landed_thread("t1", [("m1", ["INBOX"], "Invoice", 1), ("n1", ["INBOX"], "invoice", 2)]),  # stored
            landed_thread("t8", [("n2", ["INBOX"], "hello", 3), ("n3", None, "your INVOICE", 4)]),
            landed_thread("t9", [("n4", ["INBOX"], "hello", 5)]),  # mentions no invoice
            landed_thread("t10", [("n5", ["SENT"], "invoice", 6)]),  # not in the inbox
            landed_thread("t11", [("n6", ["INBOX"], "invoice", 7)]),
        ],
        LANDED_THREAD,
    )
    inbox = golden_emails(spark, {"m1", "m3"})
    capped = jobs.resync_inbox(spark, threads, inbox, "INBOX", "invoice", max_threads=1)
    assert sorted(r.msg_id for r in capped.collect()) == ["m1", "m3", "n6"]
    once = jobs.resync_inbox(spark, threads, inbox, "INBOX", "invoice")
    assert sorted(r.msg_id for r in once.collect()) == ["m1", "m3", "n2", "n3", "n6"]
    again = jobs.resync_inbox(spark, threads, once, "INBOX", "invoice")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))


def test_report_overview_counts_every_message(spark):
    found = reports.report_overview(reports.mailbox_reports(golden_emails(spark))).collect()
    totals = {}
    for row in found:
        totals[row.report] = totals.get(row.report, 0) + row.num_emails
    recent = totals.pop("recent_sender_stats", 0)
    assert recent == 0  # all of this mail is old
    assert totals == dict.fromkeys(["message_count", "daily_counts", "from_to_stats", "sender_stats", "sender_domain_stats"], 8)
    pairs = {(r.report_key, r.to_addr): r.num_emails for r in found if r.report == "from_to_stats"}
    assert pairs["ann@mail.example.com", "me@example.org"] == 3
