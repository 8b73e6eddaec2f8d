"""Reports over the golden mailbox: exact rows and order (the mailbox is made up)."""

from __future__ import annotations

import datetime as dt

from inboxlens.operators.selection import cap_threads, filter_by_label
from inboxlens.operators.sync import known_threads
from inboxlens.plans import reports
from made_up_mail import golden_emails

AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sender_stats(spark):
    assert rows(reports.sender_stats(golden_emails(spark))) == [
        (3, 1, "ann@mail.example.com", "2024-01-03 00:00:00", "2024-01-01 00:00:00", "2.00", "tie a", "hello"),
        (2, 1, "cat@news.example.co.uk", "2024-07-02 00:00:00", "2024-07-01 21:00:00", "0.13", None, "first"),
        (1, 1, "bob@example.com", "2024-01-02 23:59:59", "2024-01-02 23:59:59", "0.00", "just old", "just old"),
        (1, 1, "me@example.org", "2024-01-01 03:00:00", "2024-01-01 03:00:00", "0.00", "re: hello", "re: hello"),
        (1, 1, "", "2024-01-01 00:00:00", "2024-01-01 00:00:00", "0.00", "bad from", "bad from"),
    ]


def test_counts(spark):
    emails = golden_emails(spark)
    assert rows(reports.message_count(emails)) == [(8,)]
    assert rows(reports.message_count(emails.limit(0))) == [(0,)]
    assert rows(reports.daily_counts(emails)) == [
        (1, "2024-07-02"), (1, "2024-07-01"), (2, "2024-01-03"), (1, "2024-01-02"), (3, "2024-01-01"),
    ]


def test_from_to_stats(spark):
    got = [(r.from_addr, r.to_addr, r.msg_count) for r in reports.from_to_stats(golden_emails(spark)).collect()]
    assert got[:2] == [
        ("ann@mail.example.com", "me@example.org", 3),
        ("cat@news.example.co.uk", "me@example.org", 2),
    ]
    assert sorted(got[2:]) == [
        ("", "me@example.org", 1),
        ("bob@example.com", "me@example.org,ann@mail.example.com", 1),
        ("me@example.org", "ann@mail.example.com", 1),
    ]


def test_sender_domain_stats(spark):
    got = [(r.from_2ld, r.num_emails, r.num_senders) for r in reports.sender_domain_stats(golden_emails(spark)).collect()]
    assert got == [("example.com", 4, 2), ("co.uk", 2, 1), ("example.org", 1, 1), ("", 1, 1)]


def test_recent_senders_keep_all_history(spark):
    got = rows(reports.recent_sender_stats(golden_emails(spark), AS_OF))
    assert [(r[0], r[1]) for r in got] == [(2, "cat@news.example.co.uk"), (2, "ann@mail.example.com")]
    assert got[1][3] == "2024-01-01 00:00:00"
    dormant = {r.email_from for r in reports.dormant_senders(golden_emails(spark), AS_OF).collect()}
    assert dormant == {"bob@example.com", "me@example.org", ""}


def test_threads_and_labels(spark):
    emails = golden_emails(spark)
    assert known_threads(emails).count() == 6
    assert sorted(r.msg_id for r in filter_by_label(emails, "INBOX").collect()) == ["m1", "m2", "m3"]
    assert sorted(r.msg_id for r in filter_by_label(emails, "INBOX", "message").collect()) == ["m1", "m3"]
    assert filter_by_label(emails, "inbox").count() == 0


def test_top_k_and_cap(spark):
    emails = golden_emails(spark)
    top = rows(reports.top_senders(emails, 2))
    assert [(r[0], r[3]) for r in top] == [(1, "ann@mail.example.com"), (2, "cat@news.example.co.uk")]
    capped = {r.msg_id: r.thread_rank for r in cap_threads(emails, 2).collect()}
    assert capped == {"m7": 1, "m8": 1, "m3": 2}


def test_report_counts_sum_to_total(spark):
    emails = golden_emails(spark)
    total = emails.count()
    for report in (reports.sender_stats, reports.sender_domain_stats, reports.daily_counts):
        assert sum(r.num_emails for r in report(emails).collect()) == total


def test_reports_ignore_partitioning(spark):
    emails = golden_emails(spark)
    assert rows(reports.sender_domain_stats(emails.repartition(5))) == rows(
        reports.sender_domain_stats(emails.coalesce(1))
    )


def test_salted_join_matches_plain_join(spark):
    from pyspark.sql import functions as F

    from made_up_mail import email_row
    from inboxlens.schemas import EMAILS

    # One made-up sender holds most rows, so with a tiny split size it is split.
    rows = [email_row(f"m{i}", f"t{i}", "", "hot@example.com" if i % 4 else f"u{i}@example.org", "me@example.org", 1_000 * i, "s") for i in range(200)]
    emails = spark.createDataFrame(rows, EMAILS)
    salted = sorted(map(tuple, reports.messages_with_sender_activity(emails, rows_per_split=7).collect()))
    plain = sorted(map(tuple, reports.messages_with_sender_activity(emails, rows_per_split=10**9).collect()))
    assert salted == plain and len(salted) == 200
    hot = [r for r in salted if r[1] == "hot@example.com"]
    assert {(r[3], r[4]) for r in hot} == {(199_000, 1_000)}


def test_weekly_counts(spark):
    got = rows(reports.weekly_counts(golden_emails(spark)))
    assert got == [(2, "2024-07-01"), (6, "2024-01-01")]
