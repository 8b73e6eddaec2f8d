"""The complete archive and its reports against plain Python over a made-up mailbox.

Few ids, times and history ids make every tie between versions occur many times.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from inboxlens import jobs
from inboxlens.operators import archive
from inboxlens.plans import reports
from inboxlens.schemas import BASE_COLUMNS, BATCH_RESPONSE, EMAILS, LANDED_THREAD, MESSAGE_COLUMNS, MESSAGE_LISTING
from made_up_mail import email_row, landed_messages, message_record

DAY = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
PEOPLE = ["me@example.org", "Ann <ann@a.example>", "bob@b.example", "not an address", None]


@pytest.fixture(scope="module")
def mailbox(spark):
    """Tables, and every version as (id, order with the newest greatest, row, labels, unsubscribe, arrival, source)."""
    rng = random.Random(12)
    versions = []

    def body(arrived):
        msg_id = rng.choice([*(f"m{i}" for i in range(40)), None] if rng.random() < 0.1 else [f"m{i}" for i in range(40)])
        headers = [(name, rng.choice(PEOPLE)) for name in ("From", "To")]
        headers += [("List-Unsubscribe", rng.choice(["<u1>", "<u2>", None]))] * rng.randrange(2)
        labels = rng.choice([None, [], ["INBOX"], ["UNREAD", "INBOX"], ["INBOX", "UNREAD"], ["SENT"]])
        history = rng.choice(["7", "8", "12", "x", None])
        record = message_record(msg_id, rng.choice(["t1", "t2", "t3", "t4", None]), labels, headers, rng.choice(["5", "6", None]), history, arrived, rng.randrange(9))
        return record, tuple(record[c] if c != "payload" else record["payload"] for c in MESSAGE_COLUMNS)

    def seen(record, source, arrived, record_id="", position=0):
        h = dict(reversed(record["payload"]["headers"] and [(x["name"], x["value"]) for x in record["payload"]["headers"]]))
        number = int(record["historyId"]) if record["historyId"] not in (None, "x") else None
        row = (record["id"], record["threadId"], ",".join(record["labelIds"] or []), h["From"], h["To"], None, None, None, None,
               None if record["internalDate"] is None else int(record["internalDate"]), None, record["sizeEstimate"], number)
        order = (-1 if number is None else number, arrived.timestamp(), -source, [-ord(c) for c in record_id], -position)
        versions.append((record["id"], order, row, record["labelIds"] or [], h.get("List-Unsubscribe"), arrived, source))

    messages, threads, batches, stored = [], [], [], []
    for i in range(60):
        when = DAY + dt.timedelta(hours=i % 3, seconds=i)
        record, _ = body(when)
        messages += [record] * rng.choice([1, 1, 2])
        seen(record, 0, when)
    for i in range(25):
        when = DAY + dt.timedelta(hours=rng.randrange(3))
        found = [body(when) for _ in range(3)]
        threads.append((f"r{i}", "1", [t for _, t in found], when))
        for position, (record, _) in enumerate(found, 1):
            seen(record, 1, when, f"r{i}", position)
    for i in range(9):
        when = DAY + dt.timedelta(hours=rng.randrange(3))
        found = [(body(when), status) for status in ("200", "200", "404")]
        batches.append((i, when, 1, [(status, "made up", t) for (_, t), status in found]))
        for position, ((record, _), status) in enumerate(found, 1):
            if status == "200":
                seen(record, 2, when, chr(i + 1), position)
    for i in range(0, 50, 2):
        row = email_row(f"m{i}", rng.choice(["t1", "t5"]), rng.choice(["", "SENT", "INBOX,UNREAD"]), rng.choice(PEOPLE), rng.choice(PEOPLE), rng.choice([5, 9, None]), f"s{i}", rng.choice([8, 12, None]))
        stored.append(row)
        order = (-1 if row[12] is None else row[12], float("-inf"), -3, [], 0)
        versions.append((row[0], order, row[:13], [x for x in row[2].split(",") if x], None, None, 3))
    tables = (
        landed_messages(spark, messages), spark.createDataFrame(threads, LANDED_THREAD),
        spark.createDataFrame(batches, BATCH_RESPONSE), spark.createDataFrame(stored, EMAILS),
    )
    by_id = defaultdict(list)
    for version in versions:
        if version[0] is not None:
            by_id[version[0]].append(version)
    return tables, {k: sorted(v, key=lambda x: x[1]) for k, v in by_id.items()}


def test_archive_keeps_the_newest_version_and_a_second_run_changes_nothing(spark, mailbox):
    tables, versions = mailbox
    first = jobs.consolidate(spark, *tables)
    assert first.columns == EMAILS.fieldNames()
    assert {r.msg_id: tuple(r)[:13] for r in first.collect()} == {k: v[-1][2] for k, v in versions.items()}
    assert first.count() == len(versions)
    assert {r.from_addr for r in first.collect()} == {"me@example.org", "ann@a.example", "bob@b.example", ""}
    second = jobs.consolidate(spark, *tables[:3], first)
    assert sorted(map(str, second.collect())) == sorted(map(str, first.collect()))
    empty = [t.limit(0) for t in tables]
    assert jobs.consolidate(spark, *empty).count() == 0


def test_label_history_matches_runs_of_versions(spark, mailbox):
    tables, versions = mailbox
    expected = {}
    for msg_id, found in versions.items():
        states = []
        for _, _, _, labels, _, arrived, source in found:
            if not states or states[-1][0] != sorted(set(labels)):
                states.append((sorted(set(labels)), []))
            states[-1][1].append(arrived if source < 3 else None)
        for i, (labels, times) in enumerate(states):
            before = states[i - 1][0] if i else labels
            first = None if None in times else min(times)
            expected[msg_id, i + 1] = labels, sorted(set(labels) - set(before)), sorted(set(before) - set(labels)), first, i == len(states) - 1
    found = archive.label_history(archive.message_versions(*tables)).collect()
    assert len(found) == len(expected)
    for r in found:
        seen = r.first_seen_at and r.first_seen_at.astimezone(dt.timezone.utc)
        assert (r.labels, r.added, r.removed, seen, r.is_current) == expected[r.msg_id, r.state_no]


def test_sync_status_and_fetch_batches(spark, mailbox):
    tables, versions = mailbox
    entries = [(i, i // 500, f"new{i % 620}", "t", DAY) for i in range(700)] + [(900 + i, 9, f"m{i}", "t", DAY) for i in range(30)]
    listing = spark.createDataFrame(entries, MESSAGE_LISTING)
    found = archive.sync_status(listing, archive.message_versions(*tables))
    expected = {f"new{i}": (True, False, False, "fetch") for i in range(620)}
    for msg_id, rows in versions.items():
        landed = [-1 if v[2][12] is None else v[2][12] for v in rows if v[6] < 3]
        kept = [-1 if v[2][12] is None else v[2][12] for v in rows if v[6] == 3]
        status = "store" if not kept else "refresh" if landed and max(landed) > kept[0] else "current"
        expected[msg_id] = int(msg_id[1:]) < 30, bool(landed), bool(kept), status
    rows = {r.msg_id: (r.is_listed, r.is_landed, r.is_stored, r.status) for r in found.collect()}
    assert {k: v for k, v in rows.items() if k in expected} == expected
    assert all(v == (True, False, False, "fetch") for k, v in rows.items() if k not in expected)
    batches = {r.msg_id: (r.page_no, r.batch_no) for r in archive.fetch_batches(found).collect()}
    assert {k: v for k, v in batches.items() if k.startswith("new")} == {f"new{i}": (i // 500, i % 500 // 100 + 1) for i in range(620)}


def test_open_conversations_and_subscriptions(spark, mailbox):
    tables, versions = mailbox
    address = {"me@example.org": "me@example.org", "Ann <ann@a.example>": "ann@a.example", "bob@b.example": "bob@b.example"}
    newest = [v[-1][2] for v in versions.values()]
    known = {address.get(r[4], "") for r in newest if "SENT" in r[2].split(",")} - {""}
    threads = defaultdict(list)
    for r in newest:
        if r[1] is not None and r[9] is not None:
            threads[r[1]].append((-r[9], r[0], r))
    expected = {}
    for thread, rows in threads.items():
        last = min(rows)[2]
        if "SENT" in last[2].split(","):
            expected[thread] = "them", address.get(last[4], "")
        elif address.get(last[3], "") in known:
            expected[thread] = "me", address[last[3]]
    found = archive.open_conversations(jobs.consolidate(spark, *tables)).collect()
    assert {r.thread_id: (r.waiting_for, r.contact) for r in found} == expected

    groups = defaultdict(list)
    for msg_id, rows in versions.items():
        landed = [v for v in rows if v[6] < 3]
        if landed and landed[-1][4] is not None:
            _, _, row, labels, link, _, _ = landed[-1]
            groups[address.get(row[3], "")].append((row[9] is None, -(row[9] or 0), msg_id, "UNREAD" in labels, link))
    found = archive.subscriptions(*tables[:3]).collect()
    assert {r.email_from: (r.num_emails, r.num_unread, r.unsubscribe) for r in found} == {
        k: (len(v), sum(x[3] for x in v), min(v)[4]) for k, v in groups.items()
    }
    assert [(-r.num_emails, r.email_from) for r in found] == sorted((-r.num_emails, r.email_from) for r in found)


def test_storage_report_shares(spark, mailbox):
    (_, _, _, stored), _ = mailbox
    found = reports.storage_report(stored).collect()
    total = 100 * stored.count()  # every made-up row holds 100 bytes
    assert [(r.num_emails, r.total_size, r.share, r.running_share) for r in found if r.level == "mailbox"] == [(stored.count(), total, 1.0, 1.0)]
    for level, key in (("domain", lambda r: (-r.total_size, r.from_2ld)), ("sender", lambda r: (-r.total_size, r.from_2ld, r.email_from))):
        so_far = 0
        for r in sorted((r for r in found if r.level == level), key=key):
            so_far += r.total_size
            assert r.share == pytest.approx(r.total_size / total) and r.running_share == pytest.approx(so_far / total)
        assert so_far == total
    empty = reports.storage_report(stored.limit(0)).collect()
    assert [tuple(r) for r in empty] == [("mailbox", None, None, 0, 0, None, None)]


def test_base_columns_match_the_versions(spark, mailbox):
    assert archive.message_versions(*mailbox[0]).columns == [*BASE_COLUMNS, "arrived_at", "newness"]
