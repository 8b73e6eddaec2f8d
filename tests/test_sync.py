"""Sync scenarios starting from a stored table of m1 and m3 (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from inboxlens.operators.enrich import update_addresses, with_addresses
from inboxlens.operators.flatten import batch_rejects, flatten_messages, latest_message_versions, unpack_batches
from inboxlens.operators.sync import known_messages, new_messages, new_threads, sync_summary, upsert
from inboxlens.plans import ingest
from inboxlens.schemas import BATCH_RESPONSE, DERIVED_COLUMNS, LANDED_THREAD, MESSAGE_LISTING
from inboxlens.sources.tables import append_rows, load_emails, write_snapshot
from made_up_mail import golden_emails, golden_records, landed_messages, message_record

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def listing(spark, pairs):
    rows = [(i, i // 500, m, t, T0) for i, (m, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, MESSAGE_LISTING)


def stored(spark):
    return golden_emails(spark, {"m1", "m3"})


def test_known_new_and_summary(spark):
    listed = listing(spark, [("m1", "t1"), ("m2", "t1"), ("m4", "t3"), ("m4", "t3")])
    assert sorted(r.msg_id for r in known_messages(listed, stored(spark)).collect()) == ["m1"]
    assert sorted(r.msg_id for r in new_messages(listed, stored(spark)).collect()) == ["m2", "m4"]
    summary = sync_summary(listed, stored(spark), "message").collect()[0]
    assert (summary.known, summary.new, summary.stored, summary.total) == (1, 2, 2, 4)
    threads = sync_summary(listed, stored(spark), "thread").collect()[0]
    assert (threads.known, threads.new, threads.stored, threads.total) == (1, 1, 2, 3)


def test_new_threads_skip_known_threads_whole(spark):
    listed = listing(spark, [("m1", "t1"), ("m2", "t1"), ("m4", "t3")])
    got = [(r.thread_id, r.listed_messages) for r in new_threads(listed, stored(spark)).collect()]
    assert got == [("t3", 1)]


def test_append_twice_adds_once(spark, scratch_dir):
    table = f"{scratch_dir}/emails"
    stored(spark).write.parquet(table)
    records = golden_records({"m4"}) * 2
    for _ in range(2):
        current = load_emails(spark, table)
        append_rows(ingest.append_new_messages(landed_messages(spark, records), current), table)
        assert load_emails(spark, table).count() == 3


def test_empty_input_changes_nothing(spark):
    empty = landed_messages(spark, [])
    result = ingest.message_sync(empty, stored(spark))
    assert sorted(r.msg_id for r in result.collect()) == ["m1", "m3"]


def test_message_sync_keeps_stored_rows_and_newest_version(spark):
    older = golden_records({"m1", "m2"})
    newer = golden_records({"m2"}, landed_at=T0 + dt.timedelta(days=1))
    newer[0]["labelIds"] = ["INBOX", "STARRED"]
    newer[0]["historyId"] = "200"
    result = {r.msg_id: r for r in ingest.message_sync(landed_messages(spark, older + newer), stored(spark)).collect()}
    assert sorted(result) == ["m1", "m2", "m3"]
    assert result["m2"].label_ids == "INBOX,STARRED" and result["m2"].history_id == 200
    assert result["m2"].from_addr == "me@example.org"
    assert result["m1"].from_addr == ""


def test_latest_version_prefers_history_then_landing(spark):
    a = message_record("x", "t", ["A"], [], "1", "9", T0)
    b = message_record("x", "t", ["B"], [], "1", "10", T0 - dt.timedelta(days=1))
    c = message_record("x", "t", ["C"], [], "1", None, T0 + dt.timedelta(days=1))
    d = message_record("y", "t", ["D"], [], "1", "5", T0)
    e = message_record("y", "t", ["E"], [], "1", "5", T0 + dt.timedelta(hours=1))
    got = {r.id: list(r.labelIds) for r in latest_message_versions(landed_messages(spark, [a, b, c, d, e, d])).collect()}
    assert got == {"x": ["B"], "y": ["E"]}


def test_upsert_replaces_whole_row(spark):
    m1 = golden_records({"m1"})[0]
    m1["labelIds"] = ["INBOX", "STARRED"]
    m1["historyId"] = None
    landed = landed_messages(spark, [m1] + golden_records({"m4"}))
    enriched_stored = with_addresses(stored(spark))
    result = {r.msg_id: r for r in ingest.upsert_messages(landed, enriched_stored).collect()}
    assert sorted(result) == ["m1", "m3", "m4"]
    assert result["m1"].label_ids == "INBOX,STARRED" and result["m1"].history_id is None
    assert result["m1"].from_addr == "" and result["m3"].from_addr == "ann@mail.example.com"


def test_update_addresses_touches_only_matching_rows(spark):
    parsed = with_addresses(flatten_messages(latest_message_versions(landed_messages(spark, golden_records({"m1", "m5"}))))).select(
        "msg_id", *DERIVED_COLUMNS
    )
    result = {r.msg_id: r for r in update_addresses(stored(spark), parsed).collect()}
    assert sorted(result) == ["m1", "m3"]
    assert result["m1"].from_addr == "ann@mail.example.com"
    assert result["m3"].from_addr == ""


def test_batch_parts_accept_or_reject(spark):
    body = golden_records({"m4"})[0]
    body = {k: v for k, v in body.items() if k != "landed_at"}
    no_id = dict(body, id=None)
    parts = [
        {"statusCode": "200", "statusMessage": "OK", "body": body},
        {"statusCode": "429", "statusMessage": "Too Many Requests", "body": None},
        {"statusCode": "200", "statusMessage": "OK", "body": no_id},
        {"statusCode": None, "statusMessage": None, "body": body},
    ]
    batches = spark.createDataFrame([(1, T0, 2, parts)], BATCH_RESPONSE)
    assert [(r.batch_id, r.position, r.id) for r in unpack_batches(batches).collect()] == [(1, 1, "m4")]
    rejects = sorted((r.position, r.reason) for r in batch_rejects(batches).collect())
    assert rejects == [(2, "status"), (3, "missing_id"), (4, "status")]
    table, rej = ingest.batch_response_sync(batches, stored(spark))
    assert sorted(r.msg_id for r in table.collect()) == ["m1", "m3", "m4"]
    assert rej.count() == 3


def test_thread_sync_skips_known_threads(spark):
    msgs = [{k: v for k, v in r.items() if k != "landed_at"} for r in golden_records({"m1", "m2"})]
    m4 = [{k: v for k, v in r.items() if k != "landed_at"} for r in golden_records({"m4"})]
    threads = spark.createDataFrame(
        [("t1", "5", msgs, T0), ("t3", "6", m4, T0), ("t3", "6", m4[:0], T0 - dt.timedelta(days=1))],
        LANDED_THREAD,
    )
    result = {r.msg_id: r for r in upsert(stored(spark), ingest.new_thread_rows(threads, stored(spark))).collect()}
    assert sorted(result) == ["m1", "m3", "m4"]
    assert result["m4"].from_addr == "ann@mail.example.com"
    inbox = ingest.new_thread_rows(threads, label="INBOX")
    assert sorted(r.msg_id for r in inbox.collect()) == ["m1", "m2"]


def test_snapshot_round_trip(spark, scratch_dir):
    df = with_addresses(golden_emails(spark))
    back = write_snapshot(df, f"{scratch_dir}/snap")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert load_emails(spark, f"{scratch_dir}/missing").count() == 0


def test_enrichment_is_idempotent(spark):
    once = with_addresses(golden_emails(spark))
    twice = with_addresses(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where(F.col("from_addr") == "").count() == 1
