"""Landed JSON and Parquet sources read with declared schemas (records are made up)."""

from __future__ import annotations

import datetime as dt

from inboxlens.operators.enrich import invalid_addresses
from inboxlens.operators.flatten import flatten_messages
from inboxlens.schemas import EMAILS
from inboxlens.sources import landed
from made_up_mail import email_row, golden_records, landed_messages, message_record

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def test_json_round_trip_flattens_the_same(spark, scratch_dir):
    records = golden_records() + [message_record("odd", "t9", None, None, "x", None, T0)]
    original = landed_messages(spark, records)
    original.write.json(f"{scratch_dir}/json")
    back = landed.read_messages(spark, f"{scratch_dir}/json", fmt="json")
    assert back.schema == original.schema
    want = sorted(map(tuple, flatten_messages(original).collect()), key=repr)
    got = sorted(map(tuple, flatten_messages(back).collect()), key=repr)
    assert got == want


def test_numeric_text_in_json_stays_text(spark, scratch_dir):
    path = f"{scratch_dir}/raw.json"
    with open(path, "w", encoding="utf-8") as out:
        out.write(
            '{"id":"a1","threadId":"t1","historyId":"17","internalDate":"1704067200000",'
            '"sizeEstimate":5,"landed_at":"2026-11-02T00:00:00Z"}\n'
        )
    (row,) = flatten_messages(landed.read_messages(spark, path, fmt="json")).collect()
    assert (row.history_id, row.date_ts, row.size_est, row.label_ids) == (17, 1704067200000, 5, "")


def test_invalid_addresses_lists_present_headers_only(spark):
    rows = [
        email_row("m1", "t1", "", "   ", "undisclosed-recipients:;", 1, "s"),
        email_row("m2", "t1", "", "", None, 1, "s"),
        email_row("m3", "t1", "", "ok@example.com", "a@example.com, o'b@example.com", 1, "s"),
    ]
    got = sorted(tuple(r) for r in invalid_addresses(spark.createDataFrame(rows, EMAILS)).collect())
    assert got == [
        ("m1", "from", "   "),
        ("m1", "to", "undisclosed-recipients:;"),
        ("m3", "to", "a@example.com, o'b@example.com"),
    ]
