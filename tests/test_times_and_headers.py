"""Time rendering and header extraction (all records are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inboxlens.functions.times import cutoff_ms, days_span, utc_date, utc_datetime
from inboxlens.operators.flatten import extract_headers, flatten_messages, malformed_messages
from made_up_mail import landed_messages, message_record

LANDED = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_times_are_utc_and_floored(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(1704239999999,), (1710037800000,), (0,), (-1,), (None,)], "ms long"
        )
        got = df.select(utc_datetime(F.col("ms")), utc_date(F.col("ms"))).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert [tuple(r) for r in got] == [
        ("2024-01-02 23:59:59", "2024-01-02"),
        ("2024-03-10 02:30:00", "2024-03-10"),
        ("1970-01-01 00:00:00", "1970-01-01"),
        ("1969-12-31 23:59:59", "1969-12-31"),
        (None, None),
    ]


def test_days_span_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(10_800_000, 0), (0, 0), (172_800_000, 0), (432_000, 0), (431_999, 0), (None, None)],
        "hi long, lo long",
    )
    got = [r[0] for r in df.select(days_span(F.col("hi"), F.col("lo"))).collect()]
    assert got == ["0.13", "0.00", "2.00", "0.01", "0.00", None]


def test_cutoff():
    assert cutoff_ms(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) == 1704240000000
    assert cutoff_ms(dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)) == 1777939200000


def _sample(spark):
    headers = [
        ("From", "Ann <Ann@Mail.Example.COM>"),
        ("To", "me@example.org"),
        ("To", "second@example.org"),
        ("CC", "missed@example.org"),
        ("Subject", "  hello  "),
        ("from", "lower@example.org"),
    ]
    return landed_messages(
        spark,
        [
            message_record("m1", "t1", ["INBOX", "IMPORTANT"], headers, "1704067200000", "101", LANDED),
            message_record("m2", "t1", None, None, None, "x1", LANDED),
            message_record("m3", "t1", [], [], "-5", None, LANDED),
            message_record("m4", "t1", [], [("Subject", "a")], "17.5", "007", LANDED),
        ],
    )


def test_flatten_first_header_case_sensitive(spark):
    rows = {r.msg_id: r for r in flatten_messages(_sample(spark)).collect()}
    m1 = rows["m1"]
    assert m1.label_ids == "INBOX,IMPORTANT"
    assert m1.raw_from == "Ann <Ann@Mail.Example.COM>"
    assert m1.raw_to == "me@example.org"
    assert m1.raw_cc is None
    assert m1.raw_subject == "  hello  "
    assert m1.date_ts == 1704067200000 and m1.history_id == 101
    assert m1.from_addr == "" and m1.reply_to_2ld == ""
    assert rows["m2"].label_ids == "" and rows["m2"].raw_from is None and rows["m2"].history_id is None
    assert rows["m3"].date_ts == -5 and rows["m3"].label_ids == ""
    assert rows["m4"].date_ts is None and rows["m4"].history_id == 7


def test_extract_headers(spark):
    got = {r.id: r for r in extract_headers(_sample(spark)).collect()}
    assert got["m1"].h_to == "me@example.org" and got["m1"].h_cc is None
    assert got["m2"].h_from is None and got["m3"].h_subject is None


def test_malformed_reasons(spark):
    got = {r.id: list(r.reasons) for r in malformed_messages(_sample(spark)).collect()}
    assert got == {
        "m2": ["no_headers", "bad_internal_date", "bad_history_id"],
        "m3": ["bad_history_id"],
        "m4": ["bad_internal_date"],
    }
