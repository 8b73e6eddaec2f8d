"""Headers of any length, times of any size, and thread ranks across days."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from inboxlens.functions.addresses import address_columns, address_items
from inboxlens.functions.times import days_span, utc_date, utc_datetime, utc_week
from inboxlens.operators.selection import cap_threads

DAY = 86_400_000


def test_long_headers_parse(spark):
    # Made-up headers: many recipients, and one very long quoted name.
    many = ", ".join(f"Person {i} <p{i}@mail{i}.example>" for i in range(20_000))
    quoted = '"' + "x, " * 17_000 + '" <one@host.example>'
    hosts = "a@" + ".".join(["h"] * 5_000)
    rows = spark.createDataFrame([(many,), (quoted,), (hosts,)], "raw string")
    addr, host, _ = address_columns(F.col("raw"))
    found = rows.select(addr.alias("addr"), host.alias("host")).collect()
    assert found[0].addr == ",".join(f"p{i}@mail{i}.example" for i in range(20_000))
    assert (found[1].addr, found[1].host) == ("one@host.example", "host.example")
    assert found[2].addr == hosts


def test_times_out_of_range_are_null(spark):
    # Made-up times: nanoseconds taken for milliseconds, and both ends of a long.
    odd = [1_700_000_000_000_000_000, 2**63 - 1, -(2**63)]
    rows = spark.createDataFrame([(t,) for t in [*odd, 0]], "ms long")
    ms = F.col("ms")
    found = rows.select(utc_date(ms).alias("d"), utc_datetime(ms).alias("t"), utc_week(ms).alias("w")).collect()
    assert [tuple(r) for r in found[:3]] == [(None, None, None)] * 3
    assert found[3].d == "1970-01-01"
    spans = rows.select(days_span(F.lit(2**63 - 1), ms).alias("s")).collect()
    assert spans[2].s is None


def test_ranks_cross_days_with_ties_and_missing_times(spark):
    rows = [
        ("m1", "b", 2 * DAY + 5), ("m2", "a", 2 * DAY + 5), ("m3", "c", 2 * DAY + 9), ("m4", "c", 7),
        ("m5", "d", DAY + 1), ("m6", "e", DAY + 2), ("m7", "f", None), ("m8", "g", None),
    ]
    emails = spark.createDataFrame(rows, "msg_id string, thread_id string, date_ts long")

    def ranks(cap):
        return {(r.thread_rank, r.thread_id) for r in cap_threads(emails, cap).collect()}

    assert ranks(4) == {(1, "c"), (2, "a"), (3, "b"), (4, "e")}  # the cap falls within a day
    assert ranks(100) == {(1, "c"), (2, "a"), (3, "b"), (4, "e"), (5, "d"), (6, "f"), (7, "g")}
    assert cap_threads(emails, 100).where("thread_id = 'c'").count() == 2


def test_headers_left_open_take_linear_time(spark):
    # Made-up headers of a million characters that open quotes or comments and never close them.
    n = 1_000_000
    odd = ["(" * n, " " * n, "a" + " " * n + "b", '"' + '\\"' * (n // 2), "(" + '\\"' * (n // 2), "<" * n, '("' * (n // 2)]
    rows = spark.createDataFrame([(x,) for x in odd] + [("a@" + "b" * n,)], "raw string")
    start = time.monotonic()
    found = rows.select(*address_columns(F.col("raw"))).collect()
    assert time.monotonic() - start < 120  # a quadratic search would take hours
    assert [r[0] for r in found[:-1]] == [""] * len(odd) and len(found[-1][1]) == n


def test_open_quotes_and_comments_keep_what_follows(spark):
    raw = ['a@b.c (x, "q, r" d@e.f', '(open "q, r" <a@b.c>', '"open (x, y) a@b.c', 'n (c) "q" (', '"\\" (x) a']
    rows = spark.createDataFrame([(x,) for x in raw], "raw string")
    found = [r[0] for r in rows.select(address_items(F.col("raw"))).collect()]
    assert found == ["a@b.c (x,d@e.f", "a@b.c", '"open  a@b.c', "n   (", '"\\"  a']
