"""Address parsing: the documented cases and a brute-force model of the rule."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inboxlens.functions.addresses import address_columns, normalized_addresses

# Raw header, address, host, second-level domain (all values made up).
CASES = [
    (None, "", "", ""),
    ("", "", "", ""),
    ("Ann Lee <Ann@Mail.Example.COM>", "ann@mail.example.com", "mail.example.com", "example.com"),
    (
        '"Lee, Ann" <ann@example.com>, bob@example.org',
        "ann@example.com,bob@example.org",
        "example.com,example.org",
        "example.com,example.org",
    ),
    ('"x@example.net" <ann@example.com>', "ann@example.com", "example.com", "example.com"),
    ('"团队" <team@lists.example.net>', "team@lists.example.net", "lists.example.net", "example.net"),
    ("ann@example.com (work)", "ann@example.com", "example.com", "example.com"),
    (
        "a@example.com, a@example.com",
        "a@example.com,a@example.com",
        "example.com,example.com",
        "example.com,example.com",
    ),
    ("ann+tag@news.example.co.uk", "ann+tag@news.example.co.uk", "news.example.co.uk", "co.uk"),
    ("root@localhost", "root@localhost", "localhost", "localhost"),
    ("ops@10.0.0.1", "ops@10.0.0.1", "10.0.0.1", "10.0.0.1"),
    ("ops@1.2.3.4.example.com", "ops@1.2.3.4.example.com", "1.2.3.4.example.com", "1.2.3.4.example.com"),
    ("ops@[10.0.0.1]", "", "", ""),
    ("o'brien@example.com", "", "", ""),
    ("ann@example.com, o'brien@example.com", "", "", ""),
    ("ann@my_host.example.com", "", "", ""),
    ("ann@bücher.example", "", "", ""),
    ("not an address", "", "", ""),
    ("o’brien@example.com", "o’brien@example.com", "example.com", "example.com"),
    ("undisclosed-recipients:;", "", "", ""),
    ("Team: A <a@example.com>, B <b@example.com>;", "", "", ""),
    ("Lee, Ann <ann@example.com>", "", "", ""),
    ('"ann"@example.com', "", "", ""),
    ("a..b@example.com", "a..b@example.com", "example.com", "example.com"),
    ("   ", "", "", ""),
    (" , ,x@Y.z, ", "x@y.z", "y.z", "y.z"),
    ("a@b.example.com\n", "", "", ""),
    ('"esc \\" quote, here" <q@example.com>', "q@example.com", "example.com", "example.com"),
    ("Name <a@b.c> <d@e.f>", "d@e.f", "e.f", "e.f"),
]


def _derive(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    a, h, s = address_columns(F.col("raw"))
    return [tuple(r) for r in df.select(a, h, s).collect()]


def test_documented_cases(spark):
    got = _derive(spark, [c[0] for c in CASES])
    assert got == [c[1:] for c in CASES]


# Brute-force statement of the parse rule, one item at a time.
_VALID = re.compile(r"[a-zA-Z0-9.!#$%&’*+/=?^_`{|}~-]+@[a-zA-Z0-9-]+(?:\.[a-zA-Z0-9-]+)*")
_IPV4 = re.compile(r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}")


def _strip_quotes_and_comments(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            j, closed = i + 1, False
            while j < len(text):
                if text[j] == "\\" and j + 1 < len(text):
                    j += 2
                    continue
                if text[j] == '"':
                    closed = True
                    break
                j += 1
            if closed:
                i = j + 1
                continue
        if ch == "(":
            j = text.find(")", i + 1)
            if j >= 0:
                i = j + 1
                continue
        out.append(ch)
        i += 1
    return "".join(out)


def model(raw):
    if raw is None or raw == "":
        return ("", "", "")
    items = [s.strip(" ") for s in _strip_quotes_and_comments(raw).split(",")]
    items = [s for s in items if s != ""]
    addrs = []
    for item in items:
        if item.endswith(">") and "<" in item:
            lt = item.rfind("<")
            inner = item[lt + 1 : -1]
            if ":" not in item[:lt] and ";" not in item[:lt] and ">" not in inner:
                item = inner
        addrs.append(item)
    if not addrs or not all(_VALID.fullmatch(a) for a in addrs):
        return ("", "", "")
    addrs = [a.lower() for a in addrs]
    hosts = [a.split("@")[-1] for a in addrs]
    slds = [h if _IPV4.match(h) else ".".join(h.split(".")[-2:]) for h in hosts]
    return (",".join(addrs), ",".join(hosts), ",".join(slds))


def test_model_agrees_on_documented_cases():
    assert [model(c[0]) for c in CASES] == [c[1:] for c in CASES]


_PIECES = st.sampled_from(
    [
        "ann", "Bob", "x.y", "o'b", "o’b", "a_b", "@", "example.com", "Mail.Example.COM", "10.0.0.1",
        "1.2.3.4.host", "localhost", "bücher", "<", ">", ",", ", ", " ", ";", ":", '"', '\\"', "(", ")",
        "(work)", '"Lee, Ann"', "团队", "-", "+", ".", "..", "[1.2.3.4]", "\t",
    ]
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_PIECES, min_size=1, max_size=8).map("".join), min_size=20, max_size=20))
def test_matches_brute_force_model(spark, raws):
    assert _derive(spark, raws) == [model(r) for r in raws]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_enrichment_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert _derive(spark, [CASES[2][0]]) == [CASES[2][1:]]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_each_parsing_step_stands_once_in_the_expression(spark):
    # Made-up headers.
    rows = [('"Doe, Jane" <Jane@Example.com>',), ('Jane "J" Doe <jane@example.com> ',), ('"x" <a@b>, c@d',), ('"open <a@b>',), (None,)]
    df = spark.createDataFrame(rows, "raw string").repartition(1)
    parsed = df.select("raw", normalized_addresses(F.col("raw")).alias("addr"))
    want = {rows[0][0]: "jane@example.com", rows[1][0]: "jane@example.com", rows[2][0]: "a@b,c@d", rows[3][0]: "a@b", None: ""}
    assert dict(map(tuple, parsed.collect())) == want
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") <= 5
