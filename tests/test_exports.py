"""CSV exports: header, quoting and round trip (values are made up)."""

from __future__ import annotations

import glob

from inboxlens.operators.enrich import address_list
from inboxlens.plans import reports
from inboxlens.sources.tables import read_csv, write_csv
from made_up_mail import email_row
from inboxlens.schemas import EMAILS


def test_csv_quotes_and_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', "line\nbreak", "", None, " pad ")], "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string"
    )
    path = f"{scratch_dir}/out"
    write_csv(df, path, single_file=True)
    (part,) = glob.glob(f"{path}/part-*.csv")
    text = open(part, encoding="utf-8").read()
    assert text == 'c1,c2,c3,c4,c5,c6\n"a,b","say ""hi""","line\nbreak",,, pad \n'
    back = read_csv(spark, path, df.columns).collect()
    assert [tuple(r) for r in back] == [("a,b", 'say "hi"', "line\nbreak", "", "", " pad ")]


def test_report_order_survives_export(spark, scratch_dir):
    rows = [email_row(f"m{i}", f"t{i}", "", f"user{i % 7}@d{i % 5}.example", "me@example.org", 1_700_000_000_000 + i, f"s{i}") for i in range(60)]
    report = reports.sender_domain_stats(spark.createDataFrame(rows, EMAILS))
    path = f"{scratch_dir}/report"
    write_csv(report, path, single_file=True)
    back = read_csv(spark, path, report.columns).collect()
    assert [r.from_2ld for r in back] == [r.from_2ld for r in report.collect()]


def test_address_list_columns(spark):
    rows = [email_row("m1", "t1", "", "a@x.example", "b@y.example", 5, "subject")]
    got = address_list(spark.createDataFrame(rows, EMAILS))
    assert got.columns[:5] == ["MSG_ID", "THREAD_ID", "from", "from_host", "from_2ld"]
    assert got.columns[14:20] == ["reply_to", "reply_to_host", "reply_to_2ld", "delivered_to", "delivered_to_host", "delivered_to_2ld"]
    (r,) = got.collect()
    assert (r["from"], r.SUBJECT, r.DATE) == ("a@x.example", "", 5)


def test_multi_file_export_reads_back_in_order(spark, scratch_dir):
    rows = [email_row(f"m{i}", f"t{i}", "", f"user{i}@d{i % 37}.example", "me@example.org", 1_700_000_000_000 + i, f"s{i}") for i in range(400)]
    report = reports.sender_domain_stats(spark.createDataFrame(rows, EMAILS).repartition(6))
    path = f"{scratch_dir}/multi"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv(report, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{path}/part-*.csv")) > 1
    back = read_csv(spark, path, report.columns, in_file_order=True).collect()
    assert [r.from_2ld for r in back] == [r.from_2ld for r in report.collect()]
