"""Mailbox reports: totals, daily volume, sender/recipient pairs, per-key activity.

Every per-key report is a single fused ``groupBy``: counts, the latest and
earliest time and the subjects at those times come from one aggregate, so
the table is read once and there is no join back to a summary. Subjects at
the boundary times use ``min_by`` over an ordering struct (ties go to the
smallest ``msg_id``; rows without a time never win). Partial aggregation runs
before the shuffle, so a sender holding a large share of the mail sends one
partial row per map task, not its messages.

Reports take a DataFrame with the stored columns and compute the address
columns they need from the raw headers, so they are right whether or not the
stored derived columns were filled in.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.addresses import address_hosts, second_level_domains
from inboxlens.functions.messages import has_label
from inboxlens.functions.times import cutoff_ms, days_span, is_recent, utc_date, utc_datetime, utc_week
from inboxlens.operators.enrich import with_addresses
from inboxlens.operators.selection import filter_by_label
from inboxlens.operators.running import with_running_sums
from inboxlens.operators.skew import ROWS_PER_SPLIT, join_key_summary
from inboxlens.session import new_output_dir
from inboxlens.sources.tables import write_snapshot

# As-of time and look-back window of the recent-activity reports.
DEFAULT_AS_OF = _dt.datetime(2026, 11, 1, tzinfo=_dt.timezone.utc)
DEFAULT_DAYS = 180

def _timed(ordering: Column) -> Column:
    """An ordering struct that is NULL for rows without a time, so they never win."""
    return F.when(F.col("date_ts").isNotNull(), ordering)


def bound_aggregates() -> list[Column]:
    """Latest and earliest time, and the subject of the row at each (smallest id on ties)."""
    last = _timed(F.struct(F.bitwise_not(F.col("date_ts")).alias("t"), F.col("msg_id").alias("m")))
    first = _timed(F.struct(F.col("date_ts").alias("t"), F.col("msg_id").alias("m")))
    return [
        F.max("date_ts").alias("max_date_ts"),
        F.min("date_ts").alias("min_date_ts"),
        F.min_by("raw_subject", last).alias("last_raw_subject"),
        F.min_by("raw_subject", first).alias("first_raw_subject"),
    ]


def activity_columns() -> list[Column]:
    """Rendered activity: UTC date-times, span in days and the boundary subjects."""
    return [
        utc_datetime(F.col("max_date_ts")).alias("last_email_date"),
        utc_datetime(F.col("min_date_ts")).alias("first_email_date"),
        days_span(F.col("max_date_ts"), F.col("min_date_ts")).alias("days_span"),
        F.col("last_raw_subject"),
        F.col("first_raw_subject"),
    ]


def rank_report(
    report: DataFrame, keys: Sequence[str], tie_break: str, limit: int | None = None
) -> DataFrame:
    """Sort descending by ``keys`` (NULL last), then ``tie_break`` ascending; optional limit."""
    order = [F.col(k).desc_nulls_last() for k in keys] + [F.col(tie_break).asc_nulls_last()]
    ranked = report.orderBy(*order)
    return ranked.limit(limit) if limit is not None else ranked


def with_rank(report: DataFrame, keys: Sequence[str], tie_break: str, k: int) -> DataFrame:
    """The first ``k`` rows in report order with ``rank`` = 1..k in front.

    The top-k is taken first, so the numbering window sees at most ``k`` rows.
    """
    order = [F.col(c).desc_nulls_last() for c in keys] + [F.col(tie_break).asc_nulls_last()]
    top = report.orderBy(*order).limit(k)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", *report.columns).orderBy("rank")


def activity_bounds(df: DataFrame, key: str, key_alias: str | None = None) -> DataFrame:
    """Per key: ``max_date_ts``, ``min_date_ts`` and the subjects at those times."""
    out = key_alias or key
    return df.groupBy(F.col(key).alias(out)).agg(*bound_aggregates())


def keyed_activity(
    df: DataFrame,
    key: str,
    key_alias: str,
    counts: Sequence[tuple[str, Column]],
) -> DataFrame:
    """Per key: the given count columns, the key, then the rendered activity columns."""
    aggs = [c.alias(name) for name, c in counts] + bound_aggregates()
    grouped = df.groupBy(F.col(key).alias(key_alias)).agg(*aggs)
    return grouped.select(
        *[F.col(name).cast("long").alias(name) for name, _ in counts],
        key_alias,
        *activity_columns(),
    )


def _rows() -> Column:
    return F.count(F.lit(1))


def message_count(emails: DataFrame) -> DataFrame:
    """One row with the number of stored messages (0 for an empty table)."""
    return emails.agg(_rows().cast("long").alias("num_emails"))


def daily_counts(emails: DataFrame) -> DataFrame:
    """Messages per UTC day, the NULL day kept, newest first."""
    counted = emails.groupBy(utc_date(F.col("date_ts")).alias("date")).agg(
        _rows().cast("long").alias("num_emails")
    )
    return counted.select("num_emails", "date").orderBy(F.col("date").desc_nulls_last())


def weekly_counts(emails: DataFrame) -> DataFrame:
    """Messages per ISO week (Monday start) of the UTC time, the NULL week kept, newest first."""
    counted = emails.groupBy(utc_week(F.col("date_ts")).alias("week")).agg(
        _rows().cast("long").alias("num_emails")
    )
    return counted.select("num_emails", "week").orderBy(F.col("week").desc_nulls_last())


def daily_counts_by_domain(emails: DataFrame) -> DataFrame:
    """Messages per UTC day and sender second-level domain."""
    enriched = with_addresses(emails, ["from"])
    counted = enriched.groupBy(
        utc_date(F.col("date_ts")).alias("date"), F.col("from_2ld")
    ).agg(_rows().cast("long").alias("num_emails"))
    return counted.orderBy(
        F.col("date").desc_nulls_last(), F.col("num_emails").desc(), F.col("from_2ld").asc()
    )


PAIR_COLUMNS = ["from_addr", "from_host", "from_2ld", "to_addr", "to_host", "to_2ld"]


def from_to_stats(emails: DataFrame) -> DataFrame:
    """Messages and time range per exact sender and recipient-list combination.

    A recipient list is one key; it is not split into addresses. Hosts and
    domains follow from the addresses, so they are derived after grouping.
    """
    enriched = with_addresses(emails, ["from", "to"])
    grouped = enriched.groupBy("from_addr", "to_addr").agg(
        _rows().cast("long").alias("msg_count"),
        F.max("date_ts").alias("max_date_ts"),
        F.min("date_ts").alias("min_date_ts"),
    )
    grouped = grouped.withColumns({f"{role}_host": address_hosts(F.col(f"{role}_addr")) for role in ("from", "to")})
    grouped = grouped.withColumns({f"{role}_2ld": second_level_domains(F.col(f"{role}_host")) for role in ("from", "to")})
    return grouped.select("msg_count", "max_date_ts", "min_date_ts", *PAIR_COLUMNS).orderBy(
        F.col("msg_count").desc(), "from_addr", "to_addr"
    )


def sender_activity_bounds(emails: DataFrame) -> DataFrame:
    """Per sender address: latest and earliest time and the subjects at those times."""
    return activity_bounds(with_addresses(emails, ["from"]), "from_addr", "email_from")


def domain_activity_bounds(emails: DataFrame) -> DataFrame:
    """Per sender second-level domain: latest and earliest time and subjects."""
    return activity_bounds(with_addresses(emails, ["from"]), "from_2ld")


SENDER_ORDER = ["num_senders", "num_emails", "last_email_date"]


def _sender_stats_unordered(emails: DataFrame) -> DataFrame:
    enriched = with_addresses(emails, ["from"])
    return keyed_activity(
        enriched,
        "from_addr",
        "email_from",
        [("num_emails", _rows()), ("num_senders", F.lit(1))],
    )


def sender_stats(emails: DataFrame) -> DataFrame:
    """Per sender address: messages, first and last time and subject, span in days."""
    return rank_report(_sender_stats_unordered(emails), SENDER_ORDER, "email_from")


def _domain_report(emails: DataFrame, key_role: str, key_part: str, distinct_part: str, distinct_name: str) -> DataFrame:
    enriched = with_addresses(emails, [key_role])
    return keyed_activity(
        enriched,
        f"{key_role}_{key_part}",
        f"{key_role}_{key_part}",
        [("num_emails", _rows()), (distinct_name, F.count_distinct(f"{key_role}_{distinct_part}"))],
    )


def sender_domain_stats(emails: DataFrame) -> DataFrame:
    """Per sender second-level domain: messages, distinct senders, first and last activity."""
    report = _domain_report(emails, "from", "2ld", "addr", "num_senders")
    return rank_report(report, SENDER_ORDER, "from_2ld")


def sender_host_stats(emails: DataFrame) -> DataFrame:
    """Per sender host: messages, distinct senders, first and last activity."""
    report = _domain_report(emails, "from", "host", "addr", "num_senders")
    return rank_report(report, SENDER_ORDER, "from_host")


def reply_to_domain_stats(emails: DataFrame) -> DataFrame:
    """Per reply-to second-level domain: messages, distinct reply-to addresses, activity."""
    report = _domain_report(emails, "reply_to", "2ld", "addr", "num_reply_to")
    return rank_report(report, ["num_reply_to", "num_emails", "last_email_date"], "reply_to_2ld")


def recipient_domain_stats(emails: DataFrame) -> DataFrame:
    """Per recipient-list second-level domains: messages, distinct recipient lists, activity."""
    report = _domain_report(emails, "to", "2ld", "addr", "num_recipients")
    return rank_report(report, ["num_recipients", "num_emails", "last_email_date"], "to_2ld")


def delivered_to_stats(emails: DataFrame) -> DataFrame:
    """Per delivery address: messages and first and last activity."""
    enriched = with_addresses(emails, ["delivered_to"])
    report = keyed_activity(enriched, "delivered_to_addr", "delivered_to_addr", [("num_emails", _rows())])
    return rank_report(report, ["num_emails", "last_email_date"], "delivered_to_addr")


def thread_activity(emails: DataFrame) -> DataFrame:
    """Per thread: messages, first and last time and subject, span in days."""
    report = keyed_activity(emails, "thread_id", "thread_id", [("num_emails", _rows())])
    return rank_report(report, ["num_emails", "last_email_date"], "thread_id")


def recent_sender_stats(
    emails: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Senders with mail at or after ``as_of - days``; activity covers all history.

    There is no upper bound, so future-dated mail counts as recent.
    """
    cutoff = cutoff_ms(as_of, days)
    enriched = with_addresses(emails, ["from"])
    report = keyed_activity(
        enriched,
        "from_addr",
        "email_from",
        [("num_emails_last_6months", F.count_if(is_recent(F.col("date_ts"), cutoff)))],
    ).where(F.col("num_emails_last_6months") > 0)
    return rank_report(report, ["num_emails_last_6months", "last_email_date"], "email_from")


def recent_sender_domain_stats(
    emails: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Sender domains with recent mail, distinct senders and all-history activity."""
    cutoff = cutoff_ms(as_of, days)
    enriched = with_addresses(emails, ["from"])
    report = keyed_activity(
        enriched,
        "from_2ld",
        "from_2ld",
        [
            ("num_emails_last_6months", F.count_if(is_recent(F.col("date_ts"), cutoff))),
            ("num_senders", F.count_distinct("from_addr")),
        ],
    ).where(F.col("num_emails_last_6months") > 0)
    return rank_report(report, ["num_emails_last_6months", "last_email_date"], "from_2ld")


def dormant_senders(
    emails: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Senders with no mail at or after the cutoff, including senders without any time."""
    cutoff = cutoff_ms(as_of, days)
    enriched = with_addresses(emails, ["from"])
    grouped = enriched.groupBy(F.col("from_addr").alias("email_from")).agg(
        _rows().cast("long").alias("num_emails"),
        F.max("date_ts").alias("max_date_ts"),
        F.count_if(is_recent(F.col("date_ts"), cutoff)).alias("_recent"),
    )
    return grouped.where(F.col("_recent") == 0).select(
        "email_from", "num_emails", utc_datetime(F.col("max_date_ts")).alias("last_email_date")
    ).orderBy(F.col("num_emails").desc(), F.col("email_from").asc())


def top_senders(emails: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the sender report in its order, numbered."""
    return with_rank(_sender_stats_unordered(emails), SENDER_ORDER, "email_from", k)


def top_sender_domains(emails: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the sender-domain report in its order, numbered."""
    report = _domain_report(emails, "from", "2ld", "addr", "num_senders")
    return with_rank(report, SENDER_ORDER, "from_2ld", k)


def messages_with_sender_activity(emails: DataFrame, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Each message with its sender's overall latest and earliest time.

    The per-sender bounds come from a hash aggregate (partial counts
    map-side), are written once and joined back on the sender. A sender with
    more than ``rows_per_split`` messages is split over several tasks by
    salting, so a sender holding a large share of the mail does not land in one task.
    """
    enriched = with_addresses(emails, ["from"]).select(
        "msg_id", F.col("from_addr").alias("email_from"), "date_ts"
    )
    bounds = enriched.groupBy("email_from").agg(
        F.max("date_ts").alias("max_date_ts"),
        F.min("date_ts").alias("min_date_ts"),
        F.count(F.lit(1)).alias("_rows"),
    )
    bounds = write_snapshot(bounds, new_output_dir(emails.sparkSession, "sender_bounds"))
    joined = join_key_summary(enriched, bounds, "email_from", "msg_id", "_rows", rows_per_split)
    return joined.select("msg_id", "email_from", "date_ts", "max_date_ts", "min_date_ts")


def sender_reply_ratio(emails: DataFrame) -> DataFrame:
    """Per sender, messages received and replies sent in the same threads.

    A row labelled SENT is sent, any other is received. A sent row replies to
    a sender when the sender wrote earlier in its thread, so one time per
    thread and sender, the first, decides. Rows without a time neither reply
    nor get a reply. Tells correspondents from broadcast senders.
    """
    rows = with_addresses(emails, ["from"]).select(
        "thread_id", "date_ts", F.col("from_addr").alias("email_from"),
        F.coalesce(has_label(F.col("label_ids"), "SENT"), F.lit(False)).alias("_sent"),
    )
    received = rows.where(~F.col("_sent"))
    first = received.where("date_ts is not null").groupBy("thread_id", "email_from").agg(F.min("date_ts").alias("_first"))
    sent = emails.where(F.coalesce(has_label(F.col("label_ids"), "SENT"), F.lit(False))).select("thread_id", "date_ts")
    replies = first.join(sent, "thread_id").where(F.col("date_ts") > F.col("_first"))
    replies = replies.groupBy("email_from").agg(F.count(F.lit(1)).alias("num_replies"))
    senders = received.groupBy("email_from").agg(F.count(F.lit(1)).alias("num_received"))
    return senders.join(replies, "email_from", "left").select(
        "email_from",
        "num_received",
        F.coalesce("num_replies", F.lit(0)).cast("long").alias("num_replies"),
        (F.coalesce("num_replies", F.lit(0)) / F.col("num_received")).cast("double").alias("reply_ratio"),
    )


def storage_report(emails: DataFrame) -> DataFrame:
    """Stored bytes per sender, per sender domain and in all, with running shares from the largest down.

    The mailbox has one row even when it is empty; shares are NULL where nothing is stored.
    """
    spark = emails.sparkSession
    size = F.coalesce(F.sum("total_size"), F.lit(0)).alias("total_size")
    rows = with_addresses(emails, ["from"]).select(F.col("from_addr").alias("email_from"), "from_2ld", F.col("size_est").alias("total_size"))
    senders = write_snapshot(rows.groupBy("from_2ld", "email_from").agg(_rows().alias("num_emails"), size), new_output_dir(spark, "storage"))
    count = F.coalesce(F.sum("num_emails"), F.lit(0)).alias("num_emails")
    domains = senders.groupBy("from_2ld").agg(count, size).withColumn("email_from", F.lit(None).cast("string"))
    num_emails, whole = senders.agg(count, size).first()
    order = [F.desc("total_size"), F.asc("from_2ld"), F.asc("email_from")]
    running = {"_running": F.col("total_size")}
    mailbox = spark.createDataFrame([(None, None, num_emails, whole, whole)], "from_2ld string, email_from string, num_emails long, total_size long, _running long")
    levels = {"mailbox": mailbox, "domain": with_running_sums(domains, order, running), "sender": with_running_sums(senders, order, running)}

    def share(name: str) -> Column:
        return (F.col(name) / F.lit(float(whole)) if whole else F.lit(None)).cast("double")

    return reduce(
        DataFrame.unionByName,
        (
            found.select(
                F.lit(level).alias("level"), "from_2ld", "email_from", "num_emails", "total_size", share("total_size").alias("share"), share("_running").alias("running_share")
            )
            for level, found in levels.items()
        ),
    )


def contact_directory(emails: DataFrame) -> DataFrame:
    """Per individual address: messages sent, received and in all, first and last contact.

    A message counts once in each number however often it repeats an address.
    One that an address both sent and received would count twice in all, so it
    is taken off once. A header with an invalid address names nobody.
    """
    rows = with_addresses(emails, ["from", "to", "cc", "bcc"])
    sent = F.array_distinct(F.split("from_addr", ","))
    received = F.array_distinct(F.split(F.concat_ws(",", "to_addr", "cc_addr", "bcc_addr"), ","))
    listed = rows.select("date_ts", sent.alias("sent"), received.alias("received"))
    listed = listed.withColumn("both", F.array_intersect("sent", "received"))

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(x.alias("address"), F.lit(kind).alias("kind")))

    contacts = listed.select("date_ts", F.explode(F.concat(*map(tagged, ("sent", "received", "both")))).alias("c"))
    contacts = contacts.select("date_ts", "c.*").where("address != ''")
    grouped = contacts.groupBy("address").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in ("sent", "received", "both")),
        F.min("date_ts").alias("first"),
        F.max("date_ts").alias("last"),
    )
    return grouped.select(
        "address",
        second_level_domains(address_hosts(F.col("address"))).alias("domain"),
        F.col("sent").alias("num_sent"),
        F.col("received").alias("num_received"),
        (F.col("sent") + F.col("received") - F.col("both")).alias("num_emails"),
        utc_datetime(F.col("first")).alias("first_email_date"),
        utc_datetime(F.col("last")).alias("last_email_date"),
    )


def mailbox_reports(emails: DataFrame) -> dict[str, DataFrame]:
    """The six standing reports of a mailbox by name."""
    return {
        "message_count": message_count(emails),
        "daily_counts": daily_counts(emails),
        "from_to_stats": from_to_stats(emails),
        "sender_stats": sender_stats(emails),
        "sender_domain_stats": sender_domain_stats(emails),
        "recent_sender_stats": recent_sender_stats(emails),
    }


def report_overview(reports: dict[str, DataFrame]) -> DataFrame:
    """All rows of the six reports in one table: report, key, message count, activity."""
    keys = {"daily_counts": "date", "from_to_stats": "from_addr", "sender_domain_stats": "from_2ld"}
    keys |= {"sender_stats": "email_from", "recent_sender_stats": "email_from"}
    counts = {"from_to_stats": "msg_count", "recent_sender_stats": "num_emails_last_6months"}

    def overview(name: str, report: DataFrame) -> DataFrame:
        def text(column: str | None) -> Column:
            return (F.col(column) if column in report.columns else F.lit(None)).cast("string")

        return report.select(
            F.lit(name).alias("report"),
            text(keys.get(name)).alias("report_key"),
            text("to_addr").alias("to_addr"),
            F.col(counts.get(name, "num_emails")).alias("num_emails"),
            text("last_email_date").alias("last_email_date"),
            text("first_email_date").alias("first_email_date"),
        )

    return reduce(DataFrame.unionByName, (overview(name, report) for name, report in reports.items()))


def approx_sender_domain_stats(emails: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact messages and a HyperLogLog++ estimate of distinct senders per sender domain.

    The sketch keeps fixed-size buffers, so this stays a hash aggregate with
    a single shuffle however many senders a domain has. A relative standard
    error of 2% keeps 95% of estimates within 4% and all within a few percent
    more, with sketches of about 3 KB per group.
    """
    enriched = with_addresses(emails, ["from"])
    grouped = enriched.groupBy("from_2ld").agg(
        _rows().cast("long").alias("num_emails"),
        F.approx_count_distinct("from_addr", rsd).cast("long").alias("approx_num_senders"),
    )
    return grouped.orderBy(
        F.col("approx_num_senders").desc(), F.col("num_emails").desc(), F.col("from_2ld").asc()
    )


def approx_daily_distinct_senders(emails: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact messages and an estimate of distinct senders per UTC day."""
    enriched = with_addresses(emails, ["from"])
    grouped = enriched.groupBy(utc_date(F.col("date_ts")).alias("date")).agg(
        _rows().cast("long").alias("num_emails"),
        F.approx_count_distinct("from_addr", rsd).cast("long").alias("approx_senders"),
    )
    return grouped.orderBy(F.col("date").desc_nulls_last())


def approx_top_senders(emails: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` senders with the most messages and their counts.

    One scan with a map-side partial count per sender, one shuffle of the
    partial counts and a bounded top-k. The counts it returns are exact,
    which is within any error bound an estimate would be held to.
    """
    enriched = with_addresses(emails, ["from"])
    counted = enriched.groupBy(F.col("from_addr").alias("email_from")).agg(
        _rows().cast("long").alias("est_num_emails")
    )
    return counted.orderBy(F.col("est_num_emails").desc(), F.col("email_from").asc()).limit(k)


def label_stats(emails: DataFrame) -> DataFrame:
    """Per label: messages carrying it, their distinct threads, first and last activity.

    Each message counts once per distinct label of its comma-joined label
    text; messages without labels are not counted. The busiest label (often
    INBOX) is absorbed by map-side partial aggregation.
    """
    labelled = emails.select(
        "msg_id",
        "thread_id",
        "date_ts",
        "raw_subject",
        F.explode(F.array_distinct(F.split(F.col("label_ids"), ","))).alias("label"),
    ).where(F.col("label") != "")
    report = keyed_activity(
        labelled,
        "label",
        "label",
        [("num_emails", _rows()), ("num_threads", F.count_distinct("thread_id"))],
    )
    return rank_report(report, ["num_emails", "last_email_date"], "label")


def inbox_dataset(emails: DataFrame, label: str = "INBOX") -> DataFrame:
    """Every stored row of the threads in which some message carries ``label``."""
    return filter_by_label(emails, label, scope="thread")
