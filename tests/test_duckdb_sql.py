"""Differential checks: each job against its DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from inboxlens import jobs
from inboxlens.plans import duckdb_sql

TABLES = ["emails", "mail_messages", "mail_threads", "batch_responses", "message_listing"]

# Query name -> (job, SQL, whether row order is part of the result).
CHECKS = {
    "address_enrichment": (jobs.address_enrichment, duckdb_sql.ADDRESS_ENRICHMENT_SQL, False),
    "address_list": (jobs.address_list, duckdb_sql.ADDRESS_LIST_SQL, False),
    "invalid_addresses": (jobs.invalid_addresses, duckdb_sql.INVALID_ADDRESSES_SQL, False),
    "message_datetimes": (jobs.message_datetimes, duckdb_sql.MESSAGE_DATETIMES_SQL, False),
    "inbox_threads": (jobs.inbox_threads, duckdb_sql.INBOX_THREADS_SQL, False),
    "inbox_messages": (jobs.inbox_messages, duckdb_sql.INBOX_MESSAGES_SQL, False),
    "search_threads": (jobs.search_threads, duckdb_sql.SEARCH_THREADS_SQL, False),
    "search_inbox_threads": (jobs.search_inbox_threads, duckdb_sql.SEARCH_INBOX_THREADS_SQL, False),
    "recent_thread_cap": (jobs.recent_thread_cap, duckdb_sql.RECENT_THREAD_CAP_SQL, False),
    "message_count": (jobs.message_count, duckdb_sql.MESSAGE_COUNT_SQL, True),
    "daily_counts": (jobs.daily_counts, duckdb_sql.DAILY_COUNTS_SQL, True),
    "daily_counts_by_domain": (jobs.daily_counts_by_domain, duckdb_sql.DAILY_COUNTS_BY_DOMAIN_SQL, True),
    "from_to_stats": (jobs.from_to_stats, duckdb_sql.FROM_TO_STATS_SQL, False),
    "sender_activity_bounds": (jobs.sender_activity_bounds, duckdb_sql.SENDER_ACTIVITY_BOUNDS_SQL, False),
    "domain_activity_bounds": (jobs.domain_activity_bounds, duckdb_sql.DOMAIN_ACTIVITY_BOUNDS_SQL, False),
    "sender_stats": (jobs.sender_stats, duckdb_sql.SENDER_STATS_SQL, True),
    "sender_domain_stats": (jobs.sender_domain_stats, duckdb_sql.SENDER_DOMAIN_STATS_SQL, True),
    "sender_host_stats": (jobs.sender_host_stats, duckdb_sql.SENDER_HOST_STATS_SQL, True),
    "delivered_to_stats": (jobs.delivered_to_stats, duckdb_sql.DELIVERED_TO_STATS_SQL, True),
    "reply_to_domain_stats": (jobs.reply_to_domain_stats, duckdb_sql.REPLY_TO_DOMAIN_STATS_SQL, True),
    "recipient_domain_stats": (jobs.recipient_domain_stats, duckdb_sql.RECIPIENT_DOMAIN_STATS_SQL, True),
    "thread_activity": (jobs.thread_activity, duckdb_sql.THREAD_ACTIVITY_SQL, True),
    "recent_sender_stats": (jobs.recent_sender_stats, duckdb_sql.RECENT_SENDER_STATS_SQL, True),
    "recent_sender_domain_stats": (jobs.recent_sender_domain_stats, duckdb_sql.RECENT_SENDER_DOMAIN_STATS_SQL, True),
    "dormant_senders": (jobs.dormant_senders, duckdb_sql.DORMANT_SENDERS_SQL, False),
    "top_senders": (jobs.top_senders, duckdb_sql.TOP_SENDERS_SQL, True),
    "top_sender_domains": (jobs.top_sender_domains, duckdb_sql.TOP_SENDER_DOMAINS_SQL, True),
    "messages_with_sender_activity": (jobs.messages_with_sender_activity, duckdb_sql.MESSAGES_WITH_SENDER_ACTIVITY_SQL, False),
    "inbox_from_to_stats": (jobs.inbox_from_to_stats, duckdb_sql.INBOX_FROM_TO_STATS_SQL, False),
    "inbox_sender_stats": (jobs.inbox_sender_stats, duckdb_sql.INBOX_SENDER_STATS_SQL, True),
    "inbox_sender_domain_stats": (jobs.inbox_sender_domain_stats, duckdb_sql.INBOX_SENDER_DOMAIN_STATS_SQL, True),
    "inbox_daily_counts": (jobs.inbox_daily_counts, duckdb_sql.INBOX_DAILY_COUNTS_SQL, True),
    "known_messages": (jobs.known_messages, duckdb_sql.KNOWN_MESSAGES_SQL, False),
    "new_messages": (jobs.new_messages, duckdb_sql.NEW_MESSAGES_SQL, False),
    "new_threads": (jobs.new_threads, duckdb_sql.NEW_THREADS_SQL, False),
    "known_threads": (jobs.known_threads, duckdb_sql.KNOWN_THREADS_SQL, False),
    "sync_summary_messages": (jobs.sync_summary_messages, duckdb_sql.SYNC_SUMMARY_MESSAGES_SQL, True),
    "sync_summary_threads": (jobs.sync_summary_threads, duckdb_sql.SYNC_SUMMARY_THREADS_SQL, True),
    "enrichment_refresh": (jobs.enrichment_refresh, duckdb_sql.ENRICHMENT_REFRESH_SQL, False),
    "label_stats": (jobs.label_stats, duckdb_sql.LABEL_STATS_SQL, True),
    "weekly_counts": (jobs.weekly_counts, duckdb_sql.WEEKLY_COUNTS_SQL, True),
    "extract_headers": (jobs.extract_headers, duckdb_sql.EXTRACT_HEADERS_SQL, False),
    "flatten_messages": (jobs.flatten_messages, duckdb_sql.FLATTEN_MESSAGES_SQL, False),
    "malformed_messages": (jobs.malformed_messages, duckdb_sql.MALFORMED_MESSAGES_SQL, False),
    "batch_rejects": (jobs.batch_rejects, duckdb_sql.BATCH_REJECTS_SQL, False),
    "changed_messages": (jobs.changed_messages, duckdb_sql.CHANGED_MESSAGES_SQL, False),
    "upsert_messages": (jobs.upsert_messages, duckdb_sql.UPSERT_MESSAGES_SQL, False),
    "message_sync": (jobs.message_sync, duckdb_sql.MESSAGE_SYNC_SQL, False),
    "ingest_and_enrich": (jobs.ingest_and_enrich, duckdb_sql.INGEST_AND_ENRICH_SQL, False),
}


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return _duck(folder)


def _canon(v):
    if hasattr(v, "timestamp"):
        return v.timestamp()
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, folder, con, name):
    job, sql, ordered = CHECKS[name]
    got = [tuple(_canon(x) for x in r) for r in job(spark, folder).collect()]
    want = [tuple(_canon(x) for x in r) for r in con.sql(sql).fetchall()]
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_approximate_reports_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.from_2ld: r.num_senders for r in jobs.sender_domain_stats(spark, folder).collect()}
    approx = {r.from_2ld: r.approx_num_senders for r in jobs.approx_sender_domain_stats(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.15 * n + 1
    tight = sum(abs(approx[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
    assert tight >= 0.95 * len(exact)
    con = _duck(folder)
    daily_exact = dict(
        con.sql(
            f"SELECT {duckdb_sql.utc_date('date_ts')} AS d, count(DISTINCT from_addr) "
            f"FROM {duckdb_sql.parsed_emails(['from'])} GROUP BY d"
        ).fetchall()
    )
    daily = {r.date: r.approx_senders for r in jobs.approx_daily_distinct_senders(spark, folder).collect()}
    assert set(daily) == set(daily_exact)
    assert all(abs(daily[d] - n) <= 0.15 * n + 1 for d, n in daily_exact.items())
    top = jobs.approx_top_senders(spark, folder).collect()
    counts = {r.email_from: r.num_emails for r in jobs.sender_stats(spark, folder).collect()}
    assert [r.est_num_emails for r in top] == sorted(counts.values(), reverse=True)[:20]
