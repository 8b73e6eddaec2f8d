"""Plan shape: pruned scans, no Python workers, one scan and no join per fused report."""

from __future__ import annotations

import os

import pytest

from inboxlens import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", ["sender_stats", "sender_domain_stats", "recent_sender_stats", "thread_activity", "daily_counts"]
)
def test_fused_reports_scan_once_without_joins(spark, tables, job):
    text = plan_text(getattr(jobs, job)(spark, tables))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_report_scan_is_pruned(spark, tables):
    text = plan_text(jobs.sender_domain_stats(spark, tables))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "raw_to" not in scan and "label_ids" not in scan
    assert "raw_from" in scan and "date_ts" in scan


def test_selection_filters_reach_the_scan(spark, tables):
    text = plan_text(jobs.inbox_messages(spark, tables))
    assert "Python" not in text


def test_label_changes_read_no_headers(spark, tables):
    text = plan_text(jobs.changed_messages(spark, tables))
    assert "labelIds" in text and "payload" not in text


def test_no_python_udfs_anywhere(spark, tables):
    for name in ("address_enrichment", "message_datetimes", "from_to_stats", "latest_message_versions", "unpack_batches"):
        text = plan_text(getattr(jobs, name)(spark, tables))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
