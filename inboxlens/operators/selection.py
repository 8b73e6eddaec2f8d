"""Thread- and message-scoped selections of stored rows.

A thread-scoped filter keeps every message of a thread in which some message
matches. It is a left-semi join on ``thread_id`` against the distinct
matching threads, which adaptive execution can broadcast when that side turns
out small; no window gathers a whole thread into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.messages import has_label
from inboxlens.operators.running import with_running_sums


def threads_matching(emails: DataFrame, predicate: Column | str) -> DataFrame:
    """Distinct ``thread_id`` of rows matching ``predicate``."""
    return emails.where(predicate).select("thread_id").distinct()


def filter_threads(emails: DataFrame, predicate: Column | str) -> DataFrame:
    """Every row of each thread in which at least one row matches ``predicate``."""
    return emails.join(threads_matching(emails, predicate), "thread_id", "left_semi").select(
        *emails.columns
    )


def label_predicate(label: str = "INBOX") -> Column:
    """Row carries ``label`` as one of its comma-joined labels (case-sensitive)."""
    return has_label(F.col("label_ids"), label)


def filter_by_label(emails: DataFrame, label: str = "INBOX", scope: str = "thread") -> DataFrame:
    """Rows of threads carrying ``label`` (``scope="thread"``) or rows carrying it (``"message"``)."""
    if scope == "message":
        return emails.where(label_predicate(label))
    if scope == "thread":
        return filter_threads(emails, label_predicate(label))
    raise ValueError(f"scope must be 'thread' or 'message', not {scope!r}")


def subject_mentions(word: str, subject: Column | str = "raw_subject") -> Column:
    """Subject contains ``word`` ignoring case; a NULL subject never matches."""
    return F.coalesce(F.lower(subject).contains(word.lower()), F.lit(False))


def search_threads(emails: DataFrame, predicate: Column | str) -> DataFrame:
    """Every row of threads where some row matches a user predicate."""
    return filter_threads(emails, predicate)


def search_label_threads(emails: DataFrame, predicate: Column | str, label: str = "INBOX") -> DataFrame:
    """Rows of threads that carry ``label`` and match ``predicate``, possibly on different rows."""
    labelled = threads_matching(emails, label_predicate(label))
    matched = threads_matching(emails, predicate)
    both = labelled.join(matched, "thread_id", "left_semi")
    return emails.join(both, "thread_id", "left_semi").select(*emails.columns)


def cap_threads(emails: DataFrame, max_threads: int) -> DataFrame:
    """Rows of the ``max_threads`` most recently active threads, with ``thread_rank``.

    Threads rank by their greatest non-NULL time, descending (threads without
    a time last), then by ``thread_id``. Ranks come from ranges of that order,
    so no task sorts all threads, nor all those of a day or without a time.
    """
    per_thread = emails.groupBy("thread_id").agg(F.max("date_ts").alias("_last_ts"))
    order = [F.col("_last_ts").desc_nulls_last(), F.col("thread_id").asc()]
    ranked = with_running_sums(per_thread, order, {"thread_rank": F.lit(1)}).where(F.col("thread_rank") <= max_threads)
    return emails.join(ranked.select("thread_id", F.col("thread_rank").cast("int").alias("thread_rank")), "thread_id", "inner")
