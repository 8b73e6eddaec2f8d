"""Runnable jobs over a folder of mailbox tables.

Each job takes a Spark session and the folder holding the tables
(``emails.parquet``, ``mail_messages.parquet``, ``mail_threads.parquet``,
``batch_responses.parquet``, ``message_listing.parquet``) and returns a
DataFrame. Jobs that write do so below the session's shared checkpoint
folder, as a new snapshot, and return what they wrote read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.times import utc_date, utc_datetime
from inboxlens.operators import archive, enrich, flatten, selection, sync
from inboxlens.plans import ingest, reports
from inboxlens.session import new_output_dir
from inboxlens.sources import landed, tables

REPORT_COLUMNS = [
    "num_emails",
    "num_senders",
    "from_2ld",
    "last_email_date",
    "first_email_date",
    "days_span",
    "last_raw_subject",
    "first_raw_subject",
]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of a tables folder."""
    return tables.load_emails(spark, table_path(tables_dir, "emails"))


def mail_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed message records of a tables folder."""
    return landed.read_messages(spark, table_path(tables_dir, "mail_messages"))


def mail_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed thread records of a tables folder."""
    return landed.read_thread_records(spark, table_path(tables_dir, "mail_threads"))


def batch_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batch fetch responses of a tables folder."""
    return landed.read_batch_responses(spark, table_path(tables_dir, "batch_responses"))


def message_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message id listing of a tables folder."""
    return landed.read_listing(spark, table_path(tables_dir, "message_listing"))


# Enrichment and projections of the stored table.


def address_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived address columns of every stored message."""
    return enrich.address_enrichment(emails(spark, tables_dir))


def address_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23-column address list of every stored message."""
    return enrich.address_list(emails(spark, tables_dir))


def invalid_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present address headers that yield no valid address."""
    return enrich.invalid_addresses(emails(spark, tables_dir))


def message_datetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored message's time as UTC date and date-time text."""
    return emails(spark, tables_dir).select(
        "msg_id",
        "date_ts",
        utc_date(F.col("date_ts")).alias("utc_date"),
        utc_datetime(F.col("date_ts")).alias("utc_datetime"),
    )


# Selections.


def inbox_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message of threads in which a message carries INBOX."""
    rows = selection.filter_by_label(emails(spark, tables_dir), "INBOX", scope="thread")
    return rows.select("msg_id", "thread_id", "label_ids")


def inbox_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages that carry INBOX themselves."""
    rows = selection.filter_by_label(emails(spark, tables_dir), "INBOX", scope="message")
    return rows.select("msg_id", "thread_id", "label_ids")


def search_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message of threads whose subject mentions invoice somewhere."""
    rows = selection.search_threads(emails(spark, tables_dir), selection.subject_mentions("invoice"))
    return rows.select("msg_id", "thread_id", "raw_subject")


def search_inbox_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message of inbox threads that also mention invoice."""
    rows = selection.search_label_threads(
        emails(spark, tables_dir), selection.subject_mentions("invoice"), "INBOX"
    )
    return rows.select("msg_id", "thread_id", "label_ids", "raw_subject")


def recent_thread_cap(spark: SparkSession, tables_dir: str, max_threads: int = 500_000) -> DataFrame:
    """Stored messages of the most recently active threads, with the thread's rank."""
    rows = selection.cap_threads(emails(spark, tables_dir), max_threads)
    return rows.select("msg_id", "thread_id", "thread_rank")


# Reports.


def message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored messages."""
    return reports.message_count(emails(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages per UTC day."""
    return reports.daily_counts(emails(spark, tables_dir))


def weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages per ISO week of the UTC time."""
    return reports.weekly_counts(emails(spark, tables_dir))


def daily_counts_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages per UTC day and sender domain."""
    return reports.daily_counts_by_domain(emails(spark, tables_dir))


def from_to_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per sender and recipient-list combination."""
    return reports.from_to_stats(emails(spark, tables_dir))


def sender_activity_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: latest and earliest time and subjects."""
    return reports.sender_activity_bounds(emails(spark, tables_dir))


def domain_activity_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender domain: latest and earliest time and subjects."""
    return reports.domain_activity_bounds(emails(spark, tables_dir))


def sender_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sender report."""
    return reports.sender_stats(emails(spark, tables_dir))


def sender_domain_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sender-domain report."""
    return reports.sender_domain_stats(emails(spark, tables_dir))


def sender_host_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sender-host report."""
    return reports.sender_host_stats(emails(spark, tables_dir))


def delivered_to_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-delivery-address report."""
    return reports.delivered_to_stats(emails(spark, tables_dir))


def reply_to_domain_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-reply-to-domain report."""
    return reports.reply_to_domain_stats(emails(spark, tables_dir))


def recipient_domain_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-recipient-domain report."""
    return reports.recipient_domain_stats(emails(spark, tables_dir))


def thread_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-thread activity report."""
    return reports.thread_activity(emails(spark, tables_dir))


def recent_sender_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders active in the 180 days before the as-of time (2026-11-01 UTC)."""
    return reports.recent_sender_stats(emails(spark, tables_dir))


def recent_sender_domain_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender domains active in the 180 days before the as-of time (2026-11-01 UTC)."""
    return reports.recent_sender_domain_stats(emails(spark, tables_dir))


def dormant_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders without mail since the 180-day cutoff."""
    return reports.dormant_senders(emails(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 leading senders."""
    return reports.top_senders(emails(spark, tables_dir), 20)


def top_sender_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 leading sender domains."""
    return reports.top_sender_domains(emails(spark, tables_dir), 20)


def messages_with_sender_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored message with its sender's overall latest and earliest time."""
    return reports.messages_with_sender_activity(emails(spark, tables_dir))


def approx_sender_domain_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender domain: exact messages, estimated distinct senders."""
    return reports.approx_sender_domain_stats(emails(spark, tables_dir))


def approx_top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 senders with the most messages."""
    return reports.approx_top_senders(emails(spark, tables_dir), 20)


def approx_daily_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact messages, estimated distinct senders."""
    return reports.approx_daily_distinct_senders(emails(spark, tables_dir))


def label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, threads and activity per label."""
    return reports.label_stats(emails(spark, tables_dir))


def sender_reply_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages received from each sender versus replies sent."""
    return reports.sender_reply_ratio(emails(spark, tables_dir))


def contact_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address that sent or received mail, with counts and first and last contact."""
    return reports.contact_directory(emails(spark, tables_dir))


def storage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What fills the mailbox, by sender, domain and in all."""
    return reports.storage_report(emails(spark, tables_dir))


def _inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.inbox_dataset(emails(spark, tables_dir), "INBOX")


def inbox_from_to_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair report over the inbox dataset."""
    return reports.from_to_stats(_inbox(spark, tables_dir))


def inbox_sender_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sender report over the inbox dataset."""
    return reports.sender_stats(_inbox(spark, tables_dir))


def inbox_sender_domain_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sender-domain report over the inbox dataset."""
    return reports.sender_domain_stats(_inbox(spark, tables_dir))


def inbox_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per UTC day over the inbox dataset."""
    return reports.daily_counts(_inbox(spark, tables_dir))


# Landed records.


def extract_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven read headers of every landed message record."""
    return flatten.extract_headers(mail_messages(spark, tables_dir))


def flatten_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message record as a stored-table row with its landing time."""
    return flatten.flatten_messages(mail_messages(spark, tables_dir), keep_landed_at=True)


def latest_message_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed version of each message id."""
    return flatten.latest_message_versions(mail_messages(spark, tables_dir))


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records whose headers, time or history id cannot be stored faithfully."""
    return flatten.malformed_messages(mail_messages(spark, tables_dir))


def read_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message of each landed thread record."""
    return flatten.read_threads(mail_threads(spark, tables_dir))


def unpack_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bodies of the successful parts of landed batch responses."""
    return flatten.unpack_batches(batch_responses(spark, tables_dir))


def batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of landed batch responses without a usable message."""
    return flatten.batch_rejects(batch_responses(spark, tables_dir))


def changed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages whose newest landed version has other label text."""
    latest = flatten.latest_message_versions(mail_messages(spark, tables_dir), ["labelIds", "historyId"])
    return sync.changed_labels(latest, emails(spark, tables_dir))


# Listing checks.


def known_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ids already stored."""
    return sync.known_messages(message_listing(spark, tables_dir), emails(spark, tables_dir))


def new_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ids not stored yet."""
    return sync.new_messages(message_listing(spark, tables_dir), emails(spark, tables_dir))


def new_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed threads without any stored message."""
    return sync.new_threads(message_listing(spark, tables_dir), emails(spark, tables_dir))


def known_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored thread ids."""
    return sync.known_threads(emails(spark, tables_dir))


def sync_summary_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known, new, stored and total counts of a message-mode sync."""
    return sync.sync_summary(message_listing(spark, tables_dir), emails(spark, tables_dir), "message")


def sync_summary_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known, new, stored and total counts of a thread-mode sync."""
    return sync.sync_summary(message_listing(spark, tables_dir), emails(spark, tables_dir), "thread")


# Ingest jobs that write a new snapshot.


def message_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync landed messages into a new snapshot of the stored table.

    Also writes the malformed-record report next to the snapshot.
    """
    out = new_output_dir(spark, "message_sync")
    landed_rows = mail_messages(spark, tables_dir)
    flatten.malformed_messages(landed_rows).write.parquet(f"{out}/malformed")
    result = ingest.message_sync(landed_rows, emails(spark, tables_dir))
    return tables.write_snapshot(result, f"{out}/emails")


def inbox_message_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the inbox table from landed messages, apart from the all-mail table."""
    out = new_output_dir(spark, "inbox_message_sync")
    result = ingest.label_threads_messages(mail_messages(spark, tables_dir), "INBOX")
    return tables.write_snapshot(result, f"{out}/inbox_emails")


def thread_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync landed thread records into a new snapshot of the stored table."""
    out = new_output_dir(spark, "thread_sync")
    stored = emails(spark, tables_dir)
    incoming = tables.write_snapshot(ingest.new_thread_rows(mail_threads(spark, tables_dir), stored), f"{out}/incoming")
    return tables.write_snapshot(sync.upsert(stored, incoming), f"{out}/emails")


def inbox_thread_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the inbox table from landed thread records."""
    out = new_output_dir(spark, "inbox_thread_sync")
    result = ingest.new_thread_rows(mail_threads(spark, tables_dir), label="INBOX")
    return tables.write_snapshot(result, f"{out}/inbox_emails")


def resync_inbox(
    spark: SparkSession,
    threads: DataFrame,
    inbox: DataFrame,
    label: str | None = "INBOX",
    subject_word: str | None = None,
    max_threads: int | None = None,
) -> DataFrame:
    """Add new threads that pass the filters to a new snapshot of a stored inbox table.

    Threads with any stored message are skipped whole, so a rerun adds nothing.
    """
    out = new_output_dir(spark, "inbox_resync")
    incoming = ingest.new_thread_rows(threads, inbox, label, subject_word, max_threads)
    incoming = tables.write_snapshot(incoming, f"{out}/incoming")
    return tables.write_snapshot(sync.upsert(inbox, incoming), f"{out}/inbox_emails")


def inbox_resync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync the stored inbox with new inbox threads that mention invoice."""
    inbox = selection.filter_by_label(emails(spark, tables_dir), "INBOX", scope="thread")
    return resync_inbox(spark, mail_threads(spark, tables_dir), inbox, subject_word="invoice")


def batch_response_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync landed batch responses into a new snapshot; rejected parts go to their own output."""
    out = new_output_dir(spark, "batch_response_sync")
    result, rejects = ingest.batch_response_sync(
        batch_responses(spark, tables_dir), emails(spark, tables_dir)
    )
    rejects.write.parquet(f"{out}/rejects")
    return tables.write_snapshot(result, f"{out}/emails")


def ingest_and_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync landed messages, then derive addresses for every row, into a new snapshot."""
    out = new_output_dir(spark, "ingest_and_enrich")
    result = ingest.ingest_and_enrich(mail_messages(spark, tables_dir), emails(spark, tables_dir))
    return tables.write_snapshot(result, f"{out}/emails")


def enrichment_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute every derived address column into a new snapshot."""
    out = new_output_dir(spark, "enrichment_refresh")
    result = enrich.enrich_addresses(emails(spark, tables_dir))
    return tables.write_snapshot(result, f"{out}/emails")


def address_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite derived columns of stored rows from landed versions, into a new snapshot."""
    out = new_output_dir(spark, "address_update")
    result = ingest.address_update(mail_messages(spark, tables_dir), emails(spark, tables_dir))
    return tables.write_snapshot(result, f"{out}/emails")


def upsert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert or replace stored rows by the newest landed version, into a new snapshot."""
    out = new_output_dir(spark, "upsert_messages")
    result = ingest.upsert_messages(mail_messages(spark, tables_dir), emails(spark, tables_dir))
    return tables.write_snapshot(result, f"{out}/emails")


def sync_then_domain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write new landed messages next to the stored ones, then run the domain report on both."""
    out = new_output_dir(spark, "sync_then_domain_report")
    stored = emails(spark, tables_dir)
    added = tables.write_snapshot(ingest.append_new_messages(mail_messages(spark, tables_dir), stored), f"{out}/new_emails")
    return reports.sender_domain_stats(stored.unionByName(added))


def mailbox_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync and enrich the table, write its six reports as CSV, and return all their rows."""
    out = new_output_dir(spark, "mailbox_report_run")
    result = ingest.ingest_and_enrich(mail_messages(spark, tables_dir), emails(spark, tables_dir))
    found = reports.mailbox_reports(tables.write_snapshot(result, f"{out}/emails"))
    for name, report in found.items():
        found[name] = tables.write_ordered(report, f"{out}/{name}-rows")
        tables.write_csv(found[name], f"{out}/{name}")
    return reports.report_overview(found)


def append_messages_to_table(spark: SparkSession, landed_path: str, table_path_: str) -> DataFrame:
    """Append landed messages not yet stored to the table folder at ``table_path_``.

    Only new files are written; a rerun with the same input finds every id
    stored and adds nothing. Returns the table read back.
    """
    stored = tables.load_emails(spark, table_path_)
    new_rows = ingest.append_new_messages(landed.read_messages(spark, landed_path), stored)
    tables.append_rows(new_rows, table_path_)
    return tables.load_emails(spark, table_path_)


# The complete archive: every message from whatever source it came.


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.message_versions(
        mail_messages(spark, tables_dir), mail_threads(spark, tables_dir), batch_responses(spark, tables_dir), emails(spark, tables_dir)
    )


def consolidate(spark: SparkSession, messages: DataFrame, threads: DataFrame, batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge stored and landed messages into a new snapshot; rejected batch parts go to their own output.

    With that snapshot as ``stored``, a second run gives the same rows again.
    """
    out = new_output_dir(spark, "archive_consolidation")
    flatten.batch_rejects(batches).write.parquet(f"{out}/rejects")
    newest = archive.newest_versions(archive.message_versions(messages, threads, batches, stored))
    return tables.write_snapshot(enrich.enrich_addresses(newest), f"{out}/emails")


def archive_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every message ever stored or landed, with addresses."""
    return consolidate(
        spark, mail_messages(spark, tables_dir), mail_threads(spark, tables_dir), batch_responses(spark, tables_dir), emails(spark, tables_dir)
    )


def sync_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next sync should do about each known id; ids to fetch also go, in batches, to their own table."""
    out = new_output_dir(spark, "sync_audit")
    found = tables.write_snapshot(archive.sync_status(message_listing(spark, tables_dir), _versions(spark, tables_dir)), f"{out}/status")
    fetch = tables.write_snapshot(archive.fetch_batches(found), f"{out}/fetch")
    columns = ["msg_id", "is_listed", "is_landed", "is_stored", "status"]
    settled = found.where("status != 'fetch'").select(*columns)
    wanted = fetch.select("msg_id", F.lit(True).alias("is_listed"), F.lit(False).alias("is_landed"), F.lit(False).alias("is_stored"), F.lit("fetch").alias("status"), "page_no", "batch_no")
    return wanted.unionByName(settled, allowMissingColumns=True)


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each message's labels changed over its stored and landed versions."""
    return archive.label_history(_versions(spark, tables_dir))


def open_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads of the complete archive that wait for an answer."""
    columns = ["msg_id", "thread_id", "label_ids", "raw_from", "raw_to", "raw_cc", "raw_bcc", "date_ts", "raw_subject"]
    newest = archive.newest_versions(_versions(spark, tables_dir).select(*columns, "newness"))
    rows = enrich.with_addresses(newest, ["from", "to", "cc", "bcc"]).drop("raw_from", "raw_to", "raw_cc", "raw_bcc")
    return archive.open_conversations(tables.write_snapshot(rows, f"{new_output_dir(spark, 'open_conversations')}/archive"))


def subscription_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newsletters and lists that still land, how much stays unread, and where to unsubscribe."""
    return archive.subscriptions(mail_messages(spark, tables_dir), mail_threads(spark, tables_dir), batch_responses(spark, tables_dir))


# Exports.

ADDRESS_LIST_COLUMNS = [
    "MSG_ID",
    "THREAD_ID",
    *[
        name
        for role in ("from", "to", "cc", "bcc", "reply_to", "delivered_to")
        for name in (role, f"{role}_host", f"{role}_2ld")
    ],
    "DATE",
    "SUBJECT",
    "SIZE_EST",
]


def address_list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the address list as CSV and return the files read back."""
    out = new_output_dir(spark, "address_list_export")
    tables.write_csv(enrich.address_list(emails(spark, tables_dir)), f"{out}/address_list")
    return tables.read_csv(spark, f"{out}/address_list", ADDRESS_LIST_COLUMNS)


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sender-domain report as CSV in report order and read it back in file order.

    The sorted report is written by many tasks, one ordered part file each,
    so no single task carries the whole report.
    """
    out = new_output_dir(spark, "report_csv_export")
    report = reports.sender_domain_stats(emails(spark, tables_dir))
    tables.write_csv(report, f"{out}/sender_domain_stats")
    return tables.read_csv(spark, f"{out}/sender_domain_stats", REPORT_COLUMNS, in_file_order=True)
