"""The queries restated as DuckDB SQL, used to check the Spark jobs.

Tables are DuckDB views named like the Parquet tables (``emails``,
``message_listing``, ...). The address rule is restated with lists
(split, trim, filter, per-item match), a different formulation from the
regex passes of ``inboxlens.functions.addresses``; subjects at boundary
times use ``row_number`` windows instead of ``min_by``.
"""

from __future__ import annotations

# A valid address: local-part characters, '@', dot-separated host labels.
_VALID = r"[a-zA-Z0-9.!#$%&’*+/=?^_`{|}~-]+@[a-zA-Z0-9-]+(\.[a-zA-Z0-9-]+)*"

# Double-quoted strings (backslash escapes allowed) and parenthesized comments.
_QUOTED_OR_COMMENT = r'(?s)"(?:[^"\\]|\\.)*"|\([^)]*\)'

_ROLES = ("from", "to", "cc", "bcc", "delivered_to", "reply_to")


def _items(raw: str) -> str:
    """List of header items: quotes and comments removed, split, trimmed, reduced to ``<x>``."""
    split = (
        f"list_filter(list_transform(string_split(regexp_replace({raw}, "
        f"'{_QUOTED_OR_COMMENT}', '', 'g'), ','), lambda s: trim(s, ' ')), lambda s: s <> '')"
    )
    return (
        f"list_transform({split}, lambda s: CASE WHEN regexp_full_match(s, '[^:;]*<[^<>]*>') "
        f"THEN regexp_extract(s, '<([^<>]*)>$', 1) ELSE s END)"
    )


def _valid(items: str) -> str:
    return (
        f"(len({items}) > 0 AND list_bool_and(list_transform({items}, "
        f"lambda a: regexp_full_match(a, '{_VALID}'))))"
    )


def _sld(host: str) -> str:
    return (
        f"CASE WHEN regexp_matches({host}, '^([0-9]{{1,3}}\\.){{3}}[0-9]{{1,3}}') THEN {host} "
        f"WHEN len(string_split({host}, '.')) >= 2 THEN string_split({host}, '.')[-2] || '.' "
        f"|| string_split({host}, '.')[-1] ELSE {host} END"
    )


def parsed_emails(roles=_ROLES, source: str = "emails") -> str:
    """A query over ``source`` that recomputes ``<role>_addr/_host/_2ld`` for ``roles``."""
    roles = list(roles)
    item_cols = ", ".join(f"{_items(f'raw_{r}')} AS _items_{r}" for r in roles)
    derived = []
    for r in roles:
        it = f"_items_{r}"
        hosts = f"list_transform({it}, lambda a: lower(string_split(a, '@')[-1]))"
        derived.append(
            f"CASE WHEN {_valid(it)} THEN lower(array_to_string({it}, ',')) ELSE '' END AS {r}_addr"
        )
        derived.append(
            f"CASE WHEN {_valid(it)} THEN array_to_string({hosts}, ',') ELSE '' END AS {r}_host"
        )
        derived.append(
            f"CASE WHEN {_valid(it)} THEN array_to_string(list_transform({hosts}, "
            f"lambda h: {_sld('h')}), ',') ELSE '' END AS {r}_2ld"
        )
    excluded = ", ".join(f"{r}_{p}" for r in roles for p in ("addr", "host", "2ld"))
    items_drop = ", ".join(f"_items_{r}" for r in roles)
    return (
        f"(SELECT * EXCLUDE ({items_drop}), {', '.join(derived)} FROM "
        f"(SELECT * EXCLUDE ({excluded}), {item_cols} FROM {source}))"
    )


def _floor_seconds(ms: str) -> str:
    return f"(({ms}) - ((({ms}) % 1000) + 1000) % 1000) // 1000"


def utc_datetime(ms: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` of the floored second, NULL stays NULL."""
    return f"strftime(make_timestamp({_floor_seconds(ms)} * 1000000), '%Y-%m-%d %H:%M:%S')"


def utc_date(ms: str) -> str:
    """``yyyy-MM-dd`` of the floored second's UTC day."""
    return f"strftime(make_timestamp({_floor_seconds(ms)} * 1000000), '%Y-%m-%d')"


def days_span(hi: str, lo: str) -> str:
    """Elapsed days with two decimals, half up on exact milliseconds."""
    c = f"((({hi}) - ({lo}) + 432000) // 864000)"
    return f"CASE WHEN {hi} IS NOT NULL THEN printf('%d.%02d', {c} // 100, {c} % 100) END"


def _in_label(label_col: str, label: str) -> str:
    return f"list_contains(string_split({label_col}, ','), '{label}')"


def _bounds(source: str, key: str) -> str:
    """Per key: max/min time and subjects at those times (smallest msg_id on ties)."""
    return f"""
    (SELECT {key} AS k, max(date_ts) AS max_date_ts, min(date_ts) AS min_date_ts,
            max(CASE WHEN rl = 1 THEN raw_subject END) AS last_raw_subject,
            max(CASE WHEN rf = 1 THEN raw_subject END) AS first_raw_subject
     FROM (SELECT {key}, date_ts, raw_subject,
                  CASE WHEN date_ts IS NOT NULL THEN row_number() OVER (
                      PARTITION BY {key}, date_ts IS NULL ORDER BY date_ts DESC, msg_id) END AS rl,
                  CASE WHEN date_ts IS NOT NULL THEN row_number() OVER (
                      PARTITION BY {key}, date_ts IS NULL ORDER BY date_ts ASC, msg_id) END AS rf
           FROM {source}) r
     GROUP BY {key})"""


def _activity(b: str = "b") -> str:
    return (
        f"{utc_datetime(f'{b}.max_date_ts')} AS last_email_date, "
        f"{utc_datetime(f'{b}.min_date_ts')} AS first_email_date, "
        f"{days_span(f'{b}.max_date_ts', f'{b}.min_date_ts')} AS days_span, "
        f"{b}.last_raw_subject, {b}.first_raw_subject"
    )


def _keyed_report(source: str, key: str, key_alias: str, counts: str, order: str, having: str = "") -> str:
    return f"""
    WITH src AS (SELECT * FROM {source}),
    c AS (SELECT {key} AS k, {counts} FROM src GROUP BY {key}),
    b AS {_bounds('src', key)}
    SELECT c.* EXCLUDE (k), c.k AS {key_alias}, {_activity('b')}
    FROM c JOIN b ON c.k IS NOT DISTINCT FROM b.k
    {having}
    ORDER BY {order}"""


def _inbox(source: str = "emails") -> str:
    return (
        f"(SELECT * FROM {source} WHERE thread_id IN "
        f"(SELECT thread_id FROM {source} WHERE {_in_label('label_ids', 'INBOX')}))"
    )


_FROM = parsed_emails(["from"])
_SENDER_ORDER = "num_senders DESC NULLS LAST, num_emails DESC NULLS LAST, last_email_date DESC NULLS LAST"

# Recent-activity cutoff: 2026-11-01 00:00:00 UTC minus 180 days, in epoch ms.
_CUTOFF = 1777939200000

ADDRESS_ENRICHMENT_SQL = (
    "SELECT msg_id, "
    + ", ".join(f"{r}_addr, {r}_host, {r}_2ld" for r in _ROLES)
    + f" FROM {parsed_emails()}"
)

ENRICHMENT_REFRESH_SQL = f"SELECT * FROM {parsed_emails()}"

ADDRESS_LIST_SQL = (
    "SELECT msg_id AS MSG_ID, thread_id AS THREAD_ID, "
    + ", ".join(
        f'{r}_addr AS "{r}", {r}_host, {r}_2ld'
        for r in ("from", "to", "cc", "bcc", "reply_to", "delivered_to")
    )
    + f", date_ts AS DATE, '' AS SUBJECT, size_est AS SIZE_EST FROM {parsed_emails()}"
)

INVALID_ADDRESSES_SQL = " UNION ALL ".join(
    f"SELECT msg_id, '{r}' AS role, raw_{r} AS raw_value FROM {parsed_emails([r])} "
    f"WHERE raw_{r} IS NOT NULL AND raw_{r} <> '' AND {r}_addr = ''"
    for r in _ROLES
)

MESSAGE_DATETIMES_SQL = (
    f"SELECT msg_id, date_ts, {utc_date('date_ts')} AS utc_date, "
    f"{utc_datetime('date_ts')} AS utc_datetime FROM emails"
)

INBOX_THREADS_SQL = f"SELECT msg_id, thread_id, label_ids FROM {_inbox()}"

INBOX_MESSAGES_SQL = (
    f"SELECT msg_id, thread_id, label_ids FROM emails WHERE {_in_label('label_ids', 'INBOX')}"
)

SEARCH_THREADS_SQL = (
    "SELECT msg_id, thread_id, raw_subject FROM emails WHERE thread_id IN "
    "(SELECT thread_id FROM emails WHERE lower(raw_subject) LIKE '%invoice%')"
)

SEARCH_INBOX_THREADS_SQL = (
    "SELECT msg_id, thread_id, label_ids, raw_subject FROM emails WHERE thread_id IN "
    f"(SELECT thread_id FROM emails WHERE {_in_label('label_ids', 'INBOX')}) AND thread_id IN "
    "(SELECT thread_id FROM emails WHERE lower(raw_subject) LIKE '%invoice%')"
)

RECENT_THREAD_CAP_SQL = """
    SELECT e.msg_id, e.thread_id, CAST(t.thread_rank AS INTEGER) AS thread_rank
    FROM emails e JOIN (
        SELECT thread_id, row_number() OVER (ORDER BY last_ts DESC NULLS LAST, thread_id) AS thread_rank
        FROM (SELECT thread_id, max(date_ts) AS last_ts FROM emails GROUP BY thread_id)
    ) t USING (thread_id)
    WHERE t.thread_rank <= 500000"""

MESSAGE_COUNT_SQL = "SELECT count(*) AS num_emails FROM emails"

DAILY_COUNTS_SQL = (
    f"SELECT count(*) AS num_emails, {utc_date('date_ts')} AS date FROM emails "
    "GROUP BY date ORDER BY date DESC NULLS LAST"
)

WEEKLY_COUNTS_SQL = (
    f"SELECT count(*) AS num_emails, strftime(date_trunc('week', make_timestamp("
    f"{_floor_seconds('date_ts')} * 1000000)), '%Y-%m-%d') AS week FROM emails "
    "GROUP BY week ORDER BY week DESC NULLS LAST"
)

DAILY_COUNTS_BY_DOMAIN_SQL = (
    f"SELECT {utc_date('date_ts')} AS date, from_2ld, count(*) AS num_emails FROM {_FROM} "
    "GROUP BY date, from_2ld ORDER BY date DESC NULLS LAST, num_emails DESC, from_2ld"
)

_PAIR = "from_addr, from_host, from_2ld, to_addr, to_host, to_2ld"


def _from_to(source: str) -> str:
    return (
        f"SELECT count(msg_id) AS msg_count, max(date_ts) AS max_date_ts, min(date_ts) AS min_date_ts, "
        f"{_PAIR} FROM {parsed_emails(['from', 'to'], source)} GROUP BY {_PAIR} "
        f"ORDER BY msg_count DESC, {_PAIR}"
    )


FROM_TO_STATS_SQL = _from_to("emails")

INBOX_FROM_TO_STATS_SQL = _from_to(_inbox())

SENDER_ACTIVITY_BOUNDS_SQL = (
    f"SELECT k AS email_from, max_date_ts, min_date_ts, last_raw_subject, first_raw_subject "
    f"FROM {_bounds(_FROM, 'from_addr')}"
)

DOMAIN_ACTIVITY_BOUNDS_SQL = (
    f"SELECT k AS from_2ld, max_date_ts, min_date_ts, last_raw_subject, first_raw_subject "
    f"FROM {_bounds(_FROM, 'from_2ld')}"
)


def _sender_stats(source: str) -> str:
    return _keyed_report(
        parsed_emails(["from"], source),
        "from_addr",
        "email_from",
        "count(*) AS num_emails, CAST(1 AS BIGINT) AS num_senders",
        _SENDER_ORDER + ", email_from",
    )


def _sender_domain_stats(source: str) -> str:
    return _keyed_report(
        parsed_emails(["from"], source),
        "from_2ld",
        "from_2ld",
        "count(*) AS num_emails, count(DISTINCT from_addr) AS num_senders",
        _SENDER_ORDER + ", from_2ld",
    )


SENDER_STATS_SQL = _sender_stats("emails")

SENDER_DOMAIN_STATS_SQL = _sender_domain_stats("emails")

INBOX_SENDER_STATS_SQL = _sender_stats(_inbox())

INBOX_SENDER_DOMAIN_STATS_SQL = _sender_domain_stats(_inbox())

SENDER_HOST_STATS_SQL = _keyed_report(
    _FROM,
    "from_host",
    "from_host",
    "count(*) AS num_emails, count(DISTINCT from_addr) AS num_senders",
    _SENDER_ORDER + ", from_host",
)

DELIVERED_TO_STATS_SQL = _keyed_report(
    parsed_emails(["delivered_to"]),
    "delivered_to_addr",
    "delivered_to_addr",
    "count(*) AS num_emails",
    "num_emails DESC, last_email_date DESC NULLS LAST, delivered_to_addr",
)

REPLY_TO_DOMAIN_STATS_SQL = _keyed_report(
    parsed_emails(["reply_to"]),
    "reply_to_2ld",
    "reply_to_2ld",
    "count(*) AS num_emails, count(DISTINCT reply_to_addr) AS num_reply_to",
    "num_reply_to DESC, num_emails DESC, last_email_date DESC NULLS LAST, reply_to_2ld",
)

RECIPIENT_DOMAIN_STATS_SQL = _keyed_report(
    parsed_emails(["to"]),
    "to_2ld",
    "to_2ld",
    "count(*) AS num_emails, count(DISTINCT to_addr) AS num_recipients",
    "num_recipients DESC, num_emails DESC, last_email_date DESC NULLS LAST, to_2ld",
)

THREAD_ACTIVITY_SQL = _keyed_report(
    "emails",
    "thread_id",
    "thread_id",
    "count(*) AS num_emails",
    "num_emails DESC, last_email_date DESC NULLS LAST, thread_id",
)

RECENT_SENDER_STATS_SQL = _keyed_report(
    _FROM,
    "from_addr",
    "email_from",
    f"count(*) FILTER (WHERE date_ts >= {_CUTOFF}) AS num_emails_last_6months",
    "num_emails_last_6months DESC, last_email_date DESC NULLS LAST, email_from",
    "WHERE c.num_emails_last_6months > 0",
)

RECENT_SENDER_DOMAIN_STATS_SQL = _keyed_report(
    _FROM,
    "from_2ld",
    "from_2ld",
    f"count(*) FILTER (WHERE date_ts >= {_CUTOFF}) AS num_emails_last_6months, "
    "count(DISTINCT from_addr) AS num_senders",
    "num_emails_last_6months DESC, last_email_date DESC NULLS LAST, from_2ld",
    "WHERE c.num_emails_last_6months > 0",
)

DORMANT_SENDERS_SQL = f"""
    SELECT from_addr AS email_from, count(*) AS num_emails, {utc_datetime('max(date_ts)')} AS last_email_date
    FROM {_FROM} GROUP BY from_addr
    HAVING count(*) FILTER (WHERE date_ts >= {_CUTOFF}) = 0
    ORDER BY num_emails DESC, email_from"""

TOP_SENDERS_SQL = (
    f"SELECT CAST(row_number() OVER () AS INTEGER) AS rank, * FROM ({SENDER_STATS_SQL} LIMIT 20)"
)

TOP_SENDER_DOMAINS_SQL = (
    f"SELECT CAST(row_number() OVER () AS INTEGER) AS rank, * FROM ({SENDER_DOMAIN_STATS_SQL} LIMIT 20)"
)

MESSAGES_WITH_SENDER_ACTIVITY_SQL = f"""
    SELECT msg_id, from_addr AS email_from, date_ts,
           max(date_ts) OVER (PARTITION BY from_addr) AS max_date_ts,
           min(date_ts) OVER (PARTITION BY from_addr) AS min_date_ts
    FROM {_FROM}"""

INBOX_DAILY_COUNTS_SQL = (
    f"SELECT count(*) AS num_emails, {utc_date('date_ts')} AS date FROM {_inbox()} "
    "GROUP BY date ORDER BY date DESC NULLS LAST"
)

LABEL_STATS_SQL = _keyed_report(
    "(SELECT * FROM (SELECT *, unnest(list_distinct(string_split(label_ids, ','))) AS label FROM emails) "
    "WHERE label <> '')",
    "label",
    "label",
    "count(*) AS num_emails, count(DISTINCT thread_id) AS num_threads",
    "num_emails DESC, last_email_date DESC NULLS LAST, label",
)

KNOWN_MESSAGES_SQL = (
    "SELECT id AS msg_id, min(threadId) AS thread_id FROM message_listing "
    "WHERE id IN (SELECT msg_id FROM emails) GROUP BY id"
)

NEW_MESSAGES_SQL = (
    "SELECT id AS msg_id, min(threadId) AS thread_id FROM message_listing "
    "WHERE id NOT IN (SELECT msg_id FROM emails) GROUP BY id"
)

NEW_THREADS_SQL = (
    "SELECT threadId AS thread_id, count(DISTINCT id) AS listed_messages FROM message_listing "
    "WHERE threadId NOT IN (SELECT thread_id FROM emails WHERE thread_id IS NOT NULL) GROUP BY threadId"
)

KNOWN_THREADS_SQL = "SELECT DISTINCT thread_id FROM emails"

SYNC_SUMMARY_MESSAGES_SQL = """
    WITH l AS (SELECT DISTINCT id FROM message_listing),
    k AS (SELECT count(*) AS known FROM l WHERE id IN (SELECT msg_id FROM emails)),
    s AS (SELECT count(*) AS stored FROM emails)
    SELECT 'message' AS by, k.known, (SELECT count(*) FROM l) - k.known AS new, s.stored,
           s.stored + (SELECT count(*) FROM l) - k.known AS total
    FROM k, s"""

SYNC_SUMMARY_THREADS_SQL = """
    WITH l AS (SELECT DISTINCT threadId AS t FROM message_listing),
    k AS (SELECT count(*) AS known FROM l WHERE t IN (SELECT thread_id FROM emails)),
    s AS (SELECT count(DISTINCT thread_id) AS stored FROM emails)
    SELECT 'thread' AS by, k.known, (SELECT count(*) FROM l) - k.known AS new, s.stored,
           s.stored + (SELECT count(*) FROM l) - k.known AS total
    FROM k, s"""


def _header(name: str) -> str:
    return f"list_filter(payload.headers, lambda h: h.name = '{name}')[1].value"


def _decimal_long(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


EXTRACT_HEADERS_SQL = (
    f"SELECT id, landed_at, {_header('From')} AS h_from, {_header('To')} AS h_to, "
    f"{_header('Cc')} AS h_cc, {_header('Bcc')} AS h_bcc, {_header('Subject')} AS h_subject, "
    f"{_header('Delivered-To')} AS h_delivered_to, {_header('Reply-To')} AS h_reply_to "
    "FROM (SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at) FROM mail_messages)"
)

_FLAT_BASE = (
    "id AS msg_id, threadId AS thread_id, coalesce(array_to_string(labelIds, ','), '') AS label_ids, "
    f"{_header('From')} AS raw_from, {_header('To')} AS raw_to, {_header('Cc')} AS raw_cc, "
    f"{_header('Bcc')} AS raw_bcc, {_header('Delivered-To')} AS raw_delivered_to, "
    f"{_header('Reply-To')} AS raw_reply_to, {_decimal_long('internalDate')} AS date_ts, "
    f"{_header('Subject')} AS raw_subject, sizeEstimate AS size_est, "
    f"{_decimal_long('historyId')} AS history_id, "
    + ", ".join(f"'' AS {r}_{p}" for r in _ROLES for p in ("addr", "host", "2ld"))
)

FLATTEN_MESSAGES_SQL = f"SELECT {_FLAT_BASE}, timezone('UTC', landed_at) AS landed_at FROM mail_messages"

MALFORMED_MESSAGES_SQL = """
    SELECT id, landed_at, reasons FROM (
        SELECT id, timezone('UTC', landed_at) AS landed_at, list_filter([
            CASE WHEN payload.headers IS NULL THEN 'no_headers' END,
            CASE WHEN internalDate IS NULL OR NOT regexp_full_match(internalDate, '-?[0-9]+')
                 THEN 'bad_internal_date' END,
            CASE WHEN historyId IS NULL OR NOT regexp_full_match(historyId, '[0-9]+')
                 THEN 'bad_history_id' END], lambda r: r IS NOT NULL) AS reasons
        FROM mail_messages)
    WHERE len(reasons) > 0"""

BATCH_REJECTS_SQL = """
    SELECT batch_id, CAST(position AS INTEGER) AS position, part.statusCode AS status_code,
           part.statusMessage AS status_message,
           CASE WHEN part.statusCode IS DISTINCT FROM '200' THEN 'status' ELSE 'missing_id' END AS reason
    FROM (SELECT batch_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS part
          FROM batch_responses)
    WHERE part.statusCode IS DISTINCT FROM '200' OR part.body IS NULL OR part.body.id IS NULL"""

# Newest landed version per id: greatest integer history id (NULL lowest), then latest landing.
_LATEST = f"""
    (SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY
            {_decimal_long('historyId')} DESC NULLS LAST, landed_at DESC) AS _rn
        FROM mail_messages) WHERE _rn = 1)"""

CHANGED_MESSAGES_SQL = f"""
    SELECT e.msg_id, e.label_ids AS stored_label_ids,
           coalesce(array_to_string(l.labelIds, ','), '') AS landed_label_ids,
           e.history_id AS stored_history_id, {_decimal_long('l.historyId')} AS landed_history_id
    FROM emails e JOIN {_LATEST} l ON e.msg_id = l.id
    WHERE e.label_ids IS DISTINCT FROM coalesce(array_to_string(l.labelIds, ','), '')"""

# Flattened newest versions of landed ids that are not stored yet.
NEW_MESSAGE_ROWS_SQL = f"(SELECT {_FLAT_BASE} FROM {_LATEST} WHERE id NOT IN (SELECT msg_id FROM emails))"

UPSERT_MESSAGES_SQL = (
    "SELECT * FROM emails WHERE msg_id NOT IN (SELECT id FROM mail_messages) "
    f"UNION ALL SELECT {_FLAT_BASE} FROM {_LATEST}"
)

MESSAGE_SYNC_SQL = f"SELECT * FROM emails UNION ALL SELECT * FROM {parsed_emails(source=NEW_MESSAGE_ROWS_SQL)}"

INGEST_AND_ENRICH_SQL = (
    f"SELECT * FROM {parsed_emails(source='emails')} "
    f"UNION ALL SELECT * FROM {parsed_emails(source=NEW_MESSAGE_ROWS_SQL)}"
)
