"""Address enrichment of stored rows: the 18 derived address columns.

Enrichment is a narrow projection (no shuffle, no Python worker): each role's
normalized address text is computed once and its host and second-level domain
are derived from it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.addresses import address_hosts, normalized_addresses, second_level_domains
from inboxlens.schemas import DERIVED_COLUMNS, EMAIL_COLUMNS, EXPORT_ROLES, ROLES


def with_addresses(emails: DataFrame, roles: Iterable[str] = ROLES) -> DataFrame:
    """Replace ``<role>_addr``, ``<role>_host`` and ``<role>_2ld`` for ``roles``.

    Values come from ``raw_<role>``; whatever was stored in the derived columns
    is ignored. Other columns keep their place and content. Idempotent.
    """
    roles = list(roles)
    addrs = {f"{r}_addr": normalized_addresses(F.col(f"raw_{r}")) for r in roles}
    step = emails.withColumns(addrs)
    hosts = {f"{r}_host": address_hosts(F.col(f"{r}_addr")) for r in roles}
    step = step.withColumns(hosts)
    slds = {f"{r}_2ld": second_level_domains(F.col(f"{r}_host")) for r in roles}
    return step.withColumns(slds)


def enrich_addresses(emails: DataFrame) -> DataFrame:
    """All 31 stored columns with every derived address column recomputed."""
    return with_addresses(emails).select(*EMAIL_COLUMNS)


def address_enrichment(emails: DataFrame) -> DataFrame:
    """``msg_id`` and the 18 derived address columns of every stored row."""
    return with_addresses(emails).select("msg_id", *DERIVED_COLUMNS)


def address_list(emails: DataFrame) -> DataFrame:
    """The 23-column address list: ids, derived addresses, time, blank subject, size.

    Roles run from, to, cc, bcc, reply_to, delivered_to; the subject is always
    ``''`` and ``DATE`` is the message time in epoch milliseconds.
    """
    enriched = with_addresses(emails)
    cols = [F.col("msg_id").alias("MSG_ID"), F.col("thread_id").alias("THREAD_ID")]
    for role in EXPORT_ROLES:
        cols += [
            F.col(f"{role}_addr").alias(role),
            F.col(f"{role}_host").alias(f"{role}_host"),
            F.col(f"{role}_2ld").alias(f"{role}_2ld"),
        ]
    cols += [
        F.col("date_ts").alias("DATE"),
        F.lit("").alias("SUBJECT"),
        F.col("size_est").alias("SIZE_EST"),
    ]
    return enriched.select(*cols)


def invalid_addresses(emails: DataFrame) -> DataFrame:
    """Present address headers that yield no valid address, one row per message and role.

    Covers unparseable text, group syntax and headers emptied by a single
    invalid address. Headers of only spaces count as present.
    """
    raw_roles = emails.select(
        "msg_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("role"), F.col(f"raw_{r}").alias("raw_value"))
                    for r in ROLES
                ]
            )
        ).alias("h"),
    ).select("msg_id", "h.role", "h.raw_value")
    present = raw_roles.where(F.col("raw_value").isNotNull() & (F.col("raw_value") != ""))
    return present.where(normalized_addresses(F.col("raw_value")) == "")


def update_addresses(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Overwrite the derived columns of stored rows that have a parsed row.

    ``parsed`` holds ``msg_id`` and the 18 derived columns (one row per id).
    Other stored columns stay; parsed ids that are not stored add nothing.
    """
    updates = parsed.select(
        "msg_id", F.lit(True).alias("_parsed"), *[F.col(c).alias(f"_new_{c}") for c in DERIVED_COLUMNS]
    )
    joined = stored.join(updates, "msg_id", "left")
    cols = []
    for c in EMAIL_COLUMNS:
        if c in DERIVED_COLUMNS:
            cols.append(F.when(F.col("_parsed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
