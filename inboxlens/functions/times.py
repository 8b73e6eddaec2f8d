"""Time rendering for reports, independent of the session time zone.

Message times are epoch milliseconds. Reports show them as UTC text with the
milliseconds dropped (floor to the second), computed with timestamp-without-
time-zone arithmetic so no session zone or daylight-saving gap can shift them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: The first and last milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ms: Column) -> Column:
    """Floor of ``ms / 1000`` as a long, for negative values too."""
    return F.floor(ms / F.lit(1000))


def utc_timestamp(ms: Column) -> Column:
    """Timestamp without time zone at ``floor(ms / 1000)`` seconds after the epoch.

    NULL for times outside the years 1 to 9999, such as one given in nanoseconds.
    """
    printable = ms.between(FIRST_MS, LAST_MS)
    return F.when(printable, F.timestamp_add("SECOND", epoch_seconds(F.when(printable, ms)), F.expr(_EPOCH_NTZ)))


def utc_datetime(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC; milliseconds are truncated, NULL stays NULL."""
    return utc_timestamp(ms).cast("string")


def utc_date(ms: Column) -> Column:
    """``yyyy-MM-dd`` of the UTC day holding the instant; NULL stays NULL."""
    return utc_timestamp(ms).cast("date").cast("string")


def utc_week(ms: Column) -> Column:
    """``yyyy-MM-dd`` of the Monday starting the ISO week of the UTC day; NULL stays NULL."""
    return F.date_trunc("week", utc_timestamp(ms)).cast("date").cast("string")


def days_span(hi: Column, lo: Column) -> Column:
    """Elapsed days from ``lo`` to ``hi`` as text with two decimals, half up.

    Integer arithmetic on hundredths of a day avoids floating-point rounding,
    so 0.125 days prints as ``0.13``. NULL when either end is NULL or the span
    does not fit a long.
    """
    hundredths = F.floor(F.try_add(F.try_subtract(hi, lo), F.lit(432_000)) / F.lit(864_000)).cast("long")
    return F.when(
        hundredths.isNotNull(),
        F.format_string(
            "%d.%02d", F.floor(hundredths / F.lit(100)).cast("long"), F.pmod(hundredths, F.lit(100))
        ),
    )


def cutoff_ms(as_of: _dt.datetime, days: int = 180) -> int:
    """Epoch milliseconds of ``as_of`` (whole seconds, UTC) minus ``days`` days."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    seconds = int(as_of.timestamp())
    return seconds * 1000 - days * MS_PER_DAY


def is_recent(ms: Column, cutoff: int) -> Column:
    """True at or after the cutoff; there is no upper bound and NULL is not recent."""
    return ms >= F.lit(cutoff)
