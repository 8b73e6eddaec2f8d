"""Column builders over nested message records.

Header lookups use ``array_position`` on the header names, which keeps the
lookup inside generated code instead of an interpreted lambda.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal integer text: an optional minus sign and one or more ASCII digits.
DECIMAL_INTEGER = r"^-?[0-9]+\z"

# Unsigned decimal digits, the only form a history id may take.
DIGITS = r"^[0-9]+\z"


def first_header(headers: Column, name: str) -> Column:
    """Value of the first header whose name equals ``name`` exactly, else NULL.

    Matching is case-sensitive and later headers with the same name are
    ignored. A NULL header list gives NULL.
    """
    position = F.array_position(headers.getField("name"), F.lit(name)).cast("int")
    return F.when(position > 0, F.element_at(headers.getField("value"), position))


def join_labels(labels: Column) -> Column:
    """Labels joined by ``,`` in list order; ``''`` when absent or empty."""
    return F.concat_ws(",", labels)


def json_long(text: Column) -> Column:
    """Decimal integer text as a long; NULL when absent, not an integer or too large."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("long"))


def has_label(label_text: Column, label: str) -> Column:
    """True when an item of comma-joined label text equals ``label`` exactly."""
    if label == "":
        return F.lit(False)
    return F.array_contains(F.split(label_text, ","), F.lit(label))


def list_has_label(labels: Column, label: str) -> Column:
    """True when a label array holds ``label`` exactly; NULL arrays hold nothing."""
    return F.coalesce(F.array_contains(labels, F.lit(label)), F.lit(False))
