"""Joining rows back to a per-key summary when some keys are hot.

A sender, domain or thread may hold a large share of all rows. Joining its
rows to its one summary row on the key alone would send all of them to one
task. Here keys with more than ``rows_per_split`` rows are split: their rows
get a salt in ``0 .. s-1`` (by a hash of a row id) and their summary row is
repeated once per salt, so each split joins in its own task. Cold keys keep
salt 0 and are not repeated.

The list of hot keys has at most ``total_rows / rows_per_split`` entries. How
it is joined is the planner's choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SPLIT = 2_000_000


def hot_keys(counts: DataFrame, key: str, count_col: str, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Keys with more than ``rows_per_split`` rows and the number of splits each needs."""
    splits = F.ceil(F.col(count_col) / F.lit(rows_per_split)).cast("int")
    return counts.where(F.col(count_col) > rows_per_split).select(key, splits.alias("_splits"))


def join_key_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: str,
    row_id: str,
    count_col: str,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Left-join ``rows`` to ``summary`` (one row per ``key``, with ``count_col``) on ``key``.

    ``row_id`` spreads a hot key's rows over its splits. The result has the
    columns of ``rows`` followed by those of ``summary`` other than ``key``.
    """
    hot = hot_keys(summary, key, count_col, rows_per_split)
    salted_rows = rows.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(F.col(row_id)), F.col("_splits"))
        ),
    ).drop("_splits")
    salted_summary = summary.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1))
    ).drop("_splits")
    joined = salted_rows.join(salted_summary, [key, "_salt"], "left")
    summary_cols = [c for c in summary.columns if c != key]
    return joined.select(*rows.columns, *summary_cols)
