"""A first, cheap test of set membership that saves shuffling long rows.

The wanted keys set bits in a bitmap of fixed size, which is small enough to broadcast
whatever the number of keys. Rows that pass may still be absent from the set, so an
exact step has to follow; with very many keys the bitmap fills up and lets all rows pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 26  # 8 MB as a bitmap


def _position(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_BITS))


def _marked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows with a boolean __maybe: whether ``key`` may be among the single column of ``wanted``."""
    position = _position(wanted[wanted.columns[0]])
    bitmap = wanted.groupBy(F.bitmap_bucket_number(position).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("__bits")
    )
    at = F.bitmap_bit_position(F.col("__position"))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0
    return (
        rows.withColumn("__position", _position(F.col(key)))
        .join(F.broadcast(bitmap), F.bitmap_bucket_number(F.col("__position")) == F.col("__bucket"), "left")
        .select(*rows.columns, F.coalesce(found, F.lit(False)).alias("__maybe"))
    )


def maybe_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be among the single column of ``wanted``; none that is gets lost."""
    return _marked(rows, key, wanted).where("__maybe").drop("__maybe")


def surely_not_in(rows: DataFrame, key: str, unwanted: DataFrame) -> DataFrame:
    """The rows that :func:`maybe_in` leaves out."""
    return _marked(rows, key, unwanted).where("NOT __maybe").drop("__maybe")


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """8 MB of bits, set where a long of the single column falls, modulo their number."""
    # A power of two, so signed and unsigned keys fall alike; the functions number bits from 1.
    position = F.pmod(keys[keys.columns[0]], F.lit(_BITS)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(position).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")
    )
    bitmap = np.zeros((_BITS // 32768, 4096), np.uint8)
    for row in rows.collect():  # at most 2,048 rows of 4 KB, whatever the number of keys
        bitmap[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()
