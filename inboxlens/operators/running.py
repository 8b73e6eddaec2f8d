"""Running totals and ranks over a whole table, without one task that sorts it all."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.session import new_output_dir


def with_running_sums(rows: DataFrame, order: Sequence[Column], sums: Mapping[str, Column]) -> DataFrame:
    """Add, under each name, the sum of a column over this row and all before it in ``order``.

    Rows are dealt by ranges of ``order`` and saved, so that ranges stay as they are; each range
    then adds its own running sum to the totals of earlier ranges. ``order`` should tell rows
    apart: rows that are equal in it fall into one range. A sum of ``F.lit(1)`` is a rank.
    """
    spark = rows.sparkSession
    folder = new_output_dir(spark, "running-sums")
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    dealt = spark.read.parquet(folder)
    totals = dealt.groupBy("_range").agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = totals.select("_range", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = dealt.join(F.broadcast(before), "_range")
    return joined.select(*rows.columns, *((F.col(f"_before_{name}") + F.sum(value).over(within)).alias(name) for name, value in sums.items()))
