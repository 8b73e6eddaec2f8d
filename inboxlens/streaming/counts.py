"""Running distinct-message counts over landed records, as resumable streams.

Each landed record is keyed by a value that is the same in every version of
a message (its UTC day, or its sender). A micro-batch keeps one row per id,
drops ids that earlier micro-batches have counted, and counts the rest per
key. Old mail is never dropped, so every id counted so far is kept, as an
exact distinct count requires. The ids lie in Parquet files and are compared
in one join per micro-batch, which spills to disk and costs far less per row
than looking up each id in a state store.

Micro-batch ``n`` writes its new ids to ``ids/epoch=n`` and their number per
key to ``counts/epoch=n``. It compares with earlier epochs only and overwrites
its own, so a replay rewrites the same rows and a restart neither loses nor
double counts. The current count of a key is the sum over all epochs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.addresses import normalized_addresses
from inboxlens.functions.messages import first_header, json_long
from inboxlens.functions.times import utc_date
from inboxlens.schemas import LANDED_MESSAGE
from inboxlens.sources.landed import stream_records


def message_day(records: DataFrame) -> Column:
    """UTC day of a landed record's internal time, NULL when it is not an integer."""
    return utc_date(json_long(F.col("internalDate")))


def message_sender(records: DataFrame) -> Column:
    """Normalized sender address of a landed record's first ``From`` header."""
    return normalized_addresses(first_header(F.col("payload").getField("headers"), "From"))


def distinct_messages_per_key(records: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Number of distinct message ids per key."""
    return _messages_per_key(_keyed_messages(records, key, key_name), key_name)


def _keyed_messages(records: DataFrame, key: Column, key_name: str) -> DataFrame:
    """One row per message id with its key; copies collapse before the shuffle."""
    return records.select("id", key.alias(key_name)).dropDuplicates(["id"])


def _messages_per_key(messages: DataFrame, key_name: str) -> DataFrame:
    return messages.groupBy(key_name).agg(F.count(F.lit(1)).alias("num_messages"))


def run_distinct_count_stream(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    key_builder: Callable[[DataFrame], Column],
    key_name: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Drain landed message files, updating per-key distinct counts, then stop."""
    stream = stream_records(spark, landing_path, LANDED_MESSAGE, fmt, max_files_per_trigger)

    def count_new(batch: DataFrame, batch_id: int) -> None:
        messages = _keyed_messages(batch, key_builder(batch), key_name)
        if batch_id > 0:
            ids = batch.sparkSession.read.schema("id string, epoch long").parquet(f"{output_path}/ids")
            counted = ids.where(F.col("epoch") < batch_id).select(F.col("id").alias("counted_id"))
            messages = messages.join(counted, F.col("id").eqNullSafe(F.col("counted_id")), "left_anti")
        new = _write_epoch(messages, f"{output_path}/ids", batch_id)
        _write_epoch(_messages_per_key(new, key_name), f"{output_path}/counts", batch_id)

    query = (
        stream.writeStream.foreachBatch(count_new)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_epoch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write the rows of one micro-batch in place of an earlier attempt's, and read them back."""
    epoch = f"{path}/epoch={batch_id}"
    rows.write.mode("overwrite").parquet(epoch)
    return rows.sparkSession.read.schema(rows.schema).parquet(epoch)


def current_counts(spark: SparkSession, output_path: str, key_name: str) -> DataFrame:
    """The current count of every key, from what ``run_distinct_count_stream`` wrote."""
    new = spark.read.parquet(f"{output_path}/counts")
    return new.groupBy(key_name).agg(F.sum("num_messages").alias("num_messages"))
