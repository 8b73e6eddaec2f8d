"""Resumable streaming sync of landed records into the stored table.

Landed files are read as a file stream with a declared schema and drained
with ``trigger(availableNow=True)``; the checkpoint lets a stopped job resume
where it left off. No watermark is used: mail can land years after its own
time and must still be stored.

Each micro-batch keeps the newest version per id, drops ids the table
already holds, derives addresses and appends new files to the table. The
anti join against the table makes a replayed micro-batch add nothing, so
appends are idempotent across retries and restarts. Stream state stays
empty: the table itself is the record of what has been stored. Only its ids
are read, once per micro-batch, and micro-batches are sized by bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators.flatten import latest_batch_versions, latest_message_versions, split_batches
from inboxlens.plans.ingest import enriched_rows
from inboxlens.schemas import BATCH_RESPONSE, LANDED_MESSAGE, REJECT
from inboxlens.sources.landed import stream_records
from inboxlens.sources.tables import append_rows, load_emails


def stored_ids_among(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored ``msg_id`` values that occur in ``ids`` (a single ``id`` column)."""
    return stored.select("msg_id").join(ids.select(F.col("id").alias("msg_id")), "msg_id", "left_semi")


def _new_rows(spark: SparkSession, chosen: DataFrame, ids: DataFrame, table_path: str) -> DataFrame:
    stored = load_emails(spark, table_path)
    known = stored_ids_among(stored, ids)
    fresh = chosen.join(known.select(F.col("msg_id").alias("id")), "id", "left_anti")
    return enriched_rows(fresh)


def _run(stream_writer, checkpoint_path: str) -> None:
    query = (
        stream_writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sync_message_stream(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Drain landed message files into the table at ``table_path``, then stop."""
    stream = stream_records(spark, landing_path, LANDED_MESSAGE, fmt, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        # The landed files are read twice, the first time only their ids: cheaper than to cache whole records.
        chosen = latest_message_versions(batch)
        append_rows(_new_rows(spark, chosen, batch.select("id"), table_path), table_path)

    _run(stream.writeStream.foreachBatch(store), checkpoint_path)


def sync_batch_response_stream(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    rejects_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Drain landed batch responses into the table; rejected parts go to ``rejects_path``.

    Rejects of micro-batch ``n`` are written to ``epoch=n`` in overwrite
    mode, so a replayed micro-batch rewrites the same parts instead of adding
    them twice.
    """
    stream = stream_records(spark, landing_path, BATCH_RESPONSE, fmt, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        # One task reads a landed file's row group, which may hold every response: spread them before they are unpacked.
        batch = batch.repartition("batch_id").persist()
        try:
            bodies, rejects = split_batches(batch)
            rejects.write.mode("overwrite").parquet(f"{rejects_path}/epoch={batch_id}")
            chosen = latest_batch_versions(bodies)
            append_rows(_new_rows(spark, chosen, chosen.select("id"), table_path), table_path)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(store), checkpoint_path)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """All rejected parts written by ``sync_batch_response_stream``."""
    return spark.read.schema(REJECT).parquet(rejects_path).select(*REJECT.fieldNames())
