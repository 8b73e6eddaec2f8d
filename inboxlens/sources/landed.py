"""Readers for landed mail records, always with a declared schema.

Landed records arrive as JSON (the API's own shape) or as Parquet written by
a landing job; both are read with the schemas in ``inboxlens.schemas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inboxlens import schemas


def read_records(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read landed records of ``schema`` from ``path`` in ``fmt`` (parquet or json)."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed message records with their landing time."""
    return read_records(spark, path, schemas.LANDED_MESSAGE, fmt)


def read_thread_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed thread records: thread id, history id, messages and landing time."""
    return read_records(spark, path, schemas.LANDED_THREAD, fmt)


def read_batch_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed batch fetch responses: one row per batch with its parts."""
    return read_records(spark, path, schemas.BATCH_RESPONSE, fmt)


def read_listing(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A message id listing, newest first."""
    return read_records(spark, path, schemas.MESSAGE_LISTING, fmt)


def stream_records(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A stream of landed files in micro-batches of about 64 GB, or of ``max_files`` files where that is given.

    Sized by bytes, the number of micro-batches follows the data that landed, not how many files hold it.
    """
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", 64 << 30)
    return spark.readStream.schema(schema).option(limit[0], str(limit[1])).format(fmt).load(path)
