"""The stored ``emails`` table on Parquet: load, snapshot, append, CSV export.

A job never overwrites the files it reads. Changes are written as a new
snapshot folder (the whole merged table) or appended as new files to the
table folder; readers of the old files are unaffected.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens.schemas import EMAILS

# CSV options: RFC 4180 quoting (inner quotes doubled), NULL and '' both empty,
# values written byte for byte without trimming.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def load_emails(spark: SparkSession, path: str) -> DataFrame:
    """The stored table at ``path``; a missing table is empty with the full schema."""
    try:
        return spark.read.schema(EMAILS).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], EMAILS)
        raise


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot folder and return the snapshot read back.

    The folder must not exist yet, so a snapshot never replaces files that
    are being read.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ordered(df: DataFrame, path: str) -> DataFrame:
    """:func:`write_snapshot` of a sorted DataFrame, read back in its order."""
    rows = write_snapshot(df, path).withColumn("_file", F.input_file_name()).withColumn("_line", F.monotonically_increasing_id())
    return rows.orderBy("_file", "_line").select(*df.columns)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` as new Parquet files to the table folder at ``path``."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with one header line.

    Sorted input keeps its order across the part files in name order; with
    ``single_file`` the rows are written by one task into one file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str], in_file_order: bool = False) -> DataFrame:
    """CSV files written by ``write_csv``, every column a string, empty fields as ``''``.

    Each file is read whole by one task (values may hold line breaks). With
    ``in_file_order`` the rows are sorted back into part-file name order and
    line order within each file, which reproduces the order of a sorted
    DataFrame written by many tasks; the sort is distributed like any other.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    if in_file_order:
        df = (
            df.withColumn("_file", F.input_file_name())
            .withColumn("_line", F.monotonically_increasing_id())
            .orderBy("_file", "_line")
        )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
