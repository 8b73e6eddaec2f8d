"""Exact deduplication with streaming state that never expires.

Documents are reduced to digests, which a stream folds into state on disk: for each digest
the number of rows, the row that stays (largest doc_id) and the file that holds its text.
Where a digest was met before, the full bytes of the texts are compared as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.membership import maybe_in, surely_not_in
from inboxlens.session import new_output_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: str = "text") -> Column:
    """The text with A-Z in lower case and nothing else changed; null is empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(whole) == F.char_length(whole)  # then the fast built-in does the same
    return F.when(ascii_only, F.lower(whole)).otherwise(F.translate(whole, _UPPER, _LOWER))


def _fold(digests: DataFrame, folder: str, key: Column) -> DataFrame:
    """Stream the digest files into state and read it back: key, keep, group_size."""
    spark = digests.sparkSession
    session = spark.newSession()  # so that the caller's settings stay as they are
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    # Each partition's store would otherwise reserve megabytes for logs of a few kilobytes.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    state = f"{folder}/state"
    arriving = session.readStream.schema(digests.schema).option("maxBytesPerTrigger", str(64 << 30)).parquet(f"{folder}/digests")
    groups = arriving.groupBy(key.alias("key")).agg(
        F.max(F.struct("doc_id", "row", "file")).alias("keep"), F.count("*").alias("group_size")
    )
    query = (
        groups.writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", state)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    kept = spark.read.format("statestore").load(state)
    best, size = (F.col("value")[name] for name in kept.schema["value"].dataType.names)
    digest = F.col("key")[kept.schema["key"].dataType.names[0]]
    return kept.select(digest.alias("key"), best.alias("keep"), size.alias("group_size"))


def find_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = lambda sha256: sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, keep_file.

    Texts are equal when identical after lower-casing A-Z. Of equal texts the row with the
    largest doc_id stays, a null id being smallest; of rows that also share the id, one.
    ``digest`` may shorten the SHA-256 that keys the state. Texts that differ under one
    key are told apart by their bytes.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "exact-dedup")
    documents.select(
        "doc_id",
        F.sha2(normalised(), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
        F.input_file_name().alias("file"),
    ).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    key = digest(F.col("text_sha256"))
    state = _fold(digests, folder, key)

    texts = documents.select(normalised().alias("text")).withColumn("key", digest(F.sha2("text", 256)))
    hits = maybe_in(texts, "key", state.where("group_size > 1").select("key"))
    different = hits.groupBy("key", "text").agg(F.count("*").alias("rows")).groupBy("key").agg(F.count("*").alias("texts"))
    clashes = different.where("texts > 1").select("key")
    rows = digests.withColumn("key", key)
    if not clashes.isEmpty():
        # SHA-256 of the text itself tells apart what a shorter digest has put together.
        clashes = clashes.withColumn("clash", F.lit(True))
        rows = rows.join(clashes, "key", "left").withColumn("key", F.when(F.col("clash"), F.col("text_sha256")).otherwise(F.col("key")))
        again = rows.where("clash").groupBy("key").agg(
            F.max(F.struct("doc_id", "row", "file")).alias("keep"), F.count("*").alias("group_size")
        )
        state = state.join(clashes, "key", "left_anti").unionByName(again)
    return rows.join(state, "key").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
        F.col("keep.file").alias("keep_file"),
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """The documents whose text no other kept row has, with their columns unchanged."""
    spark = documents.sparkSession
    folder = new_output_dir(spark, "exact-dedup-kept")
    stay = find_duplicates(documents).where("kept")
    stay.select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"), "group_size").write.parquet(folder)
    stay = spark.read.parquet(folder)
    copied = stay.where("group_size > 1").select("__sha")
    rows = documents.select("doc_id", F.sha2(normalised(), 256).alias("__sha256"), F.struct(*documents.columns).alias("__row"))
    # Only texts that may have copies are shuffled; all others stay where they are.
    alone = surely_not_in(rows, "__sha256", copied).select("__row")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__sha256") == F.col("__sha"))
    chosen = maybe_in(rows, "__sha256", copied).join(stay, same).groupBy("doc_id", "__sha256").agg(F.first("__row").alias("__row"))
    return alone.unionByName(chosen.select("__row")).select("__row.*")
