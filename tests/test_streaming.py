"""Streaming sync and counts across a restart (landed records are made up)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from inboxlens.plans import ingest
from inboxlens.sources.tables import load_emails
from inboxlens.streaming import counts, sync
from made_up_mail import golden_emails, golden_records, landed_messages

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def test_stream_keeps_old_mail_across_restart(spark, scratch_dir):
    table, landing, ckpt = (f"{scratch_dir}/{n}" for n in ("emails", "landing", "ckpt"))
    golden_emails(spark, {"m1", "m3"}).write.parquet(table)
    landed_messages(spark, golden_records({"m7"})).write.mode("append").parquet(landing)
    sync.sync_message_stream(spark, landing, table, ckpt)
    assert load_emails(spark, table).count() == 3
    sync.sync_message_stream(spark, landing, table, ckpt)
    assert load_emails(spark, table).count() == 3
    later = golden_records({"m7", "m2"}, landed_at=T0 + dt.timedelta(days=30))
    landed_messages(spark, later).write.mode("append").parquet(landing)
    sync.sync_message_stream(spark, landing, table, ckpt)
    got = sorted(r.msg_id for r in load_emails(spark, table).collect())
    assert got == ["m1", "m2", "m3", "m7"]


def test_stream_equals_batch(spark, scratch_dir):
    table, landing, ckpt = (f"{scratch_dir}/{n}" for n in ("emails", "landing", "ckpt"))
    stored = golden_emails(spark, {"m1"})
    stored.write.parquet(table)
    records = golden_records()
    for chunk in (records[:3], records[3:6], records[6:] + records[:2]):
        landed_messages(spark, chunk).write.mode("append").parquet(landing)
        sync.sync_message_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    streamed = sorted(map(tuple, load_emails(spark, table).collect()))
    batch = sorted(map(tuple, ingest.message_sync(landed_messages(spark, records), stored).collect()))
    assert streamed == batch


def test_stream_counts_equal_batch_counts(spark, scratch_dir):
    landing, ckpt, out = (f"{scratch_dir}/{n}" for n in ("landing", "ckpt", "out"))
    records = golden_records()
    for chunk in (records[:4], records[4:] + records[:3]):
        landed_messages(spark, chunk).write.mode("append").parquet(landing)
        counts.run_distinct_count_stream(spark, landing, out, ckpt, counts.message_day, "date")
    streamed = sorted(map(tuple, counts.current_counts(spark, out, "date").collect()))
    batch_df = landed_messages(spark, records)
    batch = counts.distinct_messages_per_key(batch_df, counts.message_day(batch_df), "date")
    assert streamed == sorted(map(tuple, batch.collect()))
    assert dict(streamed)["2024-01-01"] == 3


def test_stream_counts_need_no_state_store_and_survive_a_replay(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    records = golden_records()
    landed_messages(spark, records).coalesce(1).write.parquet(landing)
    results = []
    for ckpt in (f"{scratch_dir}/first", f"{scratch_dir}/again"):  # the second run repeats micro-batch 0
        counts.run_distinct_count_stream(spark, landing, out, ckpt, counts.message_day, "date")
        assert not os.path.exists(f"{ckpt}/state")
        results.append(sorted(map(tuple, counts.current_counts(spark, out, "date").collect()), key=repr))
    assert results[0] == results[1]
    assert sum(n for _, n in results[0]) == len({r["id"] if isinstance(r, dict) else r[0] for r in records})


def test_stream_sync_caches_no_records(spark, scratch_dir, monkeypatch):
    table, landing = f"{scratch_dir}/emails", f"{scratch_dir}/landing"
    golden_emails(spark, {"m1"}).write.parquet(table)
    landed_messages(spark, golden_records({"m1", "m2"})).write.parquet(landing)
    cached = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: cached.append(df) or df)
    sync.sync_message_stream(spark, landing, table, f"{scratch_dir}/ckpt")
    assert sorted(r.msg_id for r in load_emails(spark, table).collect()) == ["m1", "m2"]
    assert not cached


def test_batch_responses_of_one_file_are_unpacked_by_many_tasks(spark, scratch_dir):
    table, landing, rejects = (f"{scratch_dir}/{n}" for n in ("emails", "landing", "rejects"))
    golden_emails(spark, {"m1"}).write.parquet(table)
    bodies = landed_messages(spark, golden_records({"m1", "m2"})).drop("landed_at")
    good = F.struct(F.lit("200").alias("statusCode"), F.lit("OK").alias("statusMessage"), F.struct(*bodies.columns).alias("body"))
    bad = F.struct(F.lit("404").alias("statusCode"), F.lit("Not Found").alias("statusMessage"), F.lit(None).alias("body"))
    responses = bodies.crossJoin(spark.range(40).withColumnRenamed("id", "n")).select(
        F.xxhash64("id", "n").alias("batch_id"), F.lit(T0).alias("received_at"), F.lit(1).cast("long").alias("errors"), F.array(good, bad).alias("parts")
    )
    responses.coalesce(1).write.parquet(landing)
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these partitions are tiny
    try:
        sync.sync_batch_response_stream(spark, landing, table, rejects, f"{scratch_dir}/ckpt")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    assert sorted(r.msg_id for r in load_emails(spark, table).collect()) == ["m1", "m2"]
    found = sync.read_rejects(spark, rejects)
    assert found.count() == found.select("batch_id").distinct().count() == responses.count()
    assert found.select(F.input_file_name()).distinct().count() > 1
