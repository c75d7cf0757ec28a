"""Replays of the landing jobs' micro-batch decisions over the captured logs.

Batches are 10-second windows of arrival time (see ``streaming.schedule``).
These reports say, for the ad table job, what the watermark was after each
batch, when each minute partition committed, which rows came late and what a
final flush must publish; and for the device path job, when each hour got its
success marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.decoding import classified_ads, strict_devices, device_messages
from quayside.streaming.schedule import (
    BATCH_ORIGIN, BATCH_SECONDS, assign_batches, commit_schedule, global_watermarks, source_watermarks,
)
from quayside.functions.times import minute_values, utc_wallclock, window_start
from quayside.session import shared_root

MINUTE_PARTITION = ["logday", "h", "m"]
HOUR_PARTITION = ["logday", "h"]
# Partition-commit delays of the two time-partitioned jobs.
MINUTE_COMMIT_DELAY_SECONDS = 60
HOUR_COMMIT_DELAY_SECONDS = 3600


def _floor_start(seconds_col: str, unit: int) -> F.Column:
    s = F.col(seconds_col)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(unit)))


# Columns the replay reports need from each classified ad message.
_REPLAY_COLUMNS = ["source_partition", "source_offset", "kafka_partition", "arrival_time", "fate", "reason",
                   "event_seconds", "event_time", "ad_type", "logday", "h", "m", "batch", "batch_start", "partition_start"]


def _replayed_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ad message, decoded once, narrowed to what the replays need, and checkpointed.

    The reports branch several ways over the same messages; a reliable
    checkpoint in the shared folder keeps them from decoding the payloads
    again for each branch.
    """
    shared_root(spark)
    rows = classified_ads(spark, tables_dir)
    rows = rows.select("*", *minute_values(utc_wallclock(F.col("event_seconds"))))
    rows = assign_batches(rows).withColumn("partition_start", _floor_start("event_seconds", 60))
    return rows.select(*_REPLAY_COLUMNS).checkpoint(eager=True)


def ad_batches(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(every classified ad message with its batch, the list of batches)."""
    msgs = rows if rows is not None else _replayed_ads(spark, tables_dir)
    batches = msgs.select("batch", "batch_start").distinct()
    return msgs, batches


def stored_ads_batched(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> DataFrame:
    msgs = rows if rows is not None else _replayed_ads(spark, tables_dir)
    return msgs.where(F.col("fate") == "stored")


def watermark_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: stored rows and the watermark (5 s behind the slowest delivering partition)."""
    msgs, batches = ad_batches(spark, tables_dir)
    wm = source_watermarks(stored_ads_batched(spark, tables_dir, msgs), batches)
    return wm.select("batch_start", "stored", "watermark")


def global_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: stored rows and the single global watermark (5 s behind the latest event)."""
    msgs, batches = ad_batches(spark, tables_dir)
    wm = global_watermarks(stored_ads_batched(spark, tables_dir, msgs), batches)
    return wm.select("batch_start", "stored", "watermark")


def ad_commit_schedule(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per minute partition of the ad table: first commit batch, commits and row counts."""
    msgs, batches = ad_batches(spark, tables_dir, rows)
    rows = stored_ads_batched(spark, tables_dir, msgs)
    wm = source_watermarks(rows, batches)
    return _schedule(rows, wm, "partition_start", MINUTE_PARTITION, MINUTE_COMMIT_DELAY_SECONDS)


def _schedule(rows: DataFrame, wm: DataFrame, start: str, part_cols: list[str], delay: int) -> DataFrame:
    sched = commit_schedule(rows, wm, part_cols, start, delay)
    return sched.withColumn("first_commit", window_start(F.col("first_batch"), BATCH_ORIGIN, BATCH_SECONDS))


def partition_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each minute partition commits: first commit, number of commits, rows then and in all."""
    s = ad_commit_schedule(spark, tables_dir)
    return s.select(*MINUTE_PARTITION, "first_commit", "commits", "rows_at_first_commit", "rows")


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ad messages delivered after their partition's first commit, with all replay columns."""
    msgs = _replayed_ads(spark, tables_dir)
    rows = stored_ads_batched(spark, tables_dir, msgs)
    s = ad_commit_schedule(spark, tables_dir, msgs).where(F.col("first_batch").isNotNull())
    return rows.join(s.select(*MINUTE_PARTITION, "first_batch", "first_commit"), MINUTE_PARTITION) \
        .where(F.col("batch") > F.col("first_batch"))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ad rows delivered after their partition's first commit; kept, and committed again."""
    return late_messages(spark, tables_dir).select(
        "source_partition", "source_offset", *MINUTE_PARTITION, "batch_start", "first_commit")


def batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: messages, stored, rejected, and minute partitions touched."""
    msgs, _ = ad_batches(spark, tables_dir)
    msgs = msgs.select("batch_start", "fate", "event_seconds")
    parts = msgs.where(F.col("fate") == "stored").select(
        "batch_start", F.floor(F.col("event_seconds") / 60).alias("_minute")).distinct() \
        .groupBy("batch_start").agg(F.count(F.lit(1)).alias("partitions"))
    per = msgs.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("fate") == "stored").alias("stored"),
        F.count_if(F.col("fate") == "rejected").alias("rejected"),
    )
    out = per.join(parts, "batch_start", "left")
    return out.select("batch_start", "messages", "stored", "rejected",
                      F.coalesce(F.col("partitions"), F.lit(0)).cast("bigint").alias("partitions"))


def flush_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute partitions a final flush must commit: stored rows, but no commit by the end of input."""
    s = ad_commit_schedule(spark, tables_dir).where(F.col("first_batch").isNull())
    return s.select(*MINUTE_PARTITION, "rows")


def device_marker_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the device path: rows and the batch of its first success marker."""
    msgs = assign_batches(device_messages(spark, tables_dir))
    batches = msgs.select("batch", "batch_start").distinct()
    rows = assign_batches(strict_devices(spark, tables_dir)).withColumn(
        "partition_start", _floor_start("event_seconds", 3600))
    wm = source_watermarks(rows, batches)
    return _schedule(rows, wm, "partition_start", HOUR_PARTITION, HOUR_COMMIT_DELAY_SECONDS)


def success_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the device path: rows, and the batch after which its _SUCCESS marker is written."""
    s = device_marker_schedule(spark, tables_dir)
    return s.select(*HOUR_PARTITION, "rows", F.col("first_commit").alias("first_marker"))


def commit_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute partition: seconds from its start to its first registration, to tune the commit delay.

    NULL for partitions that only a final flush publishes.  Together with the
    lateness profile it shows what a shorter or longer delay would trade:
    earlier visibility against more re-commits for late rows.
    """
    msgs = _replayed_ads(spark, tables_dir)
    starts = stored_ads_batched(spark, tables_dir, msgs).groupBy(*MINUTE_PARTITION).agg(
        F.min("partition_start").alias("partition_start"))
    s = ad_commit_schedule(spark, tables_dir, msgs).join(starts, MINUTE_PARTITION)
    lag = (F.unix_seconds(F.col("first_commit")) - F.unix_seconds(F.col("partition_start"))).cast("double")
    return s.select(*MINUTE_PARTITION, "partition_start", "first_commit", lag.alias("commit_lag_seconds"),
                    "commits", "rows")


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second batch and reason: how many ad messages the table job rejected."""
    rows = _replayed_ads(spark, tables_dir).where(F.col("fate") == "rejected")
    return rows.groupBy("batch_start", "reason").agg(F.count(F.lit(1)).alias("rejected"))
