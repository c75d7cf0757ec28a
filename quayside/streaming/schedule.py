"""Micro-batch schedules: watermarks and partition commits, computed declaratively.

A streaming job decides, after each micro-batch, which partitions are ready to
publish.  This module states the same decisions over a whole replay at once,
given each stored row's batch, so that they can be audited (which partition
committed when, which rows came late) and so that the incremental sink and
the replay can be checked against each other.

Rows are only ever grouped by a key.  Prefix scans over the one-row-per-batch
tables run per chunk of a day's batches, and only a one-row-per-chunk (per day)
table is ever ordered as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import window_index, window_start

# Replays cut the message log into batches of this many seconds of arrival
# time, counted from this origin; windows without messages form no batch.
BATCH_ORIGIN = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
BATCH_SECONDS = 10
# The watermark trails event time by this much.
WATERMARK_LAG_SECONDS = 5


def assign_batches(rows: DataFrame, arrival: str = "arrival_time", origin: dt.datetime = BATCH_ORIGIN,
                   seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch`` (window index) and ``batch_start`` from the arrival time."""
    idx = window_index(F.col(arrival), origin, seconds)
    return rows.withColumn("batch", idx).withColumn("batch_start", window_start(F.col("batch"), origin, seconds))


# Prefix scans over per-batch tables run in chunks of this many batches (one
# day of 10-second batches); only a one-row-per-chunk table is ordered whole.
SCAN_CHUNK_BATCHES = 8640
SCAN_CHUNK_SECONDS = 86400


def running_max(table: DataFrame, order: str, value: str, out: str, inclusive: bool = True) -> DataFrame:
    """Prefix maximum of ``value`` in ``order`` (an integer batch index), scanned in two levels.

    Each chunk of consecutive batches runs its own window; the maxima of the
    earlier chunks come from a one-row-per-chunk table and are merged in.
    """
    chunked = table.withColumn("_chunk", F.floor(F.col(order) / F.lit(SCAN_CHUNK_BATCHES)))
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    local = F.max(value).over(Window.partitionBy("_chunk").orderBy(order).rowsBetween(*frame))
    per_chunk = chunked.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = per_chunk.select(
        "_chunk",
        F.max("_chunk_max").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    # One row per chunk of batches: bounded by the stream's time span in days.
    scanned = chunked.withColumn("_local", local).join(F.broadcast(earlier), "_chunk", "left")
    return scanned.withColumn(out, F.greatest(F.col("_local"), F.col("_before"))) \
        .drop("_chunk", "_local", "_before")


def source_watermarks(stored: DataFrame, batches: DataFrame, source: str = "kafka_partition",
                      event: str = "event_time", lag_seconds: int = WATERMARK_LAG_SECONDS) -> DataFrame:
    """Watermark after each batch: least per-source maximum event time, minus the lag, never falling.

    Only sources that have delivered a stored row count, so an idle or new
    partition does not hold the watermark back.  ``batches`` lists every batch
    (``batch``, ``batch_start``); the result adds ``stored`` and ``watermark``.
    """
    per = stored.groupBy(source, "batch").agg(F.max(event).alias("_m"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(source).orderBy("batch")
    per = per.withColumn("_M", F.max("_m").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_next", F.lead("batch").over(w))
    last = batches.agg(F.max("batch")).first()[0]
    if last is None:
        return batches.select("batch", "batch_start", F.lit(0).cast("bigint").alias("stored"),
                              F.lit(None).cast("timestamp").alias("watermark"))
    # Each source's running maximum holds from its delivering batch up to its next one.
    until = F.coalesce(F.col("_next") - 1, F.lit(last))
    grid = per.select(source, "_M", F.explode(F.sequence(F.col("batch"), F.greatest(until, F.col("batch")))).alias("batch"))
    least = grid.groupBy("batch").agg(F.min("_M").alias("_least"))
    counts = per.groupBy("batch").agg(F.sum("_n").alias("_stored"))
    table = batches.join(least, "batch", "left").join(counts, "batch", "left")
    table = table.withColumn("_cand", F.col("_least") - F.expr(f"INTERVAL {lag_seconds} SECONDS"))
    table = running_max(table, "batch", "_cand", "watermark")
    return table.select("batch", "batch_start", F.coalesce(F.col("_stored"), F.lit(0)).cast("bigint").alias("stored"),
                        "watermark")


def global_watermarks(stored: DataFrame, batches: DataFrame, event: str = "event_time",
                      lag_seconds: int = WATERMARK_LAG_SECONDS) -> DataFrame:
    """Watermark after each batch: greatest event time so far, minus the lag."""
    per = stored.groupBy("batch").agg(F.max(event).alias("_m"), F.count(F.lit(1)).alias("_stored"))
    table = batches.join(per, "batch", "left")
    table = table.withColumn("_cand", F.col("_m") - F.expr(f"INTERVAL {lag_seconds} SECONDS"))
    table = running_max(table, "batch", "_cand", "watermark")
    return table.select("batch", "batch_start", F.coalesce(F.col("_stored"), F.lit(0)).cast("bigint").alias("stored"),
                        "watermark")


def first_batch_above(thresholds: DataFrame, watermarks: DataFrame, key: list[str], value: str) -> DataFrame:
    """Per threshold row: the first batch whose watermark is strictly above ``value`` (``_above``).

    The watermark never falls, so this is an as-of lookup: thresholds and
    watermark points are merged in value order and each threshold takes the
    next point.  At equal values the point sorts first and so does not count.
    """
    points = watermarks.where(F.col("watermark").isNotNull()).select(
        F.col("watermark").alias("_v"), F.lit(0).alias("_kind"), F.col("batch").alias("_b"),
        *[F.lit(None).cast(thresholds.schema[k].dataType).alias(k) for k in key],
    )
    probes = thresholds.select(F.col(value).alias("_v"), F.lit(1).alias("_kind"),
                               F.lit(None).cast("bigint").alias("_b"), *key)
    merged = points.unionByName(probes).withColumn(
        "_chunk", F.floor(F.unix_seconds(F.col("_v")) / F.lit(SCAN_CHUNK_SECONDS)))
    # Within a chunk (one day of values), walk the rows in descending order with
    # a running frame: the last point seen before a threshold is the smallest
    # value above it, earliest batch first.
    w = Window.partitionBy("_chunk").orderBy(F.col("_v").desc(), F.col("_kind").desc(), F.col("_b").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumn("_local", F.last("_b", ignorenulls=True).over(w))
    # Thresholds with no point above them in their own chunk take the first
    # point of the nearest later chunk, from a one-row-per-chunk table.
    chunks = merged.groupBy("_chunk").agg(
        F.min(F.when(F.col("_kind") == 0, F.struct(F.col("_v"), F.col("_b")))).alias("_first"))
    later = chunks.select("_chunk", F.last(F.col("_first._b"), ignorenulls=True).over(
        Window.orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("_next"))
    probes_out = merged.where(F.col("_kind") == 1).join(F.broadcast(later), "_chunk", "left")
    return probes_out.select(*key, F.coalesce(F.col("_local"), F.col("_next")).alias("_above"))


def commit_schedule(rows: DataFrame, watermarks: DataFrame, part_cols: list[str], start: str,
                    delay_seconds: int) -> DataFrame:
    """When each output partition commits.

    A partition with start ``S`` commits at the end of batch ``b`` when the
    watermark after ``b`` exceeds ``S + delay`` and either it has rows delivered
    in or before ``b`` and has not committed yet, or ``b`` delivers new rows to
    it after an earlier commit.  Returns one row per partition with
    ``start`` names the column holding the partition's start instant.
    ``first_batch`` (NULL if it never commits), ``commits``,
    ``rows_at_first_commit`` and ``rows``.
    """
    per = rows.groupBy(*part_cols, "batch").agg(F.count(F.lit(1)).alias("_n"), F.min(start).alias("_start"))
    parts = per.groupBy(*part_cols).agg(F.min("batch").alias("_first_delivery"), F.sum("_n").alias("rows"),
                                        F.min("_start").alias("_start"))
    parts = parts.withColumn("_ready_at", F.col("_start") + F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    above = first_batch_above(parts.where(F.col("_ready_at").isNotNull()), watermarks, part_cols, "_ready_at")
    parts = parts.join(above, part_cols, "left")
    parts = parts.withColumn("first_batch", F.when(F.col("_above").isNotNull(),
                                                   F.greatest(F.col("_above"), F.col("_first_delivery"))))
    joined = per.join(parts.select(*part_cols, "first_batch"), part_cols)
    after = joined.groupBy(*part_cols).agg(
        F.count_if(F.col("batch") > F.col("first_batch")).alias("_later"),
        F.sum(F.when(F.col("batch") <= F.col("first_batch"), F.col("_n"))).alias("rows_at_first_commit"),
    )
    out = parts.join(after, part_cols)
    commits = F.when(F.col("first_batch").isNotNull(), F.col("_later") + 1).otherwise(F.lit(0))
    return out.select(*part_cols, "first_batch", commits.cast("bigint").alias("commits"),
                      F.when(F.col("first_batch").isNotNull(), F.col("rows_at_first_commit")).cast("bigint")
                      .alias("rows_at_first_commit"),
                      F.col("rows").cast("bigint").alias("rows"))
