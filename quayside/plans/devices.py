"""Tables per device, updated by every batch of the device topic: the latest event, and sessions of activity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans.jobs import DEVICE_TOPIC, device_events, run_stream
from quayside.session import run_dir
from quayside.streaming.merged import MergedTable

LATEST_SCHEMA = ("deviceId string, first_ctime bigint, events bigint, latest struct<ctime: bigint, arrival_time: timestamp, "
                 "kafka_partition: int, kafka_offset: bigint, name: string>")
SESSION_SCHEMA = "deviceId string, start_ms bigint, end_ms bigint, events bigint"
# The longest pause within a session.
PAUSE_MS = 30 * 60 * 1000


def latest_rows(events: DataFrame) -> DataFrame:
    """Each event as a row of the latest-event table; events without a device belong to none."""
    latest = F.struct("ctime", "arrival_time", "kafka_partition", "kafka_offset", "name")
    return events.where("deviceId IS NOT NULL").select("deviceId", F.col("ctime").alias("first_ctime"), F.lit(1).cast("bigint").alias("events"),
                                                       latest.alias("latest"))


def merge_latest(rows: DataFrame) -> DataFrame:
    """One row per device.  Of equally late events the one that arrived last counts."""
    return rows.groupBy("deviceId").agg(F.min("first_ctime").alias("first_ctime"), F.sum("events").alias("events"), F.max("latest").alias("latest"))


def session_rows(events: DataFrame) -> DataFrame:
    """Each event as a session of its own."""
    return events.where("deviceId IS NOT NULL").select("deviceId", F.col("ctime").alias("start_ms"), F.col("ctime").alias("end_ms"),
                                                       F.lit(1).cast("bigint").alias("events"))


def merge_sessions(pause_ms: int) -> Callable[[DataFrame], DataFrame]:
    """Join sessions of a device that lie at most ``pause_ms`` apart.

    Sessions that start within the same slot of that length always belong
    together.  They are combined first, so a busy device brings one row per
    slot to the ordered pass, not one per event.
    """
    def merge(rows: DataFrame) -> DataFrame:
        spans = [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events")]
        slot = F.col("start_ms") - F.pmod("start_ms", F.lit(pause_ms))
        slots = rows.groupBy("deviceId", slot.alias("slot")).agg(*spans)
        order = Window.partitionBy("deviceId").orderBy("slot")
        reached = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.col("start_ms") - reached > pause_ms, F.lit(True))
        numbered = slots.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(order))
        return numbered.groupBy("deviceId", "session").agg(*spans).drop("session")
    return merge


def update_device_tables(spark: SparkSession, source: str | DataFrame, checkpoint: str,
                         tables: list[tuple[MergedTable, Callable[[DataFrame], DataFrame]]], *, topic: str = DEVICE_TOPIC,
                         continuous_interval: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Read the device topic, a capture or a live stream, and merge each batch into every table.

    ``tables`` pairs a table with the function that turns events into its rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.persist()
        try:
            for table, rows in tables:
                table.update(rows(events), batch_id)
        finally:
            events.unpersist()

    run_stream(device_events(spark, source, topic, max_files_per_trigger), handle, checkpoint, continuous_interval)


def latest_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, folder, LATEST_SCHEMA, merge_latest)


def read_latest(table: MergedTable) -> DataFrame:
    return table.read().select("deviceId", "latest.name", F.col("latest.ctime").alias("last_ctime"), "first_ctime", "events")


def session_table(spark: SparkSession, folder: str, pause_ms: int = PAUSE_MS) -> MergedTable:
    return MergedTable(spark, folder, SESSION_SCHEMA, merge_sessions(pause_ms))


def read_sessions(table: MergedTable) -> DataFrame:
    return table.read().select("deviceId", F.timestamp_millis("start_ms").alias("session_start"),
                               F.timestamp_millis("end_ms").alias("session_end"), "events")


def device_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: name and time of its latest event, time of its first one, and the number of events."""
    folder = run_dir(spark, "device_latest")
    table = latest_table(spark, f"{folder}/table")
    update_device_tables(spark, f"{tables_dir.rstrip('/')}/device_feed.parquet", f"{folder}/checkpoint", [(table, latest_rows)])
    return read_latest(table)


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each device, parted by pauses of over 30 minutes."""
    folder = run_dir(spark, "device_sessions")
    table = session_table(spark, f"{folder}/table")
    update_device_tables(spark, f"{tables_dir.rstrip('/')}/device_feed.parquet", f"{folder}/checkpoint", [(table, session_rows)])
    return read_sessions(table)


# The same tables as DuckDB SQL over the device path's rows (registered as ``device_events``), for tests.
DEVICE_LATEST_SQL = """
SELECT deviceId, last(name ORDER BY ctime, arrival_time, kafka_partition, kafka_offset) AS name, max(ctime) AS last_ctime,
       min(ctime) AS first_ctime, count(*) AS events
FROM device_events WHERE deviceId IS NOT NULL GROUP BY deviceId
"""

DEVICE_SESSIONS_SQL = f"""
WITH steps AS (
  SELECT deviceId, ctime, ctime - lag(ctime) OVER (PARTITION BY deviceId ORDER BY ctime) AS pause
  FROM device_events WHERE deviceId IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > {PAUSE_MS})
            OVER (PARTITION BY deviceId ORDER BY ctime RANGE UNBOUNDED PRECEDING) AS session FROM steps)
SELECT deviceId, make_timestamp(min(ctime) * 1000) AS session_start, make_timestamp(max(ctime) * 1000) AS session_end, count(*) AS events
FROM numbered GROUP BY deviceId, session
"""
