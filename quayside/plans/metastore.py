"""Reports over the metastore's partition event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.times import wallclock_to_instant
from quayside.session import read_table

PARTITION_KEY = ["db_name", "table_name", "partition_values"]


def replay_partition_events(events: DataFrame) -> DataFrame:
    """Current registered partitions after applying ADD / ALTER / DROP events in order.

    A partition is registered when its last ADD or DROP is an ADD.  The current
    registration began with the first ADD after the last DROP; ALTERs after
    that ADD move it.  Each partition's events form a small group, so the
    window runs per partition, in parallel.
    """
    order = [F.col("event_time"), F.col("event_id")]
    pos = F.struct(*order)
    w = Window.partitionBy(*PARTITION_KEY)
    ev = events.withColumn("_pos", pos)
    ev = ev.withColumn("_last_drop", F.max(F.when(F.col("event_type") == "DROP_PARTITION", F.col("_pos"))).over(w))
    live = ev.where(F.col("_last_drop").isNull() | (F.col("_pos") > F.col("_last_drop")))
    live = live.withColumn(
        "_first_add", F.min(F.when(F.col("event_type") == "ADD_PARTITION", F.col("_pos"))).over(w)
    )
    live = live.where(F.col("_first_add").isNotNull() & (F.col("_pos") >= F.col("_first_add")))
    changes = live.where(
        (F.col("_pos") == F.col("_first_add")) | (F.col("event_type") == "ALTER_PARTITION")
    )
    last = changes.groupBy(*PARTITION_KEY).agg(
        F.max(F.struct("_pos", "location", "event_id")).alias("_last"),
        F.min(F.col("_first_add")).alias("_added"),
    )
    return last.select(
        *PARTITION_KEY,
        F.col("_last.location").alias("location"),
        F.col("_added.event_time").alias("added_at"),
        F.col("_last.event_id").alias("last_event_id"),
    )


def partition_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered partitions and their locations, rebuilt from the partition event log."""
    return replay_partition_events(read_table(spark, tables_dir, "partition_log"))


def partition_start_time(values: F.Column) -> F.Column:
    """Start instant of a partition from ``[logday, h, m]`` or ``[logday, h]``, in UTC.

    The time-extractor patterns are ``$logday $h:$m:00`` and ``$logday $h:00:00``;
    every field needs exactly its digits, and impossible dates give NULL.
    """
    n = F.size(values)
    day = values[0]
    ok_day = day.rlike(r"^\d{4}-\d{2}-\d{2}$")
    ok_h = values[1].rlike(r"^\d{2}$")
    ok_m = F.when(n == 3, values[2].rlike(r"^\d{2}$")).otherwise(F.lit(True))
    minute = F.when(n == 3, values[2]).otherwise(F.lit("00"))
    local = F.try_make_timestamp_ntz(
        F.substring(day, 1, 4).cast("int"), F.substring(day, 6, 2).cast("int"), F.substring(day, 9, 2).cast("int"),
        F.when(ok_h, values[1]).cast("int"), F.when(ok_m, minute).cast("int"), F.lit(0),
    )
    good = ((n == 2) | (n == 3)) & ok_day & ok_h & ok_m
    return F.when(good, wallclock_to_instant(local))


def partition_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start time of every partition named in the partition log, from its values."""
    parts = read_table(spark, tables_dir, "partition_log").select("table_name", "partition_values").distinct()
    return parts.select("table_name", "partition_values",
                        partition_start_time(F.col("partition_values")).alias("start_time"))


# The same reports as DuckDB SQL over the same tables (registered as views by name), for tests.
PARTITION_TIME_SQL = r"""
SELECT DISTINCT table_name, partition_values,
  CASE WHEN len(partition_values) IN (2, 3)
        AND regexp_full_match(partition_values[1], '\d{4}-\d{2}-\d{2}')
        AND regexp_full_match(partition_values[2], '\d{2}')
        AND (len(partition_values) = 2 OR regexp_full_match(partition_values[3], '\d{2}'))
       THEN try_strptime(partition_values[1] || ' ' || partition_values[2] || ':'
                         || CASE WHEN len(partition_values) = 3 THEN partition_values[3] ELSE '00' END || ':00',
                         '%Y-%m-%d %H:%M:%S') END AS start_time
FROM partition_log
"""

PARTITION_STATE_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY db_name, table_name, partition_values
                               ORDER BY event_time, event_id) AS pos
  FROM partition_log),
d AS (SELECT db_name, table_name, partition_values,
             max(pos) FILTER (WHERE event_type = 'DROP_PARTITION') AS last_drop
      FROM e GROUP BY ALL),
l AS (SELECT e.* FROM e JOIN d USING (db_name, table_name, partition_values)
      WHERE d.last_drop IS NULL OR e.pos > d.last_drop),
a AS (SELECT db_name, table_name, partition_values,
             min(pos) FILTER (WHERE event_type = 'ADD_PARTITION') AS first_add
      FROM l GROUP BY ALL),
c AS (SELECT l.*, a.first_add FROM l JOIN a USING (db_name, table_name, partition_values)
      WHERE a.first_add IS NOT NULL AND l.pos >= a.first_add
        AND (l.pos = a.first_add OR l.event_type = 'ALTER_PARTITION')),
r AS (SELECT *, row_number() OVER (PARTITION BY db_name, table_name, partition_values ORDER BY pos DESC) AS rn
      FROM c)
SELECT r.db_name, r.table_name, r.partition_values, r.location, f.event_time AS added_at,
       r.event_id AS last_event_id
FROM r JOIN c AS f ON f.db_name = r.db_name AND f.table_name = r.table_name
                  AND f.partition_values = r.partition_values AND f.pos = f.first_add
WHERE r.rn = 1
"""
