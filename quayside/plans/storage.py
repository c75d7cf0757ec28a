"""Reports over an object-store listing of the sink tables' storage.

Keys have the form ``<prefix>/<table>/<partition dirs>/<file>``, the prefix
being a deployment.  A *live data file* is a key ending in ``.parquet`` none
of whose segments after the table starts with ``_`` or ``.``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.paths import unescape_path_value
from quayside.plans.metastore import PARTITION_STATE_SQL, PARTITION_TIME_SQL, partition_start_time, replay_partition_events
from quayside.session import read_table

# Spark's and the landing jobs' rolling and compaction target: 128 MiB.
TARGET_FILE_BYTES = 134217728


def parse_keys(listing: DataFrame) -> DataFrame:
    """Add ``prefix``, ``table_name``, ``_segs`` (after the table), ``directory``, ``file_name``, ``live``."""
    segs = F.split(F.col("object_key"), "/")
    after = F.slice(segs, 3, F.greatest(F.size(segs) - 2, F.lit(0)))
    folder_object = F.col("object_key").endswith("/")
    hidden = F.exists(after, lambda s: s.startswith("_") | s.startswith("."))
    live = F.col("object_key").endswith(".parquet") & ~hidden & ~folder_object
    n = F.size(after)
    directory = F.when(n > 1, F.array_join(F.slice(after, 1, n - 1), "/")).otherwise(F.lit(""))
    return listing.select(
        "*",
        segs[0].alias("prefix"),
        segs[1].alias("table_name"),
        after.alias("_segs"),
        directory.alias("partition"),
        F.element_at(segs, -1).alias("file_name"),
        live.alias("live"),
    )


def compaction_plan(spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Partitions whose live data lies in more files than the target size needs."""
    files = parse_keys(read_table(spark, tables_dir, "storage_listing")).where("live")
    per = files.groupBy("prefix", "table_name", "partition").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")
    )
    planned = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("bigint")
    return per.withColumn("planned", planned).where(F.col("files") > F.col("planned")) \
        .select("prefix", "table_name", "partition", "files", "bytes", "planned")


# Objects newer than this may belong to a write still running.
ORPHAN_CUTOFF = dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc)


def orphan_files(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = ORPHAN_CUTOFF) -> DataFrame:
    """Leftovers of interrupted writes (staging, temporary, in-progress files) older than the cutoff."""
    keys = parse_keys(read_table(spark, tables_dir, "storage_listing"))
    segs = F.col("_segs")
    kind = (
        F.when(F.array_contains(segs, "_staging"), F.lit("staging"))
        .when(F.array_contains(segs, "_temporary"), F.lit("temporary"))
        .when(F.col("file_name").startswith(".") & F.col("file_name").endswith(".inprogress"), F.lit("inprogress"))
    )
    out = keys.where(~F.col("object_key").endswith("/") & (F.col("last_modified") < F.lit(cutoff)))
    return out.withColumn("kind", kind).where(F.col("kind").isNotNull()) \
        .select("object_key", "size_bytes", "last_modified", "kind")


def marker_audit(spark: SparkSession, tables_dir: str, table: str = "devices_hourly") -> DataFrame:
    """Hour directories with data but no success marker, and markers without data."""
    keys = parse_keys(read_table(spark, tables_dir, "storage_listing")).where(F.col("table_name") == table)
    segs = F.col("_segs")
    hour_dir = (F.size(segs) == 3) & segs[0].startswith("logday=") & segs[1].startswith("h=")
    rows = keys.where(hour_dir).select(
        "prefix",
        F.substring(segs[0], 8, 1 << 20).alias("logday"),
        F.substring(segs[1], 3, 1 << 20).alias("h"),
        F.col("live"),
        (segs[2] == "_SUCCESS").alias("marker"),
    ).where(F.col("live") | F.col("marker"))
    out = rows.groupBy("prefix", "logday", "h").agg(
        F.count_if("live").alias("data_files"), F.max("marker").alias("has_marker")
    )
    status = (
        F.when((F.col("data_files") > 0) & F.col("has_marker"), F.lit("complete"))
        .when(F.col("data_files") > 0, F.lit("open"))
        .otherwise(F.lit("empty_marker"))
    )
    return out.select("prefix", "logday", "h", "data_files", "has_marker", status.alias("status"))


def partition_discovery(spark: SparkSession, tables_dir: str, table: str = "device_buckets",
                        field: str = "name") -> DataFrame:
    """Name buckets of the field-bucketed table, with escaped directory values decoded."""
    keys = parse_keys(read_table(spark, tables_dir, "storage_listing"))
    segs = F.col("_segs")
    files = keys.where((F.col("table_name") == table) & F.col("live") & (F.size(segs) == 2)
                       & segs[0].startswith(f"{field}="))
    per = files.groupBy("prefix", segs[0].alias("directory")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")
    )
    value = F.substring(F.col("directory"), len(field) + 2, 1 << 20)
    return per.select("prefix", "directory", unescape_path_value(value).alias("name"), "files", "bytes")


def data_directories(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """Directories holding live data files of the given tables, as storage locations."""
    keys = parse_keys(read_table(spark, tables_dir, "storage_listing"))
    files = keys.where(F.col("live") & F.col("table_name").isin(*tables))
    folder = F.regexp_replace(F.col("object_key"), "/[^/]*$", "")
    return files.select(
        F.concat(F.col("table_name"), F.lit("_"), F.col("prefix")).alias("table_name"),
        F.concat(F.lit("s3a://"), F.col("bucket"), F.lit("/"), folder).alias("location"),
    ).distinct()


def partition_reconcile(spark: SparkSession, tables_dir: str,
                        tables: tuple[str, ...] = ("ads_minute", "devices_hourly")) -> DataFrame:
    """Registered partitions against directories holding data: registered, unregistered, empty."""
    from quayside.plans.metastore import partition_state

    registered = partition_state(spark, tables_dir).select("table_name", "location").distinct() \
        .withColumn("_reg", F.lit(True))
    found = data_directories(spark, tables_dir, tables).withColumn("_data", F.lit(True))
    both = registered.join(found, ["table_name", "location"], "full_outer")
    status = (
        F.when(F.col("_reg") & F.col("_data"), F.lit("registered"))
        .when(F.col("_data"), F.lit("unregistered"))
        .otherwise(F.lit("empty"))
    )
    return both.select("table_name", "location", status.alias("status"))


# Partitions that start before this instant expire.
RETENTION_CUTOFF = dt.datetime(2026, 5, 8, tzinfo=dt.timezone.utc)
# Time-partitioned tables, and how many partition folders their objects lie in.
EXPIRING_TABLES = {"ads_minute": ["logday", "h", "m"], "devices_hourly": ["logday", "h"]}


def deletable_objects(listing: DataFrame, kept_locations: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Objects of expired partition folders that lie under no kept partition's ``location``.

    An object lies under a location that equals one of its parent folders, so the two meet in an equi-join on the
    folders' names, however deep either lies.
    """
    segs = F.split("object_key", "/", -1)
    start = F.lit(None).cast("timestamp")
    for table, cols in EXPIRING_TABLES.items():
        levels = [F.get(segs, F.lit(i + 2)) for i in range(len(cols))]
        named = F.size(segs) > len(cols) + 2
        for col, level in zip(cols, levels):
            named &= level.startswith(f"{col}=")
        values = F.array(*[F.substring(level, len(col) + 2, 1 << 30) for col, level in zip(cols, levels)])
        start = F.when((segs[1] == table) & named, partition_start_time(values)).otherwise(start)
    old = listing.select("object_key", "bucket", "size_bytes", segs[1].alias("table_name"), start.alias("partition_start")) \
        .where(F.col("partition_start") < F.lit(cutoff))
    uri = F.concat(F.lit("s3a://"), "bucket", F.lit("/"), "object_key")
    parts = F.split(uri, "/", -1)
    folders = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    held = old.select("object_key", F.explode(folders).alias("location")).join(kept_locations.select("location"), "location", "left_semi")
    return old.join(held, "object_key", "left_anti").select("object_key", "table_name", "partition_start", "size_bytes")


def retention_sweep(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = RETENTION_CUTOFF) -> DataFrame:
    """Objects that can be deleted once the partitions that start before ``cutoff`` are unregistered."""
    partitions = replay_partition_events(read_table(spark, tables_dir, "partition_log"))
    expires = F.coalesce(partition_start_time(F.col("partition_values")) < F.lit(cutoff), F.lit(False))
    return deletable_objects(read_table(spark, tables_dir, "storage_listing"), partitions.where(~expires), cutoff)


# The same reports as DuckDB SQL over the same tables (registered as views by name), for tests.
KEYS_SQL = """(SELECT *, string_split(object_key, '/') AS segs,
  ends_with(object_key, '.parquet')
  AND NOT coalesce(list_bool_or(list_transform(string_split(object_key, '/')[3:],
                                               lambda s: starts_with(s, '_') OR starts_with(s, '.'))), false) AS live
  FROM storage_listing)"""

COMPACTION_PLAN_SQL = f"""
WITH f AS (
  SELECT segs[1] AS prefix, segs[2] AS table_name, array_to_string(segs[3:len(segs) - 1], '/') AS partition,
         size_bytes
  FROM {KEYS_SQL} WHERE live),
p AS (SELECT prefix, table_name, partition, count(*) AS files, sum(size_bytes) AS bytes FROM f GROUP BY ALL)
SELECT prefix, table_name, partition, files, CAST(bytes AS BIGINT) AS bytes,
       CAST(greatest(1, ceil(bytes / 134217728)) AS BIGINT) AS planned
FROM p WHERE files > greatest(1, ceil(bytes / 134217728))
"""

ORPHAN_FILES_SQL = f"""
SELECT object_key, size_bytes, last_modified, kind FROM (
  SELECT object_key, size_bytes, last_modified,
         CASE WHEN list_contains(segs[3:], '_staging') THEN 'staging'
              WHEN list_contains(segs[3:], '_temporary') THEN 'temporary'
              WHEN starts_with(segs[-1], '.') AND ends_with(segs[-1], '.inprogress') THEN 'inprogress' END AS kind
  FROM {KEYS_SQL}
  WHERE NOT ends_with(object_key, '/') AND last_modified < TIMESTAMPTZ '2026-05-10 00:00:00+00')
WHERE kind IS NOT NULL
"""

MARKER_AUDIT_SQL = f"""
WITH r AS (
  SELECT segs[1] AS prefix, substr(segs[3], 8) AS logday, substr(segs[4], 3) AS h, live,
         segs[5] = '_SUCCESS' AS marker
  FROM {KEYS_SQL}
  WHERE segs[2] = 'devices_hourly' AND len(segs) = 5
    AND starts_with(segs[3], 'logday=') AND starts_with(segs[4], 'h='))
SELECT prefix, logday, h, count(*) FILTER (WHERE live) AS data_files, bool_or(marker) AS has_marker,
       CASE WHEN count(*) FILTER (WHERE live) > 0 AND bool_or(marker) THEN 'complete'
            WHEN count(*) FILTER (WHERE live) > 0 THEN 'open' ELSE 'empty_marker' END AS status
FROM r WHERE live OR marker GROUP BY ALL
"""

RETENTION_SWEEP_SQL = f"""
WITH state AS ({PARTITION_STATE_SQL}), times AS ({PARTITION_TIME_SQL}),
kept AS (SELECT s.location FROM state s JOIN times t USING (table_name, partition_values)
         WHERE t.start_time IS NULL OR t.start_time >= TIMESTAMP '2026-05-08 00:00:00'),
objects AS (
  SELECT object_key, size_bytes, 's3a://' || bucket || '/' || object_key AS uri, split_part(object_key, '/', 2) AS table_name,
    CASE WHEN regexp_matches(object_key, '^[^/]*/ads_minute/logday=\\d{{4}}-\\d\\d-\\d\\d/h=\\d\\d/m=\\d\\d/')
           THEN try_strptime(regexp_replace(object_key, '^[^/]*/ads_minute/logday=([^/]*)/h=([^/]*)/m=([^/]*)/.*$', '\\1 \\2:\\3', 's'), '%Y-%m-%d %H:%M')
         WHEN regexp_matches(object_key, '^[^/]*/devices_hourly/logday=\\d{{4}}-\\d\\d-\\d\\d/h=\\d\\d/')
           THEN try_strptime(regexp_replace(object_key, '^[^/]*/devices_hourly/logday=([^/]*)/h=([^/]*)/.*$', '\\1 \\2', 's'), '%Y-%m-%d %H')
    END AS partition_start
  FROM storage_listing)
SELECT object_key, table_name, partition_start, size_bytes FROM objects o
WHERE partition_start < TIMESTAMP '2026-05-08 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM kept WHERE starts_with(o.uri, kept.location || '/'))
"""
