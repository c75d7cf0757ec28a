"""Brings the catalog back in line with storage after failures: what to change, and the change itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.metastore import PARTITION_STATE_SQL, replay_partition_events
from quayside.plans.storage import EXPIRING_TABLES, KEYS_SQL, parse_keys
from quayside.session import read_table
from quayside.sinks import catalog

DATABASE = "ingest"
KEY = ["table_name", "partition_values"]


def folders_with_data(listing: DataFrame) -> DataFrame:
    """Folders that live data files lie directly in, with the partition whose usual place they are, if any."""
    files = parse_keys(listing).where("live")
    values = F.lit(None).cast("array<string>")
    for table, cols in EXPIRING_TABLES.items():
        levels = [F.get(F.col("_segs"), F.lit(i)) for i in range(len(cols))]
        placed = (F.col("table_name") == table) & (F.size("_segs") == len(cols) + 1)
        for col, level in zip(cols, levels):
            placed &= level.startswith(f"{col}=")
        values = F.when(placed, F.array(*[F.substring(level, len(col) + 2, 1 << 30) for col, level in zip(cols, levels)])).otherwise(values)
    folder = F.concat(F.lit("s3a://"), "bucket", F.lit("/"), F.regexp_replace("object_key", "/[^/]*$", ""))
    return files.select(F.concat_ws("_", "table_name", "prefix").alias("table_name"), values.alias("partition_values"), folder.alias("location")).distinct()


def repair_plan(registered: DataFrame, folders: DataFrame, dropped: DataFrame) -> DataFrame:
    """What to do with each partition: ``keep``, ``move``, ``unregister``, ``register`` or ``leave``, and its location afterwards.

    ``registered`` has table_name, partition_values and location; ``folders``
    the same columns, as from :func:`folders_with_data`.  A partition in
    ``dropped`` was taken out on purpose and stays out.
    """
    holds = folders.select("location", F.lit(True).alias("holds")).distinct()
    home = folders.where("partition_values IS NOT NULL").select(*KEY, F.col("location").alias("home"))
    known = registered.select(*KEY, "location", F.lit(True).alias("registered")).join(holds, "location", "left")
    rows = known.join(home, KEY, "full").join(dropped.select(*KEY, F.lit(True).alias("dropped")).distinct(), KEY, "left")
    action = (F.when(F.col("registered") & F.col("holds"), "keep")
              .when(F.col("registered") & F.col("home").isNotNull(), "move")
              .when(F.col("registered"), "unregister")
              .when(F.col("dropped"), "leave").otherwise("register"))
    location = F.when(F.col("action") == "keep", F.col("location")).when(F.col("action").isin("move", "register"), F.col("home"))
    return rows.withColumn("action", action).select(*KEY, "action", location.alias("location"))


def apply_repairs(spark: SparkSession, plan: DataFrame, name: str, table: str, partition_cols: list[str]) -> int:
    """Apply the plan's changes for ``name`` to the catalog table ``table``; returns how many partitions changed.

    Only the catalog changes.  Files stay, so the table must be external.
    Interrupted repairs are finished by planning and applying again.
    """
    changes = plan.where((F.col("table_name") == name) & F.col("action").isin("move", "register", "unregister"))
    # One small row per changed partition: the catalog is changed from here.
    rows = changes.select("partition_values", "location").collect()
    catalog.point_partitions(spark, table, partition_cols, {tuple(r["partition_values"]): r["location"] for r in rows if r["location"]})
    catalog.drop_partitions(spark, table, partition_cols, [r["partition_values"] for r in rows if not r["location"]])
    return len(rows)


def catalog_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repairs that the landed tables' catalog entries need, from the partition log and the storage listing."""
    log = read_table(spark, tables_dir, "partition_log").where(F.col("db_name") == DATABASE)
    folders = folders_with_data(read_table(spark, tables_dir, "storage_listing"))
    return repair_plan(replay_partition_events(log), folders, log.where("event_type = 'DROP_PARTITION'"))


# The same plan as DuckDB SQL over the same tables (registered as views by name), for tests.
CATALOG_REPAIR_SQL = f"""
WITH state AS (SELECT * FROM ({PARTITION_STATE_SQL}) WHERE db_name = 'ingest'),
files AS (SELECT DISTINCT 's3a://' || bucket || '/' || array_to_string(segs[:-2], '/') AS location FROM {KEYS_SQL} WHERE live),
homes AS (
  SELECT location AS home, split_part(location, '/', 5) || '_' || split_part(location, '/', 4) AS table_name,
         regexp_extract_all(location, '/(logday|h|m)=([^/]*)', 2) AS partition_values
  FROM files
  WHERE regexp_full_match(location, 's3a://ingest-lake/[^/]*/(ads_minute/logday=[^/]*/h=[^/]*/m=[^/]*|devices_hourly/logday=[^/]*/h=[^/]*)')),
r AS (
  SELECT table_name, partition_values, s.location, home, s.db_name IS NOT NULL AS registered,
         s.location IN (SELECT location FROM files) AS holds,
         EXISTS (SELECT 1 FROM partition_log p WHERE p.event_type = 'DROP_PARTITION' AND p.db_name = 'ingest'
                 AND p.table_name = coalesce(s.table_name, h.table_name)
                 AND p.partition_values = coalesce(s.partition_values, h.partition_values)) AS dropped
  FROM state s FULL JOIN homes h USING (table_name, partition_values))
SELECT table_name, partition_values,
       CASE WHEN registered AND holds THEN 'keep' WHEN registered AND home IS NOT NULL THEN 'move'
            WHEN registered THEN 'unregister' WHEN dropped THEN 'leave' ELSE 'register' END AS action,
       CASE WHEN registered AND holds THEN location WHEN registered OR NOT dropped THEN home END AS location
FROM r
"""
