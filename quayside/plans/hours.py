"""Hourly tables kept up to date beside the minute-partitioned ad table: a report per ad type, and an archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import jobs
from quayside.plans.commits import late_messages
from quayside.plans.jobs import AD_COLUMNS, HOUR
from quayside.session import run_dir, unique_name
from quayside.sinks import catalog
from quayside.sinks.files import Storage
from quayside.streaming.committer import writer_per_file


def in_hours(rows: DataFrame, hours: list[tuple[str, str]]) -> DataFrame:
    """Rows of the given (logday, h) pairs; a filter on partition columns, so only their files are read."""
    return rows.where(F.concat_ws(" ", *HOUR).isin([f"{day} {h}" for day, h in hours]))


class HourReport:
    """Events and distinct uuids per hour and ad type, recomputed for the hours whose minutes commit.

    Pass :meth:`update` to a landing job.  Each update is written once, under the label of the commit that caused it,
    and readers take every hour from its latest update, so a replayed commit changes nothing.
    """

    SCHEMA = "logday string, h string, ad_type int, events bigint, uuids bigint, version string"

    def __init__(self, spark: SparkSession, table: str, folder: str):
        self.spark, self.table, self.folder, self.storage = spark, table, folder, Storage(spark)

    def update(self, partitions: list[list[str]], label: str) -> None:
        """Recompute the hours of the committed minute partitions from what readers of the table now see."""
        done = f"{self.folder}/done/{label}.json"
        if self.storage.exists(done):
            return
        self.spark.catalog.refreshTable(self.table)
        rows = in_hours(self.spark.table(self.table), sorted({(p[0], p[1]) for p in partitions}))
        path = f"{self.folder}/updates/{label}-{uuid.uuid4().hex[:12]}"
        rows.groupBy(*HOUR, "ad_type").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("uuid").alias("uuids")) \
            .withColumn("version", F.lit(label)).write.parquet(path)
        self.storage.write_json(done, {"path": path})

    def read(self) -> DataFrame:
        """The report as of the last update."""
        names = [n for n in self.storage.list_dir(f"{self.folder}/done") if n.endswith(".json") and not n.startswith(".")]
        paths = [self.storage.read_json(f"{self.folder}/done/{n}")["path"] for n in names]
        rows = self.spark.read.schema(self.SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], self.SCHEMA)
        latest = rows.groupBy(*HOUR).agg(F.max("version").alias("version"))
        return rows.join(latest, [*HOUR, "version"]).drop("version")


def hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and ad type: events, distinct uuids, and events that came after their minute had committed."""
    run = jobs.LandingRun.fresh(spark, "ads_minute")
    report = HourReport(spark, run.table, f"{run.state_dir}/hour_report")
    jobs.land_ad_topic(spark, f"{tables_dir.rstrip('/')}/ad_feed.parquet", run, on_commit=report.update)
    late = late_messages(spark, tables_dir).groupBy(*HOUR, F.col("ad_type").alias("_type")).agg(F.count(F.lit(1)).alias("late_events"))
    rows = report.read()
    same = [rows[c] == late[c] for c in HOUR] + [rows["ad_type"].eqNullSafe(late["_type"])]
    return rows.join(late, same, "left").select(rows["logday"], rows["h"], "ad_type", "events", "uuids",
                                                F.coalesce("late_events", F.lit(0).cast("bigint")).alias("late_events"))


ARCHIVE_DDL = "uuid string, date string, ad_type int, ad_type_name string, timestamp bigint, logday string, h string"


def once_per_event(rows: DataFrame) -> DataFrame:
    """Rows with a uuid that are equal in every payload field collapse to one; rows without one all stay."""
    named = F.coalesce(F.col("uuid") != "", F.lit(False))
    return rows.where(named).dropDuplicates([*AD_COLUMNS, *HOUR]).unionByName(rows.where(~named))


class HourArchive:
    """An hour-partitioned table that holds the events of a minute table once.

    Landed files never change, so an hour needs rewriting only when the minute table shows other files for it than
    the last run saw.  A rewritten hour goes to a new folder, to which its partition is then pointed.
    """

    def __init__(self, spark: SparkSession, source: str, table: str, folder: str):
        self.spark, self.source, self.table, self.folder, self.storage = spark, source, table, folder, Storage(spark)

    def _last_run(self) -> dict:
        names = sorted(n for n in self.storage.list_dir(f"{self.folder}/runs") if n.endswith(".json") and not n.startswith("."))
        return {"run": len(names), "files": self.storage.read_json(f"{self.folder}/runs/{names[-1]}")["files"] if names else {}}

    def update(self) -> list[tuple[str, str]]:
        """Bring the archive up to date; returns the hours that were rewritten."""
        catalog.create_partitioned_table(self.spark, self.table, ARCHIVE_DDL, HOUR, f"{self.folder}/data")
        self.spark.catalog.refreshTable(self.source)
        source = self.spark.table(self.source)
        # One small row per hour; no column of the files is read for it.
        seen = source.select(*HOUR, F.col("_metadata.file_path").alias("f")).distinct().groupBy(*HOUR).agg(
            F.concat_ws(":", F.count(F.lit(1)), F.bit_xor(F.xxhash64("f"))).alias("files"))
        files = {f"{r['logday']} {r['h']}": r["files"] for r in seen.collect()}
        last = self._last_run()
        hours = [tuple(k.rsplit(" ", 1)) for k, v in sorted(files.items()) if last["files"].get(k) != v]
        if hours:
            root = f"{self.folder}/data/rewrite-{uuid.uuid4().hex[:12]}"
            rows = once_per_event(in_hours(source, hours).select(*AD_COLUMNS, *HOUR))
            size = jobs.ad_table_policy(None).rows_per_file
            writer_per_file(rows, HOUR, size).write.option("maxRecordsPerFile", size).partitionBy(*HOUR).parquet(root)
            catalog.point_partitions(self.spark, self.table, HOUR, {h: f"{root}/logday={h[0]}/h={h[1]}" for h in hours})
            self.storage.write_json(f"{self.folder}/runs/{last['run']:08d}.json", {"files": files})
        return hours


def hour_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed ad table merged into hours, each retried event once, read through the catalog."""
    run = jobs.landed_ads(spark, tables_dir)
    table = unique_name("ads_hourly")
    HourArchive(spark, run.table, table, run_dir(spark, "hour_archive")).update()
    return spark.table(table).select(*AD_COLUMNS, *HOUR)
