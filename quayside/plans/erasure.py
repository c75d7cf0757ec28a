"""Erases devices from the stored device events: the hour-partitioned path and the name buckets.

Each store is copied without the erased rows, and the job continues on the
copy.  A stop at any point leaves the old store as it was, and the next call
starts over.  What the copies replace, hidden and interrupted files included,
is returned as a list of folders.  The erasure is complete once the caller has
deleted them; nothing here deletes the files of earlier runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.paths import bucket_digest, bucket_directory
from quayside.functions.sequence import sequence_key
from quayside.plans import jobs
from quayside.plans.jobs import HOUR, LandingRun
from quayside.session import unique_name
from quayside.sinks.files import Storage
from quayside.streaming.committer import PartitionCommitSink, writer_per_file


@dataclass
class Erasure:
    """``report`` (directory, rows_before, rows_erased), the ``run`` to continue with, and the folders left to ``delete``."""

    report: DataFrame
    run: LandingRun
    delete: list[str]


def _counted(rows: DataFrame, directory: Column, erased: Column) -> DataFrame:
    """Rows and erased rows per directory, kept apart from the files, which are about to go."""
    return rows.groupBy(directory.alias("directory")).agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(erased).alias("rows_erased")).checkpoint(eager=True)


def _new_copy(storage: Storage, run: LandingRun) -> tuple[str, list[str]]:
    """A name for the copy, recorded before anything is written, and the names of all earlier copies."""
    earlier = [n.removesuffix(".json") for n in storage.list_dir(f"{run.state_dir}/copies") if n.endswith(".json") and not n.startswith(".")]
    name = unique_name("erased")
    storage.write_json(f"{run.state_dir}/copies/{name}.json", {})
    return name, earlier


def erase_from_path(spark: SparkSession, run: LandingRun, rule: Column) -> Erasure:
    """Erase the rows of the device path for which ``rule`` holds; call it while the job is stopped.

    Success markers stay, also in hours that lose all their rows.
    """
    policy, storage = jobs.device_path_policy(), Storage(spark)
    sink = PartitionCommitSink(spark, run.location, run.state_dir, policy)
    sink.hide_unfinished(sink.last_ledger()["batch"] + 1)
    old, erased = sink.current_root(), F.coalesce(rule, F.lit(False))
    name, earlier = _new_copy(storage, run)
    new = f"{run.location}-{name}"
    rows = jobs.read_device_path(spark, old)
    report = _counted(rows, F.concat(F.lit("logday="), "logday", F.lit("/h="), "h"), erased)
    writer_per_file(rows.where(~erased), HOUR, policy.rows_per_file).write \
        .option("maxRecordsPerFile", policy.rows_per_file).partitionBy(*HOUR).parquet(new)
    for day in storage.list_dir(old):
        for hour in storage.list_dir(f"{old}/{day}") if day.startswith("logday=") else []:
            if storage.exists(f"{old}/{day}/{hour}/_SUCCESS"):
                storage.touch(f"{new}/{day}/{hour}/_SUCCESS")
    sink.move_root(new)
    return Erasure(report, run, [f for f in [run.location, *(f"{run.location}-{n}" for n in earlier)] if storage.exists(f)])


def erase_from_buckets(spark: SparkSession, run: LandingRun, rule: Column) -> Erasure:
    """Erase the records of the name buckets for which ``rule`` holds; call it while the job is stopped.

    The sink's log names its files for good, so another run takes over.  It
    begins after the last record that the old one stored of each shard; a
    live stream has to be positioned there by its connector.
    """
    storage = Storage(spark)
    while successor := storage.read_json(jobs.successor_file(run)):
        run = LandingRun(*successor["run"])
    name, earlier = _new_copy(storage, run)
    following = LandingRun(*[f"{path}-{name}" for path in (run.location, run.state_dir, run.checkpoint)])
    stored, erased = jobs.bucket_files(spark, run.location), F.coalesce(rule, F.lit(False))
    report = _counted(stored, bucket_directory("name", F.col("record_name")), erased)

    last = F.max_by("sequence_number", sequence_key(F.col("sequence_number")))
    start = storage.read_json(jobs.start_file(run)) or {"position": "TRIM_HORIZON", "at": None}
    ends = dict(start.get("after") or []) | {r[0]: r[1] for r in stored.groupBy("shard_id").agg(last).collect()}
    storage.write_json(jobs.start_file(following), start | {"after": [list(end) for end in sorted(ends.items())]})

    folder = stored.columns[-1]  # named by the layout that the job chose for its storage
    value = F.col("bucket_value") if folder == "name" else bucket_digest("name", F.col("bucket_value"))
    policy = jobs.device_path_policy()
    writer_per_file(stored.where(~erased).withColumn(folder, value), [folder], policy.rows_per_file).write \
        .option("maxRecordsPerFile", policy.rows_per_file).partitionBy(folder).parquet(jobs.carried_over(following.location))
    storage.write_json(jobs.successor_file(run), {"run": [following.location, following.state_dir, following.checkpoint]})
    replaced = [run.location, jobs.carried_over(run.location), *(jobs.carried_over(f"{run.location}-{n}") for n in earlier)]
    return Erasure(report, following, [f for f in replaced if storage.exists(f)])


def device_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both device stores, erase every device whose id ends in 'f', and count the rows erased per directory."""
    path, buckets = LandingRun.fresh(spark, "devices_hourly", table=False), LandingRun.fresh(spark, "device_buckets", table=False)
    jobs.land_device_topic(spark, f"{tables_dir.rstrip('/')}/device_feed.parquet", path)
    jobs.land_shard_stream(spark, f"{tables_dir.rstrip('/')}/shard_feed.parquet", buckets)
    rule = F.col("deviceId").endswith("f")
    from_path, from_buckets = erase_from_path(spark, path, rule), erase_from_buckets(spark, buckets, rule)
    for folder in (path.location, buckets.location):  # both written above
        Storage(spark).delete(folder, recursive=True)
    return from_path.report.select(F.lit("path").alias("store"), "*").unionByName(from_buckets.report.select(F.lit("buckets").alias("store"), "*"))
