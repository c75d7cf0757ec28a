"""Erasing devices from both stores, on made-up events."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quayside.plans import erasure, jobs
from quayside.plans.jobs import LandingRun
from quayside.sinks.files import Storage
from quayside.sources.capture import SHARD_LOG_SCHEMA, TOPIC_LOG_SCHEMA

T0 = dt.datetime(2026, 5, 4, 6, 30, tzinfo=dt.timezone.utc)


def rule():
    return F.col("deviceId") == "gone"


def stored_devices(folders):
    """Device ids in every Parquet file below the folders, hidden ones included."""
    files = [os.path.join(at, f) for folder in folders for at, _, names in os.walk(folder) for f in names if ".parquet" in f and not f.endswith(".crc")]
    return {d for f in files for d in pq.ParquetFile(f).read(["deviceId"])["deviceId"].to_pylist()}


def test_path(spark, tmp_path):
    source, run = str(tmp_path / "log"), LandingRun.fresh(spark, "devices", table=False)

    def send(offset, events):
        rows = [("device-events", 0, offset + i, T0, None, bytearray(json.dumps({"deviceId": d, "name": "n", "ctime": int(T0.timestamp() + h * 3600) * 1000}).encode()))
                for i, (d, h) in enumerate(events)]
        spark.createDataFrame(rows, TOPIC_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    send(0, [("gone", 0), ("gone", 0), ("Gone", 1), ("gone", 1), (None, 1), ("kept", 1), ("kept", 1)])
    jobs.land_device_topic(spark, source, run)
    done = erasure.erase_from_path(spark, run, rule())
    assert {tuple(r) for r in done.report.collect()} == {("logday=2026-05-04/h=06", 2, 2), ("logday=2026-05-04/h=07", 5, 1)}
    assert done.delete == [run.location]
    root = jobs.PartitionCommitSink(spark, run.location, run.state_dir, jobs.device_path_policy()).current_root()
    assert stored_devices([root]) == {"Gone", None, "kept"}
    assert all(os.path.exists(f"{root}/logday=2026-05-04/h={h}/_SUCCESS") for h in ("06", "07"))

    send(100, [("late", 0)])
    jobs.land_device_topic(spark, source, run)
    again = erasure.erase_from_path(spark, run, rule())
    assert {tuple(r) for r in again.report.collect()} == {("logday=2026-05-04/h=06", 1, 0), ("logday=2026-05-04/h=07", 4, 0)}
    assert sorted(again.delete) == sorted([run.location, root])


def test_buckets(spark, tmp_path):
    source, run = str(tmp_path / "log"), LandingRun.fresh(spark, "buckets", table=False)

    def send(number, events):
        rows = [("shardId-0", str(10 ** 55 + number + i), "k", T0, bytearray(json.dumps({"deviceId": d, "name": n}).encode())) for i, (d, n) in enumerate(events)]
        spark.createDataFrame(rows, SHARD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    send(0, [("gone", "a"), ("gone", "b"), ("kept", "b"), ("kept", "b"), (None, "007"), ("kept", None)])
    jobs.land_shard_stream(spark, source, run)
    done = erasure.erase_from_buckets(spark, run, rule())
    assert {tuple(r) for r in done.report.collect()} == {("name=a", 1, 1), ("name=b", 3, 1), ("name=007", 1, 0)}
    left = [("", "007"), ("kept", "b"), ("kept", "b")]

    def read(following):
        return sorted((r["deviceId"] or "", r["name"]) for r in jobs.read_buckets(spark, following.location).collect())

    assert read(done.run) == left
    send(100, [("gone", "b"), ("new", "b")])
    jobs.land_shard_stream(spark, source, done.run)
    assert read(done.run) == sorted([*left, ("gone", "b"), ("new", "b")])
    again = erasure.erase_from_buckets(spark, run, rule())  # follows the old run to the one that took over
    assert read(again.run) == sorted([*left, ("new", "b")])
    assert len(again.delete) == 2 and all(Storage(spark).exists(f) for f in again.delete)
    assert stored_devices([jobs.carried_over(again.run.location)]) == {None, "kept", "new"}
