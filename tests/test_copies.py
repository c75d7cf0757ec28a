"""Copies that a capture holds of its messages, and replays of batches that were already written."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.plans import jobs
from quayside.sources.capture import TOPIC_LOG_SCHEMA
from quayside.streaming.committer import PartitionCommitSink
from quayside.streaming.copies import FirstCopies

T0 = dt.datetime(2026, 5, 4, 10, tzinfo=dt.timezone.utc)


def log(spark, offsets, partition=0):
    rows = [("device-events", partition, i, T0, b"k", b'{"deviceId": "d%d", "name": "n", "ctime": 1777888800000}' % i) for i in offsets]
    return spark.createDataFrame(rows, TOPIC_LOG_SCHEMA)


def test_each_message_is_delivered_by_the_first_batch_that_holds_it(spark, tmp_path):
    copies = FirstCopies(spark, f"{tmp_path}/delivered")
    batches = [log(spark, [1, 2, 2]), log(spark, [2, 3, 9]).unionByName(log(spark, [2], partition=1)), log(spark, [3, 1, 4])]
    want = [[(0, 1), (0, 2)], [(0, 3), (0, 9), (1, 2)], [(0, 4)]]
    for replay in range(2):
        for n, batch in enumerate(batches):
            rows = copies.of(batch, n)
            assert sorted((r["kafka_partition"], r["kafka_offset"]) for r in rows.collect()) == want[n], (replay, n)
            copies.record(rows, n)


def test_the_device_job_lands_copies_in_later_files_once_and_keeps_no_state_of_keys(spark, tmp_path):
    for n, offsets in enumerate([[1, 2, 2], [2, 3]]):
        log(spark, offsets).coalesce(1).write.mode("append").parquet(f"{tmp_path}/devices.parquet")
    run = jobs.LandingRun.fresh(spark, "devices_hourly", table=False)
    jobs.land_device_topic(spark, f"{tmp_path}/devices.parquet", run, max_files_per_trigger=1)
    assert sorted(r["deviceId"] for r in jobs.read_device_path(spark, run.location).collect()) == ["d1", "d2", "d3"]
    assert not jobs.Storage(spark).exists(f"{run.checkpoint}/state")


def test_a_replay_after_the_write_reads_no_rows_again(spark, tmp_path):
    rows = jobs.classify_device_stream(log(spark, [1, 2]))
    folders = f"{tmp_path}/data", f"{tmp_path}/state", jobs.device_path_policy()
    with pytest.raises(RuntimeError, match="injected failure"):
        PartitionCommitSink(spark, *folders, fail_after="write").process(rows, 0, extra={"note": "first"})
    unreadable = rows.where(F.raise_error(F.lit("read again")).cast("boolean"))
    sink = PartitionCommitSink(spark, *folders)
    sink.process(unreadable, 0)
    assert sink.rows_landed() == 2 and sink.ledgers()[0]["note"] == "first"
