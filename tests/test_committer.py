"""The committing sink on the minute-table timeline, with crashes after each step."""

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quayside.operators.envelope import kafka_log
from quayside.plans import jobs, streams
from quayside.sources.capture import TOPIC_LOG_SCHEMA, topic_log
from quayside.streaming.committer import PartitionCommitSink, writer_per_file

T = 1617171790000  # 2021-03-31 06:23:10 UTC, in epoch milliseconds
# Made-up ad events for the test: one batch per list, as (offset, event time in ms).
BATCHES = [
    [(0, 1617171790000), (1, 1617171839000)],
    [(2, 1617171845000)],
    [(3, 1617171846000)],
    [(4, 1617171800000)],
    [(5, 1617172180000)],
]
# Registered partitions and visible rows after each batch, then after the flush.
EXPECTED = [(set(), 0), (set(), 0), ({"23"}, 2), ({"23"}, 3), ({"23", "24"}, 5)]


def _payload(offset, ms):
    return ('{"uuid":"u%d","date":"x","ad_type":"%d","ad_type_name":"n","timestamp":%d}' % (offset, offset, ms)).encode()


def write_capture(spark, folder):
    """One capture file per batch, plus a copy of one row and an undecodable payload in the last file."""
    arrival = dt.datetime(2021, 3, 31, 7, tzinfo=dt.timezone.utc)
    for i, batch in enumerate(BATCHES):
        rows = [("ad-events", 0, off, arrival + dt.timedelta(seconds=off), b"pub-1", _payload(off, ms)) for off, ms in batch]
        if i == len(BATCHES) - 1:
            rows.append(rows[0])
            rows.append(("ad-events", 0, 6, arrival + dt.timedelta(seconds=6), None, b"{'bad'"))
        df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, msg_key binary, value binary")
        df.coalesce(1).write.parquet(f"{folder}/part{i}")
        [f] = [n for n in os.listdir(f"{folder}/part{i}") if n.endswith(".parquet")]
        os.rename(f"{folder}/part{i}/{f}", f"{folder}/batch-{i}.parquet")


def minutes(spark, table):
    rows = spark.table(table).collect()
    return {r["m"] for r in rows}, len(rows)


def test_timeline_batch_by_batch(spark):
    folder = tempfile.mkdtemp(prefix="capture-")
    write_capture(spark, folder)
    run = jobs.LandingRun.fresh(spark, "timeline")
    sink = None
    from quayside.sinks import catalog

    catalog.create_partitioned_table(spark, run.table, jobs.AD_TABLE_DDL, jobs.MINUTE, run.location)
    sink = PartitionCommitSink(spark, run.location, run.state_dir, jobs.ad_table_policy(run.table))
    for i, (want_parts, want_rows) in enumerate(EXPECTED):
        log = topic_log(spark, f"{folder}/batch-{i}.parquet")
        rows = jobs.classify_ad_stream(log.dropDuplicates(jobs.TOPIC_KEY)).where(F.col("fate") == "stored")
        sink.process(rows, i)
        spark.catalog.refreshTable(run.table)
        assert minutes(spark, run.table) == (want_parts, want_rows), i
    assert sorted(p[2] for p in sink.flush()) == ["29"]
    spark.catalog.refreshTable(run.table)
    assert minutes(spark, run.table) == ({"23", "24", "29"}, 6)
    assert sink.flush() == []


def test_restart_after_flush_with_appended_capture(spark):
    full = tempfile.mkdtemp(prefix="capture-")
    write_capture(spark, full)
    clean = jobs.LandingRun.fresh(spark, "clean")
    jobs.land_ad_topic(spark, full, clean, max_files_per_trigger=1)

    growing = tempfile.mkdtemp(prefix="capture-")
    later = tempfile.mkdtemp(prefix="capture-later-")
    write_capture(spark, later)
    for i in range(3):
        os.rename(f"{later}/batch-{i}.parquet", f"{growing}/batch-{i}.parquet")
    run = jobs.LandingRun.fresh(spark, "growing")
    jobs.land_ad_topic(spark, growing, run, max_files_per_trigger=1)
    for i in range(3, len(BATCHES)):
        os.rename(f"{later}/batch-{i}.parquet", f"{growing}/batch-{i}.parquet")
    jobs.land_ad_topic(spark, growing, run, max_files_per_trigger=1)
    a = sorted(tuple(r) for r in jobs.read_ad_table(spark, clean.table).collect())
    b = sorted(tuple(r) for r in jobs.read_ad_table(spark, run.table).collect())
    assert a == b and len(b) == 6


def uuids(rows):
    return sorted(r["uuid"] for r in rows.collect())


def test_recovery_does_not_depend_on_file_times(spark):
    folder = tempfile.mkdtemp(prefix="capture-")
    write_capture(spark, folder)
    run = jobs.LandingRun.fresh(spark, "clock")

    def data_files():
        return [f"{d}/{f}" for d, _, fs in os.walk(run.location) for f in fs if f.endswith(".parquet")]

    sink = PartitionCommitSink(spark, run.location, run.state_dir, jobs.ad_table_policy(None))
    batches = [jobs.classify_ad_stream(topic_log(spark, f"{folder}/batch-{i}.parquet")) for i in range(2)]
    sink.process(batches[0], 0)
    for f in data_files():
        os.utime(f, (4e9, 4e9))  # the storage's clock runs far ahead
    sink.fail_after = "files"
    with pytest.raises(RuntimeError, match="injected failure"):
        sink.process(batches[1], 1)
    for f in data_files():
        if f"part-{1:012d}" in f:
            os.utime(f, (1, 1))  # ... and now far behind
    PartitionCommitSink(spark, run.location, run.state_dir, jobs.ad_table_policy(None)).process(batches[1], 1)
    assert uuids(spark.read.parquet(run.location)) == ["u0", "u1", "u2"]


@pytest.mark.parametrize("crash", [None, "move"])
def test_compaction_keeps_pending_partitions_and_later_rows(spark, crash):
    folder, later = tempfile.mkdtemp(prefix="capture-"), tempfile.mkdtemp(prefix="capture-later-")
    write_capture(spark, later)
    for i in range(3):
        os.rename(f"{later}/batch-{i}.parquet", f"{folder}/batch-{i}.parquet")
    run = jobs.LandingRun.fresh(spark, "compacted")
    jobs.land_ad_topic(spark, folder, run, max_files_per_trigger=1, flush=False)
    assert uuids(jobs.read_ad_table(spark, run.table)) == ["u0", "u1"]
    if crash:
        with pytest.raises(RuntimeError, match="injected failure"):
            jobs.compact_table(spark, run.table, run, jobs.MINUTE, fail_after=crash)
    else:
        jobs.compact_table(spark, run.table, run, jobs.MINUTE)
    assert uuids(jobs.read_ad_table(spark, run.table)) == ["u0", "u1"]
    for i in range(3, len(BATCHES)):
        os.rename(f"{later}/batch-{i}.parquet", f"{folder}/batch-{i}.parquet")
    jobs.land_ad_topic(spark, folder, run, max_files_per_trigger=1)
    rows = spark.table(run.table)
    assert uuids(rows) == ["u0", "u1", "u2", "u3", "u4", "u5"]
    assert all("-compacted-" in f for f in rows.inputFiles())


def test_one_large_partition_is_written_by_several_tasks(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 990, 'hot', 'cold') AS m")
    spread = writer_per_file(rows, ["m"], 100, 8)
    tasks = spread.withColumn("task", F.spark_partition_id()).groupBy("m").agg(F.count_distinct("task").alias("n"), F.count("*").alias("rows"))
    got = {r["m"]: (r["n"], r["rows"]) for r in tasks.collect()}
    assert got["cold"] == (1, 10) and got["hot"][0] > 3 and got["hot"][1] == 990


def test_reads_deliver_a_message_repeated_in_a_later_file_once(spark):
    root = tempfile.mkdtemp(prefix="capture-")
    os.mkdir(f"{root}/ad_feed.parquet")
    write_capture(spark, f"{root}/ad_feed.parquet")
    log = topic_log(spark, f"{root}/ad_feed.parquet", stream=True, max_files_per_trigger=1)
    streams.deliver(log, f"{root}/out", f"{root}/checkpoint", key=jobs.TOPIC_KEY)
    offsets = streams.delivered(spark, f"{root}/out", ["kafka_offset"])
    assert sorted(r[0] for r in offsets.collect()) == list(range(7))


def test_the_table_job_lands_a_stream_it_is_given(spark):
    folder = tempfile.mkdtemp(prefix="capture-")
    write_capture(spark, folder)
    broker = spark.readStream.schema(TOPIC_LOG_SCHEMA).parquet(folder).where("kafka_offset < 5").dropDuplicates(jobs.TOPIC_KEY)
    live = kafka_log(broker.selectExpr("msg_key AS key", "value", "topic", "kafka_partition AS partition",
                                       "kafka_offset AS offset", "kafka_time AS timestamp", "0 AS timestampType"))
    run = jobs.LandingRun.fresh(spark, "live")
    jobs.land_ad_topic(spark, live, run)
    assert uuids(jobs.read_ad_table(spark, run.table)) == ["u0", "u1", "u2", "u3", "u4"]


def test_files_near_their_target_for_wide_rows(spark, tmp_path):
    """The first batch rests on the assumed row size, the next on what the first one wrote."""
    policy = replace(jobs.ad_table_policy(None), target_file_bytes=4 << 20, approx_row_bytes=100, data_cols=["uuid"])
    sink = PartitionCommitSink(spark, f"{tmp_path}/data", f"{tmp_path}/state", policy)
    rows = spark.range(12_000).selectExpr("0 kafka_partition", "0L event_seconds", "0L partition_start_seconds", "'2026-05-04' logday", "'00' h", "'00' m", "id")
    wide = rows.withColumn("uuid", F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(12)]))
    sizes = []
    for batch in (0, 1):
        sink.process(wide, batch)
        sizes.append([b for f, b in sink.storage.list_files(f"{tmp_path}/data") if f"/part-{batch:012d}-" in f])
    assert max(sizes[0]) > 8 << 20 and max(sizes[1]) < 5 << 20 and sum(sizes[1]) / len(sizes[1]) > 1 << 20


def test_offsets_follow_durable_batches(spark):
    folder = tempfile.mkdtemp(prefix="capture-")
    write_capture(spark, folder)
    run = jobs.LandingRun.fresh(spark, "offsets")
    seen = []

    def publish(offsets):
        sink = PartitionCommitSink(spark, run.location, run.state_dir, jobs.ad_table_policy(run.table))
        seen.append((offsets["ad-events", 0], sink.rows_landed()))

    jobs.land_ad_topic(spark, folder, run, max_files_per_trigger=1, on_offsets=publish)
    assert seen == [(2, 2), (3, 3), (4, 4), (5, 5), (7, 6)]
