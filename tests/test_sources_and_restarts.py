"""Captures in every form of path, start positions that survive a restart, and decoded values at their edges."""

import datetime as dt
import json

import pytest

from quayside.operators.decode import DEVICE_RECORD, decode_sentinel, decode_tolerant
from quayside.plans import decoding, jobs
from quayside.sources.capture import SHARD_LOG_SCHEMA, TOPIC_LOG_SCHEMA, topic_log
from quayside.sources.shards import read_shards, split_by_shard

T0 = dt.datetime(2026, 10, 25, 1, 30, 20, tzinfo=dt.timezone.utc)


def ad(offset, name="u", at=T0):
    value = f'{{"uuid": "{name}{offset}", "timestamp": {int(at.timestamp() * 1000)}}}'
    return ("ad-events", 0, offset, at, b"key", value.encode())


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def streamed(spark, log):
    out = []
    query = log.writeStream.foreachBatch(lambda batch, _: out.extend(batch.collect())).trigger(availableNow=True).start()
    query.awaitTermination()
    return sorted(r["kafka_offset"] for r in out)


def test_a_capture_reads_the_same_through_every_form_of_path(spark, folder):
    spark.createDataFrame([ad(0), ad(1)], TOPIC_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/ads.parquet")
    single = next(p for p in spark.read.parquet(f"{folder}/ads.parquet").inputFiles())
    for path in (f"{folder}/ads.parquet", f"file://{folder}/ads.parquet", single):
        assert streamed(spark, topic_log(spark, path, stream=True)) == [0, 1]


def test_start_offsets_hold_after_a_crash_in_the_first_batch(spark, folder):
    path = f"{folder}/ads.parquet"
    spark.createDataFrame([ad(i) for i in range(4)], TOPIC_LOG_SCHEMA).write.parquet(path)
    starts = spark.createDataFrame([("ad-events", 0, 2)], "topic string, kafka_partition int, start_offset bigint")
    run = jobs.LandingRun.fresh(spark, "ads_minute")
    with pytest.raises(Exception, match="injected failure"):
        jobs.land_ad_topic(spark, path, run, start_offsets=starts, fail_after="files", flush=False)
    jobs.land_ad_topic(spark, path, run, start_offsets=starts)
    assert sorted(r["uuid"] for r in jobs.read_ad_table(spark, run.table).collect()) == ["u2", "u3"]


def test_partitions_added_after_a_migration_are_landed(spark, folder):
    path = f"{folder}/ads.parquet"
    spark.createDataFrame([ad(i) for i in range(4)], TOPIC_LOG_SCHEMA).write.parquet(path)
    starts = spark.createDataFrame([("ad-events", 0, 2)], "topic string, kafka_partition int, start_offset bigint")
    run = jobs.LandingRun.fresh(spark, "ads_minute")
    jobs.land_ad_topic(spark, path, run, start_offsets=starts)
    added = [("ad-events", 7, *ad(i, "new")[2:]) for i in range(2)]
    spark.createDataFrame([ad(4), *added], TOPIC_LOG_SCHEMA).write.mode("append").parquet(path)
    jobs.land_ad_topic(spark, path, run, start_offsets=starts)
    assert sorted(r["uuid"] for r in jobs.read_ad_table(spark, run.table).collect()) == ["new0", "new1", "u2", "u3", "u4"]


def test_latest_keeps_new_records_of_every_shard(spark, folder):
    def record(shard, number, minute):
        data = f'{{"deviceId": "d{number}", "name": "n"}}'
        return (f"shardId-{shard}", str(number), "k", T0 + dt.timedelta(minutes=minute), data.encode())

    path = f"{folder}/shards.parquet"
    spark.createDataFrame([record(0, 9, 0), record(1, 1, 30)], SHARD_LOG_SCHEMA).write.parquet(path)
    run = jobs.LandingRun.fresh(spark, "device_buckets", table=False)
    jobs.land_shard_stream(spark, path, run, position="LATEST")
    spark.createDataFrame([record(0, 10, 5), record(1, 2, 31)], SHARD_LOG_SCHEMA).write.mode("append").parquet(path)
    jobs.land_shard_stream(spark, path, run, position="LATEST")
    assert sorted(r["deviceId"] for r in jobs.read_buckets(spark, run.location).collect()) == ["d10", "d2"]


def test_a_grown_capture_is_landed_anew(spark, folder):
    path = f"{folder}/ad_feed.parquet"
    spark.createDataFrame([ad(0)], TOPIC_LOG_SCHEMA).write.parquet(path)
    assert jobs.job_hive(spark, folder).count() == 1
    spark.createDataFrame([ad(1)], TOPIC_LOG_SCHEMA).write.mode("append").parquet(path)
    assert jobs.job_hive(spark, folder).count() == 2


def test_local_minutes_start_where_their_events_lie_when_clocks_go_back(spark, folder):
    spark.createDataFrame([ad(0), ad(1, at=T0 - dt.timedelta(hours=1))], TOPIC_LOG_SCHEMA).write.parquet(f"{folder}/ad_feed.parquet")
    rows = decoding.zone_partitions(spark, folder, "Europe/Berlin").selectExpr("source_offset", "h", "m", "unix_seconds(partition_start) AS s").collect()
    start = int(T0.timestamp()) - 20
    assert sorted((str(r["source_offset"]), r["h"], r["m"], r["s"]) for r in rows) == [("0", "02", "30", start), ("1", "02", "30", start - 3600)]


@pytest.mark.parametrize("decode", [decode_sentinel, lambda env: decode_tolerant(env, DEVICE_RECORD)])
def test_numbers_become_their_shortest_decimal_text(spark, decode):
    numbers = {"1e2": "100", "1e-7": "0.0000001", "2.50": "2.5", "100": "100", "-0.5": "-0.5"}
    rows = [("s", str(i), T0, f'{{"deviceId": {n}, "name": "x"}}'.encode()) for i, n in enumerate(numbers)]
    env = spark.createDataFrame(rows, "source_partition string, source_offset string, arrival_time timestamp, value binary")
    got = {r["source_offset"]: r["deviceId"] for r in decode(env).collect()}
    assert [got[str(i)] for i in range(len(numbers))] == list(numbers.values())


@pytest.mark.parametrize("named", [None, True])
def test_every_bucket_reads_back_whole(spark, folder, named):
    names = ["a/b", "007", "", ".hidden", "__HIVE_DEFAULT_PARTITION__", "x"] + ([] if named else ["x" * 500, "x" * 499 + "y"])
    rows = [("shardId-0", str(i), "k", T0, json.dumps({"deviceId": f"d{i}", "name": n}).encode()) for i, n in enumerate(names)]
    path = f"{folder}/shard_feed.parquet"
    spark.createDataFrame(rows, SHARD_LOG_SCHEMA).write.parquet(path)
    run = jobs.LandingRun.fresh(spark, "device_buckets", table=False)
    jobs.land_shard_stream(spark, path, run, named_directories=named)
    got = {r["deviceId"]: (r["name"], r["directory"]) for r in jobs.read_buckets(spark, run.location).collect()}
    assert [got[f"d{i}"][0] for i in range(len(names))] == names
    if not named:
        assert len({d for _, d in got.values()}) == len(names) - 1
        read = {r["read_name"]: r["rows"] for r in jobs.bucket_sink(spark, folder).collect()}
        assert read == {**{n: 1 for n in names if n not in ("", "__HIVE_DEFAULT_PARTITION__")}, None: 2}


def test_each_shard_has_its_own_reader_and_position(spark, folder):
    """Numbers above 2**64 whose text order differs from their order as integers; record 9 is captured twice."""
    big = 10 ** 30

    def capture(numbers, name):
        rows = [(f"shardId-{s}", str(n), "k", T0 + dt.timedelta(seconds=n % 97), b"\xff{%d}" % n) for s, n in numbers]
        split_by_shard(spark.createDataFrame(rows + rows[:1], SHARD_LOG_SCHEMA), f"{folder}/{name}")
        return {(f"shardId-{s}", str(n)) for s, n in numbers}

    read = []

    def run(name):
        stream = read_shards(spark, f"{folder}/{name}")

        def handle(batch, _):
            parts = batch.rdd.glom().collect()
            assert all(len({r["shard_id"] for r in part}) <= 1 for part in parts)
            assert all([int(r["sequence_number"]) for r in part] == sorted(int(r["sequence_number"]) for r in part) for part in parts)
            read.extend(r for part in parts for r in part)

        stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    first = [(0, 9), (0, 10), (0, big), (1, 5)]
    want = capture(first, "log")
    run("log")
    assert sorted((r["shard_id"], r["sequence_number"]) for r in read) == sorted(want)
    assert {r["sequence_number"]: (r["approximate_arrival"], bytes(r["data"])) for r in read}["10"] == (T0.replace(tzinfo=None) + dt.timedelta(seconds=10), b"\xff{10}")
    read.clear()
    capture(first + [(0, big + 1), (1, 11), (2, 1)], "grown")
    positions = {"shardId-0": str(big), "shardId-1": "5"}
    rest = read_shards(spark, f"{folder}/grown", after=positions)
    rest.writeStream.foreachBatch(lambda b, _: read.extend(b.collect())).trigger(availableNow=True).start().awaitTermination()
    assert sorted((r["shard_id"], r["sequence_number"]) for r in read) == [("shardId-0", str(big + 1)), ("shardId-1", "11"), ("shardId-2", "1")]
