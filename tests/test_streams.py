"""Stream equals batch, and start positions, on the small captured tables."""

from pyspark.sql import functions as F

from quayside.plans import streams
from quayside.sources.capture import shard_records


def test_record_transform_stream_equals_batch(spark, data_root):
    tables = f"{data_root}/sf0.001"
    streamed = sorted(tuple(r) for r in streams.record_transform(spark, tables).collect())
    batch = streams.transform_records(shard_records(spark, f"{tables}/shard_feed.parquet"),
                                      keep=~F.col("is_sentinel"))
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert all(r[3] == r[3].strip().lower() for r in streamed)


def test_start_positions(spark, data_root):
    tables = f"{data_root}/sf0.001"
    total = shard_records(spark, f"{tables}/shard_feed.parquet").count()
    assert streams.read_from_position(spark, tables, "TRIM_HORIZON").count() == total
    assert streams.read_from_position(spark, tables, " latest").count() == 0
    at = streams.read_from_position(spark, tables, "AT_TIMESTAMP", "2026-05-08T00:00:00Z")
    want = shard_records(spark, f"{tables}/shard_feed.parquet").where("arrival_time >= '2026-05-08 00:00:00'")
    assert sorted(r[1] for r in at.collect()) == sorted(r[1] for r in want.collect())


def test_topic_scan_delivers_each_message_once(spark, data_root):
    tables = f"{data_root}/odd"
    got = streams.topic_resume(spark, tables)
    assert got.count() == got.select("source_partition", "source_offset").distinct().count()
    raw = spark.read.parquet(f"{tables}/ad_feed.parquet").where("topic = 'ad-events'")
    assert got.count() == raw.select("kafka_partition", "kafka_offset").distinct().count()


def test_day_filter_prunes_partition_directories(spark, tmp_path):
    from quayside.plans.jobs import read_device_path

    rows = [("d1", "a", 1, "2026-05-05", "06"), ("d2", "b", 2, "2026-05-06", "07")]
    spark.createDataFrame(rows, "deviceId string, name string, ctime bigint, logday string, h string") \
        .write.partitionBy("logday", "h").parquet(str(tmp_path / "p"))
    df = read_device_path(spark, str(tmp_path / "p")).where("logday = '2026-05-05'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(logday" in plan
    assert [(r["logday"], r["h"]) for r in df.collect()] == [("2026-05-05", "06")]
