"""Stream reads of the captured topic and shard logs: scans, resumes, start positions, views and sinks.

Every function here runs a Structured Streaming query with a checkpoint over
a capture in ``tables_dir`` and returns what it delivered, read back from the
query's output.  Batch outputs are written per batch id with overwrite, so a
replayed batch replaces rather than repeats its rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.paths import bucket_directory
from quayside.functions.sequence import sequence_key
from quayside.operators import decode as D
from quayside.operators.envelope import ENVELOPE, SHARD_KEY, TOPIC_KEY, shard_envelope, topic_envelope
from quayside.operators.records import apply_hooks, required_name
from quayside.plans.jobs import AD_TOPIC, BUCKET_SCHEMA, LandingRun, first_position, from_position, land_shard_stream, landed_buckets
from quayside.session import run_dir
from quayside.sinks.files import Storage
from quayside.sources.capture import shard_log, topic_log
from quayside.sources.positions import resolve_start_position
from quayside.sources.shards import read_shards, split_by_shard
from quayside.streaming.rolling import land_rolling_text
from quayside.streaming.schedule import assign_batches


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def deliver(stream: DataFrame, out_dir: str, checkpoint: str, key: list[str] | None = None,
            order: list | None = None) -> None:
    """Run ``stream`` until caught up, writing each row (once per ``key``, over all batches) to a new folder per batch.

    Every attempt at a batch writes to ``out_dir/batch=<id>/attempt=<uuid>``;
    the first attempt to finish records its folder in ``out_dir/_done``, and
    only recorded folders are read.  A replayed batch thus never repeats rows,
    and nothing is overwritten.  ``order`` sorts each batch within its
    partitions, e.g. shard records by sequence number compared as integers.
    """
    storage = Storage(stream.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if storage.exists(f"{out_dir}/_done/{batch_id:012d}.json"):
            return
        rows = batch.sortWithinPartitions(*order) if order else batch
        folder = f"{out_dir}/batch={batch_id:012d}/attempt={uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        storage.write_json(f"{out_dir}/_done/{batch_id:012d}.json", {"folder": folder})

    if key:
        stream = stream.dropDuplicates(key)
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def delivered(spark: SparkSession, out_dir: str, columns: list[str], schema: str | None = None) -> DataFrame:
    """Rows of every recorded batch folder."""
    storage = Storage(spark)
    names = sorted(n for n in storage.list_dir(f"{out_dir}/_done") if n.endswith(".json") and not n.startswith("."))
    folders = [storage.read_json(f"{out_dir}/_done/{n}")["folder"] for n in names]
    if not folders:
        return spark.createDataFrame([], schema or ENVELOPE_SCHEMA).select(*columns)
    return spark.read.parquet(*folders).select(*columns)


ENVELOPE_SCHEMA = "source_partition string, source_offset string, arrival_time timestamp, value binary"


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_envelope(topic_log(spark, _path(tables_dir, "ad_feed"), AD_TOPIC, stream=True))


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the ad topic from the earliest offsets, once, with its envelope."""
    root = run_dir(spark, "topic_scan")
    deliver(_topic_stream(spark, tables_dir).select(*ENVELOPE, *TOPIC_KEY), f"{root}/out", f"{root}/checkpoint",
            key=TOPIC_KEY)
    return delivered(spark, f"{root}/out", ENVELOPE)


def topic_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read stopped and restarted from its checkpoint; all runs together deliver each message once."""
    root = run_dir(spark, "topic_resume")
    for _ in range(2):
        deliver(_topic_stream(spark, tables_dir).select(*ENVELOPE, *TOPIC_KEY), f"{root}/out",
                f"{root}/checkpoint", key=TOPIC_KEY)
    return delivered(spark, f"{root}/out", ENVELOPE)


# Start time of the timestamp-positioned topic read.
TOPIC_START_TIME = dt.datetime(2026, 5, 8, tzinfo=dt.timezone.utc)


def topic_start_offsets(log: DataFrame, at: dt.datetime) -> DataFrame:
    """Per topic partition: the first offset appended at or after ``at``, else the log end."""
    per = log.groupBy("topic", "kafka_partition").agg(
        F.min(F.when(F.col("kafka_time") >= F.lit(at), F.col("kafka_offset"))).alias("_first"),
        (F.max("kafka_offset") + 1).alias("_end"))
    return per.select("topic", "kafka_partition", F.coalesce("_first", "_end").alias("start_offset"))


def topic_start_timestamp(spark: SparkSession, tables_dir: str, at: dt.datetime = TOPIC_START_TIME) -> DataFrame:
    """A fresh topic read starting, in every partition, at the first message at or after ``at``."""
    path = _path(tables_dir, "ad_feed")
    starts = topic_start_offsets(topic_log(spark, path, AD_TOPIC), at)
    log = topic_log(spark, path, AD_TOPIC, stream=True)
    # One row per topic partition: bounded by the partition count.
    log = log.join(F.broadcast(starts), ["topic", "kafka_partition"]).where(F.col("kafka_offset") >= F.col("start_offset"))
    root = run_dir(spark, "topic_start")
    deliver(topic_envelope(log).select(*ENVELOPE, *TOPIC_KEY), f"{root}/out", f"{root}/checkpoint", key=TOPIC_KEY)
    return delivered(spark, f"{root}/out", ENVELOPE)


def _shard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_envelope(shard_log(spark, _path(tables_dir, "shard_feed"), stream=True))


def shard_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of all shards from TRIM_HORIZON, once, with its envelope, through one reader per shard."""
    root = run_dir(spark, "shard_scan")
    split_by_shard(shard_log(spark, _path(tables_dir, "shard_feed")), f"{root}/log")
    deliver(shard_envelope(read_shards(spark, f"{root}/log")).select(*ENVELOPE), f"{root}/out", f"{root}/checkpoint")
    return delivered(spark, f"{root}/out", ENVELOPE)


# Resume positions are the last records that arrived before this instant.
SHARD_RESUME_BEFORE = dt.datetime(2026, 5, 7, 12, tzinfo=dt.timezone.utc)


def shard_positions(log: DataFrame, before: dt.datetime) -> DataFrame:
    """Per shard: sequence number of the latest record that arrived before ``before`` (ties: greatest)."""
    early = log.where(F.col("approximate_arrival") < F.lit(before))
    last = early.groupBy("shard_id").agg(
        F.max(F.struct("approximate_arrival", sequence_key(F.col("sequence_number")).alias("k"),
                       "sequence_number")).alias("_last"))
    return last.select("shard_id", F.col("_last.sequence_number").alias("position"))


def shard_resume(spark: SparkSession, tables_dir: str, before: dt.datetime = SHARD_RESUME_BEFORE) -> DataFrame:
    """Records after each shard's checkpointed sequence number, compared as integers."""
    path = _path(tables_dir, "shard_feed")
    positions = shard_positions(shard_log(spark, path), before)
    log = shard_log(spark, path, stream=True)
    # One row per shard: bounded by the shard count.
    log = log.join(F.broadcast(positions), "shard_id", "left").where(
        F.col("position").isNull() | (sequence_key(F.col("sequence_number")) > sequence_key(F.col("position"))))
    root = run_dir(spark, "shard_resume")
    deliver(shard_envelope(log).select(*ENVELOPE), f"{root}/out", f"{root}/checkpoint",
            key=["source_partition", "source_offset"])
    return delivered(spark, f"{root}/out", ENVELOPE)


def read_from_position(spark: SparkSession, tables_dir: str, position: str | None,
                       initial_timestamp: str | None = None) -> DataFrame:
    """A fresh shard read at LATEST, TRIM_HORIZON or AT_TIMESTAMP; a bad position fails before reading."""
    path = _path(tables_dir, "shard_feed")
    start = first_position(spark, path, position, initial_timestamp)
    log = from_position(spark, shard_log(spark, path, stream=True), start)
    root = run_dir(spark, "start_position")
    deliver(shard_envelope(log).select(*ENVELOPE), f"{root}/out", f"{root}/checkpoint",
            key=["source_partition", "source_offset"])
    return delivered(spark, f"{root}/out", ENVELOPE)


# Settings of three fresh reads, as operators write them: a position and, for AT_TIMESTAMP, its time.
START_SETTINGS = [("TRIM_HORIZON", None), (" latest", None), ("AT_TIMESTAMP", "2026-05-08T00:00:00Z")]


def start_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a fresh shard read delivers from each kind of start position; all settings are checked before any read."""
    kinds = [resolve_start_position(*setting)[0] for setting in START_SETTINGS]
    reads = [read_from_position(spark, tables_dir, *setting).select(F.lit(kind).alias("position"), *ENVELOPE)
             for kind, setting in zip(kinds, START_SETTINGS)]
    return reads[0].unionByName(reads[1]).unionByName(reads[2])


# Name of the session view over the decoded ad stream.
AD_STREAM_VIEW = "ad_events_src"
AD_STREAM_QUERY = (f"SELECT source_partition, source_offset, uuid, ad_type, event_time "
                   f"FROM {AD_STREAM_VIEW} WHERE ad_type IS NOT NULL")


def stream_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over the decoded ad stream registered as a session view; the result stays a stream."""
    log = topic_log(spark, _path(tables_dir, "ad_feed"), AD_TOPIC, stream=True).dropDuplicates(TOPIC_KEY)
    rows = D.decoded_only(D.with_event_time(D.decode_tolerant(topic_envelope(log))))
    rows.select("source_partition", "source_offset", *D.AD_EVENT.names, "event_time").createOrReplaceTempView(AD_STREAM_VIEW)
    result = spark.sql(AD_STREAM_QUERY)
    if not result.isStreaming:
        raise RuntimeError("the view query should have stayed a stream")
    root = run_dir(spark, "stream_view")
    deliver(result, f"{root}/out", f"{root}/checkpoint")
    return delivered(spark, f"{root}/out", ["source_partition", "source_offset", "uuid", "ad_type", "event_time"],
                     "source_partition string, source_offset string, uuid string, ad_type int, event_time timestamp")


# --------------------------------------------------------------------------- shard sinks
def sink_parallelism(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    """Per bucket directory: records, 5-second arrival batches that delivered to it, and data files."""
    run = landed_buckets(spark, tables_dir)
    files = spark.read.schema(BUCKET_SCHEMA).parquet(run.location)
    per_dir = files.select(bucket_directory("name", F.col("record_name")).alias("directory"),
                           F.col("_metadata.file_path").alias("_f"))
    stats = per_dir.groupBy("directory").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_f").alias("files"))
    records = required_name(D.decode_sentinel(shard_envelope(
        shard_log(spark, _path(tables_dir, "shard_feed")).dropDuplicates(SHARD_KEY))))
    records = assign_batches(records, "arrival_time", seconds=seconds)
    batches = records.groupBy(bucket_directory("name", F.col("name")).alias("directory")).agg(
        F.count_distinct("batch").alias("batches"))
    out = stats.join(batches, "directory", "left")
    return out.select("directory", F.col("rows").cast("bigint"), F.col("batches").cast("bigint"),
                      F.col("files").cast("bigint"))


def custom_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard records routed by a caller rule - here the name folded to lower case without padding."""
    run = LandingRun.fresh(spark, "device_groups", table=False)
    rule = F.lower(F.trim(F.col("name")))
    land_shard_stream(spark, _path(tables_dir, "shard_feed"), run, bucket_rule=rule)
    rows = spark.read.schema(BUCKET_SCHEMA).parquet(run.location)
    return rows.select("deviceId", F.col("record_name").alias("name"), F.col("bucket_value").alias("bucket"),
                       bucket_directory("name", F.col("bucket_value")).alias("directory"))


def normalise_names(records: DataFrame) -> DataFrame:
    """Example record map: names trimmed and lower-cased."""
    return records.withColumn("name", F.lower(F.trim(F.col("name"))))


def record_transform(spark: SparkSession, tables_dir: str, mapper=normalise_names,
                     keep: Column | None = None) -> DataFrame:
    """A caller's record map and filter applied between decoding and the sink, on the shard stream.

    The default hooks trim and lower-case names and drop sentinel rows; the same
    hooks give the same rows on a bounded read (see ``transform_records``).
    """
    keep = ~F.col("is_sentinel") if keep is None else keep
    stream = transform_records(_shard_stream(spark, tables_dir), mapper, keep)
    root = run_dir(spark, "record_transform")
    deliver(stream, f"{root}/out", f"{root}/checkpoint", key=["source_partition", "source_offset"])
    return delivered(spark, f"{root}/out", ["source_partition", "source_offset", "deviceId", "name"],
                     "source_partition string, source_offset string, deviceId string, name string")


def transform_records(envelope: DataFrame, mapper=normalise_names, keep: Column | None = None) -> DataFrame:
    records = required_name(D.decode_sentinel(envelope))
    out = apply_hooks(records, mapper, keep)
    return out.select("source_partition", "source_offset", "deviceId", "name")


# --------------------------------------------------------------------------- text sink
HOUR_DIR_FORMAT = "%Y-%m-%d--%H"


def land_shard_text(spark: SparkSession, log_path: str, out_dir: str, state_dir: str, checkpoint: str,
                    max_lines_per_file: int = 1_000_000, continuous_interval: str | None = None) -> None:
    """Each raw shard payload as a UTF-8 line, in directories named by processing hour.

    The hour of a batch is recorded before it writes, so a replay after a crash
    writes to the same directory, replacing that batch's files.  Files roll at
    ``max_lines_per_file``; the trigger interval (at most 5 minutes) bounds
    how long a file stays open.
    """
    storage = Storage(spark)
    from quayside.functions.text import payload_text

    log = shard_log(spark, log_path, stream=True).dropDuplicates(SHARD_KEY)
    lines = shard_envelope(log).select("source_partition", "source_offset", payload_text("value").alias("value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        intent = f"{state_dir}/hours/{batch_id:012d}.json"
        rec = storage.read_json(intent)
        if rec is None:
            rec = {"hour": dt.datetime.now(dt.timezone.utc).strftime(HOUR_DIR_FORMAT)}
            storage.write_json(intent, rec)
        if storage.exists(f"{state_dir}/done/{batch_id:012d}.json"):
            return
        staged = f"{state_dir}/_staging/{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        (batch.select("value")
         .write.option("maxRecordsPerFile", max_lines_per_file).text(staged))
        target = f"{out_dir}/{rec['hour']}"
        prefix = f"part-{batch_id:012d}-"
        # Left by an interrupted attempt at this batch.
        storage.hide([f"{target}/{old}" for old in storage.list_dir(target) if old.startswith(prefix)])
        parts = sorted(p for p, _ in storage.list_files(staged, recursive=False)
                       if p.rsplit("/", 1)[1].startswith("part-"))
        storage.move_many([(p, f"{target}/{prefix}{k:05d}.txt") for k, p in enumerate(parts)])
        storage.write_json(f"{state_dir}/done/{batch_id:012d}.json", {"hour": rec["hour"], "files": len(parts)})
        # The staging folder was created by this attempt.
        storage.delete(staged, recursive=True)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=continuous_interval) if continuous_interval else writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read back from all processing-hour directories of the shard text sink."""
    root = run_dir(spark, "shard_text")
    land_shard_text(spark, _path(tables_dir, "shard_feed"), f"{root}/out", f"{root}/state", f"{root}/checkpoint")
    return spark.read.text(f"{root}/out/*").select(F.col("value").alias("line"))


def text_sink_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text file of the shard stream under the default rolling limits: its times, lines and bytes.

    The clock is the records' arrival time, so a replay of the captured log rolls its files as the live stream did.
    """
    root = run_dir(spark, "rolling_text")
    split_by_shard(shard_log(spark, _path(tables_dir, "shard_feed")), f"{root}/log")
    sink = land_rolling_text(spark, read_shards(spark, f"{root}/log"), f"{root}/text", f"{root}/state", f"{root}/checkpoint")
    return sink.closed_files().withColumnRenamed("shard", "source_partition")
