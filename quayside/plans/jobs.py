"""The three landing jobs, run as Structured Streaming queries, and reads of what they land.

* ``land_ad_topic`` - ad topic to a minute-partitioned external catalog table:
  tolerant decode, partitions registered once the watermark passes them.
* ``land_device_topic`` - device topic to an hour-partitioned Parquet path:
  strict decode, ``_SUCCESS`` marker once the watermark passes each hour.
* ``land_shard_stream`` - shard stream to Parquet bucketed by the ``name`` field,
  sentinel rows for unparsable records, nameless records dropped.

Each job reads its source as a stream with a checkpoint, so a stop or a crash
anywhere resumes where it left off.  The functions named after a query take
``(spark, tables_dir)``, run the job over the captured logs in that folder
into a fresh location under the session's shared folder, and return what a
reader sees afterwards.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urllib.parse import urlparse

from quayside.functions.sequence import sequence_after, sequence_key
from quayside.functions.paths import bucket_digest, bucket_directory, unescape_path_value
from quayside.functions.times import minute_values, hour_values, utc_wallclock
from quayside.operators import decode as D
from quayside.operators.envelope import SHARD_KEY, TOPIC_KEY, shard_envelope, topic_envelope
from quayside.operators.records import required_name
from quayside.session import run_dir, unique_name
from quayside.sinks import catalog
from quayside.sinks.files import Storage
from quayside.sources.capture import shard_log, topic_log
from quayside.sources.positions import resolve_start_position
from quayside.streaming.committer import CommitPolicy, PartitionCommitSink, writer_per_file
from quayside.streaming.copies import FirstCopies

AD_TOPIC = "ad-events"
DEVICE_TOPIC = "device-events"
AD_COLUMNS = ["uuid", "date", "ad_type", "ad_type_name", "timestamp"]
AD_TABLE_DDL = ("uuid string, date string, ad_type int, ad_type_name string, timestamp bigint, "
                "logday string, h string, m string")
DEVICE_COLUMNS = ["deviceId", "name", "ctime"]
DEVICE_PATH_SCHEMA = "deviceId string, name string, ctime bigint, logday string, h string"
MINUTE = ["logday", "h", "m"]
HOUR = ["logday", "h"]
# Checkpoint (trigger) intervals of the jobs when run continuously.
TABLE_JOB_TRIGGER = "10 seconds"
PATH_JOB_TRIGGER = "10 seconds"
BUCKET_JOB_TRIGGER = "5 seconds"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _topic_source(spark: SparkSession, source: str | DataFrame, topic: str, max_files: int | None) -> DataFrame:
    """The messages of a topic from a live stream or from a capture, whose files may repeat messages."""
    if isinstance(source, DataFrame):
        return source.where(F.col("topic") == topic)
    return topic_log(spark, source, topic, stream=True, max_files_per_trigger=max_files)


def _trigger(writer, continuous_interval: str | None):
    if continuous_interval:
        return writer.trigger(processingTime=continuous_interval)
    return writer.trigger(availableNow=True)


def run_stream(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, continuous_interval: str | None = None) -> None:
    """Give each micro-batch to ``handle``, until the source is consumed or forever when continuous."""
    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    _trigger(writer, continuous_interval).start().awaitTermination()


def each_message_once(spark: SparkSession, run: LandingRun, land: Callable[[DataFrame, int], None], repeats: bool) -> Callable[[DataFrame, int], None]:
    """A handler of micro-batches that gives ``land`` the rows of each batch, without copies if the source ``repeats`` messages."""
    copies = FirstCopies(spark, f"{run.state_dir}/delivered")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (copies.of(batch, batch_id) if repeats else batch).persist()
        try:
            if repeats:
                copies.record(rows, batch_id)
            land(rows, batch_id)
        finally:
            rows.unpersist()

    return handle


# --------------------------------------------------------------------------- ad topic -> table
@dataclass
class LandingRun:
    """Where one run of a landing job keeps its output and state.

    ``fields`` are columns that the ad table holds besides its own, as
    expressions over a message's payload ``text``.
    """

    location: str
    state_dir: str
    checkpoint: str
    table: str | None = None
    fields: dict[str, Column] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, table: bool = True) -> "LandingRun":
        root = run_dir(spark, label)
        return cls(location=f"{root}/data", state_dir=f"{root}/state", checkpoint=f"{root}/checkpoint",
                   table=unique_name(label) if table else None)


def classify_ad_stream(log: DataFrame) -> DataFrame:
    """Decoded ad messages with fate, event time, minute partition values and partition start."""
    rows = D.classify_ad_messages(topic_envelope(log))
    rows = rows.select("*", *minute_values(utc_wallclock(F.col("event_seconds"))))
    start = F.col("event_seconds") - F.pmod(F.col("event_seconds"), F.lit(60))
    return rows.withColumn("partition_start_seconds", start)


def with_fields(rows: DataFrame, fields: dict[str, Column]) -> DataFrame:
    return rows.select("*", *[value.alias(name) for name, value in fields.items()])


def ad_table_policy(table: str | None, fields: Iterable[str] = ()) -> CommitPolicy:
    return CommitPolicy(partition_cols=MINUTE, delay_seconds=60, table=table, data_cols=[*AD_COLUMNS, *fields],
                        approx_row_bytes=256)


def create_ad_table(spark: SparkSession, run: LandingRun) -> None:
    """Create the run's minute-partitioned table if absent."""
    catalog.create_partitioned_table(spark, run.table, AD_TABLE_DDL, MINUTE, run.location,
                                     {"partition.time-extractor.timestamp-pattern": "$logday $h:$m:00",
                                      "sink.partition-commit.delay": "1 min"})


def successor_file(run: LandingRun) -> str:
    """Exists once another run has taken over the table."""
    return f"{run.state_dir}/successor.json"


class GroupOffsetLog:
    """Consumer-group offsets committed after each durably written batch.

    Kept as small JSON files beside the job's state, one per batch, each holding
    for every partition read so far the offset after its last consumed message.  They serve
    monitoring and migration; the checkpoint alone decides where a restart resumes.
    ``publish`` receives them as ``{(topic, partition): offset}``, to commit them to the brokers.  A batch
    that is replayed after a crash publishes again, so no commit is missed.
    """

    def __init__(self, spark: SparkSession, state_dir: str, group_id: str | None,
                 publish: Callable[[dict[tuple[str, int], int]], None] | None = None):
        self.publish = publish
        self.storage = Storage(spark)
        self.dir = f"{state_dir}/group_offsets"
        self.group_id = group_id

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        ends = batch.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("o")).collect()
        # Each record is cumulative (every partition seen so far), and offsets never decrease.
        offsets = self.latest()
        for r in ends:
            k = f"{r['topic']}|{r['kafka_partition']}"
            offsets[k] = max(int(r["o"]), offsets.get(k, 0))
        self.storage.write_json(f"{self.dir}/{batch_id:012d}.json", {"group_id": self.group_id, "offsets": offsets})
        if self.publish:
            self.publish({(k.rsplit("|", 1)[0], int(k.rsplit("|", 1)[1])): o for k, o in offsets.items()})

    def latest(self) -> dict[str, int]:
        """The group's committed offsets: the newest record, which holds every partition."""
        names = sorted(n for n in self.storage.list_dir(self.dir) if n.endswith(".json") and not n.startswith("."))
        if not names:
            return {}
        return dict(self.storage.read_json(f"{self.dir}/{names[-1]}")["offsets"])


def land_ad_topic(spark: SparkSession, source: str | DataFrame, run: LandingRun, *, topic: str = AD_TOPIC,
                  start_offsets: DataFrame | None = None, group_id: str | None = None,
                  continuous_interval: str | None = None, max_files_per_trigger: int | None = None,
                  flush: bool = True, fail_after: str | None = None,
                  source_options: dict[str, str] | None = None,
                  on_commit: Callable[[list[list[str]], str], None] | None = None,
                  on_offsets: Callable[[dict[tuple[str, int], int]], None] | None = None,
                  repeats: bool | None = None) -> PartitionCommitSink:
    """Run the ad-topic table job until the log is consumed (or forever when continuous).

    ``source`` is a captured topic log, or a live stream with the columns of one.
    ``start_offsets`` (topic, kafka_partition, start_offset) is saved on first
    start and holds for the whole run; later values are ignored.  Rejected messages are
    written beside the table, one folder per batch.  ``on_commit`` is called with the partitions that each
    batch, or the final flush, has registered.  ``on_offsets`` is called after each durably written batch with the
    next offset of every partition read so far.  ``repeats`` says whether the
    source may hold a message more than once; by default a capture may, and a live stream may not.
    """
    storage = Storage(spark)
    storage.check_scheme(run.location)
    if storage.exists(successor_file(run)):
        raise ValueError(f"another run has taken over {run.table}; continue with the one that the upgrade returned")
    if run.table:
        # The stream's source definition lives in the catalog beside the table;
        # a matching stored definition is reused, a conflicting one refused.
        where = {"connector": "capture", "path": source} if isinstance(source, str) else {"connector": "stream"}
        spec = {**where, "topic": topic, "format": "json",
                "json.ignore-parse-errors": "true", "json.fail-on-missing-field": "false",
                **{k: v for k, v in (source_options or {}).items()}}
        if group_id:
            spec["group.id"] = group_id
        catalog.ensure_source_definition(spark, f"{run.table}_src", spec, f"{run.state_dir}/source_definition")
        create_ad_table(spark, run)
    sink = PartitionCommitSink(spark, run.location, run.state_dir, ad_table_policy(run.table, run.fields), fail_after=fail_after, on_commit=on_commit)
    offsets_log = GroupOffsetLog(spark, run.state_dir, group_id, on_offsets) if group_id or on_offsets else None
    rejects_dir = f"{run.state_dir}/rejects"

    log = _topic_source(spark, source, topic, max_files_per_trigger)
    saved_starts = f"{run.state_dir}/start_offsets"
    if start_offsets is not None and not storage.exists(f"{run.checkpoint}/offsets") and not storage.exists(f"{saved_starts}/_SUCCESS"):
        start_offsets.select("topic", "kafka_partition", "start_offset").write.mode("overwrite").parquet(saved_starts)
    if storage.exists(f"{saved_starts}/_SUCCESS"):
        starts = spark.read.parquet(saved_starts)
        # One row per topic partition: bounded by the partition count.
        # A partition added to the topic later has no start offset and is read from its beginning.
        log = log.join(F.broadcast(starts), ["topic", "kafka_partition"], "left") \
            .where(F.coalesce(F.col("kafka_offset") >= F.col("start_offset"), F.lit(True))).drop("start_offset")
    rows = with_fields(classify_ad_stream(log), run.fields).observe(
        "decode", F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("fate") == "stored").alias("stored"),
        F.count_if(F.col("fate") == "rejected").alias("rejected"))
    # Only what is stored is kept while a batch is worked on.
    rows = rows.select(*TOPIC_KEY, "source_partition", "source_offset", "arrival_time", "fate", "reason",
                       F.when(F.col("fate") == "rejected", F.col("text")).alias("payload"),
                       *AD_COLUMNS, *run.fields, *MINUTE, "event_seconds", "partition_start_seconds")

    def land(rows: DataFrame, batch_id: int) -> None:
        extra = None
        if not sink.has_written(batch_id):
            # Each attempt writes its rejects to a new folder; the ledger names the one that counts.
            rejects = f"{rejects_dir}/batch={batch_id:012d}/attempt={uuid.uuid4().hex[:12]}"
            (rows.where(F.col("fate") == "rejected").select("source_partition", "source_offset", "arrival_time", "payload", "reason")
             .write.parquet(rejects))
            extra = {"rejects": rejects}
        sink.process(rows.where(F.col("fate") == "stored"), batch_id, extra=extra)
        if offsets_log:
            offsets_log.commit(rows, batch_id)

    handle = each_message_once(spark, run, land, isinstance(source, str) if repeats is None else repeats)
    run_stream(rows, handle, run.checkpoint, continuous_interval)
    if flush:
        sink.flush()
    return sink


def read_ad_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*AD_COLUMNS, *MINUTE)


# Landing runs done in this session, by application, job and capture files.  Reports
# over a landed table inspect the run instead of landing the same capture again.
_LANDED: dict[tuple, LandingRun] = {}


def _landing_key(spark: SparkSession, job: str, capture: str) -> tuple:
    """Changes as soon as a file is added to the capture or rewritten with another size."""
    return (spark.sparkContext.applicationId, job, capture, *sorted(Storage(spark).list_files(capture)))


AD_GROUP = "ads-hive-loader"


def landed_ads(spark: SparkSession, tables_dir: str) -> LandingRun:
    """The ad table job run once over the captured ad topic (with group offset commits)."""
    key = _landing_key(spark, "ads_minute", _path(tables_dir, "ad_feed"))
    run = _LANDED.get(key)
    if run is None or not spark.catalog.tableExists(run.table):
        run = LandingRun.fresh(spark, "ads_minute")
        land_ad_topic(spark, _path(tables_dir, "ad_feed"), run, group_id=AD_GROUP)
        _LANDED[key] = run
    return run


def job_hive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad topic landed in a minute-partitioned catalog table, read through the catalog after a final flush."""
    return read_ad_table(spark, landed_ads(spark, tables_dir).table)


def table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per minute partition of the landed ad table, read through the catalog."""
    return job_hive(spark, tables_dir).groupBy(*MINUTE).agg(F.count(F.lit(1)).alias("rows"))


def group_offset_commit(spark: SparkSession, tables_dir: str, group_id: str = "ads-hive-loader") -> DataFrame:
    """The group's committed offsets after the table job consumed the ad topic."""
    if group_id == AD_GROUP:
        run = landed_ads(spark, tables_dir)
    else:
        run = LandingRun.fresh(spark, "ads_minute")
        land_ad_topic(spark, _path(tables_dir, "ad_feed"), run, group_id=group_id)
    latest = GroupOffsetLog(spark, run.state_dir, group_id).latest()
    rows = [(k.split("|")[0], int(k.split("|")[1]), v) for k, v in sorted(latest.items())]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, committed_offset bigint")


def job_group_migration(spark: SparkSession, tables_dir: str, group_id: str = "ads-hive-loader") -> DataFrame:
    """First start of the table job from the consumer group's committed offsets."""
    from quayside.plans.feeds import group_start_offsets

    starts = group_start_offsets(spark, tables_dir, group_id, AD_TOPIC)
    run = LandingRun.fresh(spark, "ads_minute")
    land_ad_topic(spark, _path(tables_dir, "ad_feed"), run, start_offsets=starts)
    return read_ad_table(spark, run.table)


def job_hive_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table job killed after its files landed, after the write was recorded, and after registering."""
    run = LandingRun.fresh(spark, "ads_minute")
    path = _path(tables_dir, "ad_feed")
    for step in ("files", "write", "commit"):
        try:
            land_ad_topic(spark, path, run, fail_after=step, flush=False)
        except StreamingQueryException as err:
            if "injected failure" not in str(err):
                raise
    land_ad_topic(spark, path, run)
    return read_ad_table(spark, run.table)


# Bounds of the one-day backfill.
BACKFILL_FROM = dt.datetime(2026, 5, 6, tzinfo=dt.timezone.utc)
BACKFILL_TO = dt.datetime(2026, 5, 7, tzinfo=dt.timezone.utc)


def backfill_ads(spark: SparkSession, log: DataFrame, run: LandingRun) -> None:
    """Bounded load of ad messages into a fresh minute table, registering every partition at the end."""
    catalog.create_partitioned_table(spark, run.table, AD_TABLE_DDL, MINUTE, run.location)
    rows = classify_ad_stream(log.dropDuplicates(TOPIC_KEY)).where(F.col("fate") == "stored")
    (rows.select(*AD_COLUMNS, *MINUTE).hint("rebalance", *MINUTE)
     .write.mode("append").option("maxRecordsPerFile", ad_table_policy(None).rows_per_file)
     .partitionBy(*MINUTE).parquet(run.location))
    spark.sql(f"MSCK REPAIR TABLE {catalog.quote_ident(run.table)} ADD PARTITIONS")


def backfill_range(spark: SparkSession, tables_dir: str, start: dt.datetime = BACKFILL_FROM,
                   end: dt.datetime = BACKFILL_TO) -> DataFrame:
    """One day of retained ad messages loaded into a fresh table, all partitions registered at the end."""
    log = topic_log(spark, _path(tables_dir, "ad_feed"), AD_TOPIC)
    log = log.where((F.col("kafka_time") >= F.lit(start)) & (F.col("kafka_time") < F.lit(end)))
    run = LandingRun.fresh(spark, "ads_backfill")
    backfill_ads(spark, log, run)
    return read_ad_table(spark, run.table)


# --------------------------------------------------------------------------- device topic -> path
def classify_device_stream(log: DataFrame) -> DataFrame:
    """Strictly decoded device events (the query fails on malformed input) with hour values."""
    rows = D.decode_strict(topic_envelope(log), D.DEVICE_EVENT)
    rows = D.require_event_time(rows, "ctime")
    rows = D.with_event_time(rows, "ctime")
    rows = rows.select("*", *hour_values(utc_wallclock(F.col("event_seconds"))))
    return rows.withColumn("partition_start_seconds", F.col("event_seconds") - F.pmod(F.col("event_seconds"), F.lit(3600)))


def device_events(spark: SparkSession, source: str | DataFrame, topic: str = DEVICE_TOPIC, max_files: int | None = None) -> DataFrame:
    """The device topic as a stream of decoded events, each once, from a capture or a live stream."""
    log = _topic_source(spark, source, topic, max_files)
    return classify_device_stream(log if isinstance(source, DataFrame) else log.dropDuplicates(TOPIC_KEY))


def device_path_policy() -> CommitPolicy:
    return CommitPolicy(partition_cols=HOUR, delay_seconds=3600, success_marker=True, data_cols=DEVICE_COLUMNS,
                        approx_row_bytes=128)


def land_device_topic(spark: SparkSession, source: str | DataFrame, run: LandingRun, *, topic: str = DEVICE_TOPIC,
                      continuous_interval: str | None = None, max_files_per_trigger: int | None = None,
                      flush: bool = True, fail_after: str | None = None, repeats: bool | None = None) -> PartitionCommitSink:
    """Run the device-topic path job over a capture or a live stream; raises when any payload is malformed.

    ``repeats`` is as in :func:`land_ad_topic`.
    """
    Storage(spark).check_scheme(run.location)
    sink = PartitionCommitSink(spark, run.location, run.state_dir, device_path_policy(), fail_after=fail_after)
    rows = classify_device_stream(_topic_source(spark, source, topic, max_files_per_trigger)).select(
        *TOPIC_KEY, *DEVICE_COLUMNS, *HOUR, "event_seconds", "partition_start_seconds")
    handle = each_message_once(spark, run, sink.process, isinstance(source, str) if repeats is None else repeats)
    run_stream(rows, handle, run.checkpoint, continuous_interval)
    if flush:
        sink.flush()
    return sink


def read_device_path(spark: SparkSession, location: str) -> DataFrame:
    """The path read back with an explicit schema: logday and h stay zero-padded strings."""
    return spark.read.schema(DEVICE_PATH_SCHEMA).option("basePath", location).parquet(location)


def landed_devices(spark: SparkSession, tables_dir: str) -> LandingRun:
    """The device path job run once over the captured device topic."""
    key = _landing_key(spark, "devices_hourly", _path(tables_dir, "device_feed"))
    run = _LANDED.get(key)
    if run is None or not Storage(spark).exists(run.location):
        run = LandingRun.fresh(spark, "devices_hourly", table=False)
        land_device_topic(spark, _path(tables_dir, "device_feed"), run)
        _LANDED[key] = run
    return run


def job_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device topic landed in an hour-partitioned path, read back with an explicit schema."""
    return read_device_path(spark, landed_devices(spark, tables_dir).location)


def path_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hour directory of the landed device path."""
    return job_path(spark, tables_dir).groupBy(*HOUR).agg(F.count(F.lit(1)).alias("rows"))


def object_store_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device path job with its target given as a ``file://`` URI; rows per hour read back from it."""
    run = LandingRun.fresh(spark, "devices_hourly", table=False)
    uri = run.location if "://" in run.location else "file://" + run.location
    run = LandingRun(location=uri, state_dir=run.state_dir, checkpoint=run.checkpoint)
    land_device_topic(spark, _path(tables_dir, "device_feed"), run)
    return read_device_path(spark, uri).groupBy(*HOUR).agg(F.count(F.lit(1)).alias("rows"))


# Day queried through the registered path table.
PATH_TABLE_DAY = "2026-05-05"


def path_table(spark: SparkSession, tables_dir: str, day: str = PATH_TABLE_DAY) -> DataFrame:
    """Rows per hour of one day of the device path, queried through a partitioned table."""
    run = landed_devices(spark, tables_dir)
    view = unique_name("devices_hourly")
    read_device_path(spark, run.location).createOrReplaceTempView(view)
    return spark.sql(f"SELECT logday, h, count(*) AS rows FROM {view} WHERE logday = {catalog.sql_string(day)} "
                     "GROUP BY logday, h")


def job_path_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The path job killed after each step of a batch and restarted; equals one uninterrupted run."""
    run = LandingRun.fresh(spark, "devices_hourly", table=False)
    path = _path(tables_dir, "device_feed")
    for step in ("files", "write", "commit"):
        try:
            land_device_topic(spark, path, run, fail_after=step, flush=False)
        except StreamingQueryException as err:
            if "injected failure" not in str(err):
                raise
    land_device_topic(spark, path, run)
    return read_device_path(spark, run.location)


# --------------------------------------------------------------------------- shard stream -> buckets
BUCKET_SCHEMA = "deviceId string, record_name string, bucket_value string, shard_id string, sequence_number string"
# Storage that refuses directory names over 255 bytes, by URI scheme.
SHORT_NAME_STORAGE = {"", "file", "hdfs", "viewfs"}


def decode_shard_stream(log: DataFrame) -> DataFrame:
    """Sentinel-decoded, named shard records with their escaped bucket directory."""
    rows = required_name(D.decode_sentinel(shard_envelope(log)))
    return rows.withColumn("directory", bucket_directory("name", F.col("name")))


def start_file(run: LandingRun) -> str:
    """Where the bucket job keeps the position that its first start began at."""
    return f"{run.state_dir}/start_position.json"


def first_position(spark: SparkSession, log_path: str, position: str | None, initial_timestamp: str | None) -> dict:
    """Where a first start begins, as a record to keep; LATEST is the last record of each shard at this moment."""
    kind, at = resolve_start_position(position, initial_timestamp)
    start = {"position": kind, "at": at.isoformat() if at else None}
    if kind == "LATEST":
        last = F.max_by("sequence_number", sequence_key(F.col("sequence_number")))
        start["after"] = [list(row) for row in shard_log(spark, log_path).groupBy("shard_id").agg(last).collect()]
    return start


def from_position(spark: SparkSession, log: DataFrame, start: dict) -> DataFrame:
    """The records of a shard log from a kept start position on."""
    if start["position"] == "AT_TIMESTAMP":
        log = log.where(F.col("approximate_arrival") >= F.lit(dt.datetime.fromisoformat(start["at"])))
    if start.get("after"):
        # One row per shard.
        seen = F.broadcast(spark.createDataFrame(start["after"], "shard_id string, _last string"))
        return log.join(seen, "shard_id", "left").where(sequence_after(F.col("sequence_number"), F.col("_last"))).drop("_last")
    return log


def land_shard_stream(spark: SparkSession, source: str | DataFrame, run: LandingRun, *, position: str | None = "TRIM_HORIZON",
                      initial_timestamp: str | None = None, writers_per_bucket: int = 1,
                      continuous_interval: str | None = None, max_files_per_trigger: int | None = None,
                      bucket_rule: F.Column | None = None, named_directories: bool | None = None) -> None:
    """Run the shard bucket job: Parquet in one directory per distinct name.

    ``source`` is a captured shard log, or a live stream with the columns of one,
    which its connector has already positioned.
    The native file sink logs committed files in ``_spark_metadata``, so
    readers never see files of a failed attempt.  Records are repartitioned by
    name first: one writer, hence one new file, per bucket and batch
    (``writers_per_bucket`` spreads a hot bucket over more writers).
    ``bucket_rule`` replaces the name field as the directory value with any
    caller-supplied expression over the decoded record.  Object stores get
    ``name=<value>`` directories.  Local disks and HDFS cannot hold every such
    name, so there all buckets lie in ``bucket=<digest>`` directories;
    ``named_directories`` overrides the choice.  The files themselves keep the
    whole name and bucket value, so readers see the same rows either way.
    """
    storage = Storage(spark)
    storage.check_scheme(run.location)
    if storage.exists(successor_file(run)):
        raise ValueError(f"another run has taken over {run.location}; continue with the one that the erasure returned")
    log = source
    if isinstance(source, str):
        start = storage.read_json(start_file(run))
        if start is None:
            start = first_position(spark, source, position, initial_timestamp)
            storage.write_json(start_file(run), start)
        log = from_position(spark, shard_log(spark, source, stream=True, max_files_per_trigger=max_files_per_trigger), start)
        # Capture copies collapse in the stream's state, keyed by record: exact,
        # spread over state partitions, and never dropping a late record.
        log = log.dropDuplicates(SHARD_KEY)
    rows = decode_shard_stream(log)
    bucket = F.col("name") if bucket_rule is None else bucket_rule
    if named_directories is None:
        named_directories = urlparse(run.location).scheme not in SHORT_NAME_STORAGE
    folder = "name" if named_directories else "bucket"
    rows = rows.select("deviceId", F.col("name").alias("record_name"), bucket.alias("bucket_value"),
                       F.col("source_partition").alias("shard_id"), F.col("source_offset").alias("sequence_number"),
                       (bucket if named_directories else bucket_digest("name", bucket)).alias(folder))
    if writers_per_bucket > 1:
        salt = F.pmod(F.xxhash64("deviceId", "record_name"), F.lit(writers_per_bucket))
        rows = rows.repartition(folder, salt)
    else:
        rows = rows.repartition(folder)
    writer = (rows.writeStream.format("parquet").partitionBy(folder)
              .option("checkpointLocation", run.checkpoint).option("path", run.location))
    query = _trigger(writer, continuous_interval).start()
    query.awaitTermination()


def carried_over(location: str) -> str:
    """Where the records lie that an earlier run of the bucket job has left to the one that writes to ``location``."""
    return f"{location}-carried-over"


def bucket_files(spark: SparkSession, location: str) -> DataFrame:
    """Stored records as the files hold them: those in the sink's log, and those carried over."""
    storage = Storage(spark)
    earlier = [carried_over(location)] if storage.exists(carried_over(location)) else []
    folders = [location, *earlier] if not earlier or storage.exists(location) else earlier
    reads = [spark.read.schema(BUCKET_SCHEMA).parquet(folder) for folder in folders]
    return reads[0] if len(reads) == 1 else reads[0].unionByName(reads[1])


def read_buckets(spark: SparkSession, location: str) -> DataFrame:
    """Records read back through the sink's log; ``name`` is the raw value kept in the files."""
    rows = bucket_files(spark, location)
    return rows.select("deviceId", F.col("record_name").alias("name"),
                       bucket_directory("name", F.col("record_name")).alias("directory"))


def landed_buckets(spark: SparkSession, tables_dir: str) -> LandingRun:
    """The shard bucket job run once over the captured shard stream."""
    key = _landing_key(spark, "device_buckets", _path(tables_dir, "shard_feed"))
    run = _LANDED.get(key)
    if run is None or not Storage(spark).exists(run.location):
        run = LandingRun.fresh(spark, "device_buckets", table=False)
        land_shard_stream(spark, _path(tables_dir, "shard_feed"), run)
        _LANDED[key] = run
    return run


def job_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard stream landed as Parquet bucketed by name, read back once the input ends."""
    return read_buckets(spark, landed_buckets(spark, tables_dir).location)


def job_bucket_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket job stopped inside a batch, restarted, and restarted again; each record read back once."""
    run = LandingRun.fresh(spark, "device_buckets", table=False)
    path = _path(tables_dir, "shard_feed")
    fails = F.when(F.pmod(F.xxhash64("source_offset"), F.lit(7)) == 0, F.raise_error(F.lit("injected failure"))).otherwise(F.col("name"))
    try:
        land_shard_stream(spark, path, run, bucket_rule=fails)
    except StreamingQueryException as err:
        if "injected failure" not in str(err):
            raise
    land_shard_stream(spark, path, run, position="LATEST")
    land_shard_stream(spark, path, run, position="LATEST")
    return read_buckets(spark, run.location)


def bucket_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written directory: records in it and the name value a reader gets back."""
    rows = job_bucket(spark, tables_dir).groupBy("directory").agg(F.count(F.lit(1)).alias("rows"))
    value = F.substring("directory", len("name=") + 1, 1 << 30)
    return rows.select("directory", unescape_path_value(value).alias("read_name"), "rows")


# --------------------------------------------------------------------------- reports over landed files
def _file_stats(rows: DataFrame, part_cols: list[str]) -> DataFrame:
    """Per partition: rows, data files and the largest file, from the files' own metadata."""
    per_file = rows.select(*part_cols, F.col("_metadata.file_path").alias("_f"),
                           F.col("_metadata.file_size").alias("_b")) \
        .groupBy(*part_cols, "_f").agg(F.count(F.lit(1)).alias("_n"), F.max("_b").alias("_b"))
    return per_file.groupBy(*part_cols).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("files"), F.max("_b").alias("max_file_bytes"))


def file_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute partition of the landed ad table: rows, data files and the largest file's size."""
    run = landed_ads(spark, tables_dir)
    stats = _file_stats(spark.table(run.table), MINUTE)
    return stats.select(*MINUTE, F.col("rows").cast("bigint"), F.col("files").cast("bigint"),
                        F.col("max_file_bytes").cast("bigint"))


def compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute partition: rows, the 10-second batches that delivered to it, and its visible files."""
    from quayside.plans.commits import stored_ads_batched

    run = landed_ads(spark, tables_dir)
    stats = _file_stats(spark.table(run.table), MINUTE)
    batches = stored_ads_batched(spark, tables_dir).groupBy(*MINUTE).agg(
        F.count_distinct("batch").alias("batches"))
    out = stats.join(batches, MINUTE, "left")
    return out.select(*MINUTE, F.col("rows").cast("bigint"), F.col("batches").cast("bigint"),
                      F.col("files").cast("bigint"))


def metastore_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions registered after the last 10-second batch and before any flush, with the rows readers see.

    A second catalog table is laid over the landed files and given exactly
    the partitions the replayed watermark committed; everything else stays
    invisible to its readers.
    """
    from quayside.plans.commits import ad_commit_schedule

    run = landed_ads(spark, tables_dir)
    view_table = unique_name("ads_minute_committed")
    catalog.create_partitioned_table(spark, view_table, AD_TABLE_DDL, MINUTE, run.location)
    committed = ad_commit_schedule(spark, tables_dir).where(F.col("first_batch").isNotNull()).select(*MINUTE)
    # One row per committed partition: registration statements are built on the driver.
    catalog.add_partitions(spark, view_table, MINUTE, [list(r) for r in committed.collect()])
    return spark.table(view_table).groupBy(*MINUTE).agg(F.count(F.lit(1)).alias("rows"))


def compact_table(spark: SparkSession, table: str, run: LandingRun, part_cols: list[str],
                  target_bytes: int = 128 * 1024 * 1024, approx_row_bytes: int = 256,
                  fail_after: str | None = None) -> str:
    """Rewrite every partition, registered or pending, into files of about ``target_bytes`` under a new root.

    Run only while the stream is stopped.  The job's state records the new
    root before the catalog changes, so a restart finishes an interrupted
    switch before it writes, and late rows stay visible.
    """
    sink = PartitionCommitSink(spark, run.location, run.state_dir, ad_table_policy(table, run.fields), fail_after=fail_after)
    root = sink.current_root()
    if not sink.storage.exists(root):
        return root
    sink.hide_unfinished(sink.last_ledger()["batch"] + 1)
    new_root = f"{run.location.rstrip('/')}-compacted-{unique_name('c')}"
    rows_per_file = max(1, target_bytes // approx_row_bytes)
    rows = spark.read.schema(spark.table(table).schema).parquet(root)
    (writer_per_file(rows, part_cols, rows_per_file).write
     .option("maxRecordsPerFile", rows_per_file)
     .partitionBy(*part_cols).parquet(new_root))
    sink.move_root(new_root)
    return new_root


def batch_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partition of the landed ad table rewritten into ~128 MB files at a new location."""
    run = LandingRun.fresh(spark, "ads_minute")
    land_ad_topic(spark, _path(tables_dir, "ad_feed"), run)
    before = spark.table(run.table).groupBy(*MINUTE).agg(F.count(F.lit(1)).alias("rows_before"))
    # Counted before the rewrite (a reliable checkpoint in the shared folder),
    # since the partitions are about to move.
    before = before.checkpoint(eager=True)
    compact_table(spark, run.table, run, MINUTE)
    after = _file_stats(spark.table(run.table), MINUTE).select(
        *MINUTE, F.col("rows").alias("rows_after"), F.col("files").alias("files_after"))
    out = before.join(after, MINUTE, "full_outer")
    return out.select(*MINUTE, F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
                      F.col("files_after").cast("bigint"))
