"""Captured message logs as batch or streaming sources.

A capture is a Parquet table of messages as a consumer read them: a topic log
(``topic, kafka_partition, kafka_offset, kafka_time, msg_key, value``) or a
shard log (``shard_id, sequence_number, partition_key, approximate_arrival,
data``).  Read as a stream, new capture files are picked up as they land and
progress is recorded in the query's checkpoint, exactly as for a live broker.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.envelope import shard_envelope, topic_envelope
from quayside.sinks.files import Storage

TOPIC_LOG_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, "
    "msg_key binary, value binary"
)
SHARD_LOG_SCHEMA = (
    "shard_id string, sequence_number string, partition_key string, "
    "approximate_arrival timestamp, data binary"
)


# A first start over a long backlog reads it in batches of at most this size, in capture files.
BATCH_BYTES = 64 * 1024 ** 3


def read_log(spark: SparkSession, path: str, schema: str, stream: bool = False,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a capture table, as a bounded DataFrame or as a stream."""
    if not stream:
        return spark.read.schema(schema).parquet(path)
    reader, folder = spark.readStream.schema(schema).format("parquet"), path
    if not Storage(spark).is_folder(path):
        # A streaming file source needs a folder; a single file becomes folder plus name filter.
        folder, name = posixpath.split(path)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.load(folder)


def topic_log(spark: SparkSession, path: str, topic: str | None = None, stream: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The captured topic log, restricted to one topic when given."""
    log = read_log(spark, path, TOPIC_LOG_SCHEMA, stream, max_files_per_trigger)
    return log.where(F.col("topic") == topic) if topic else log


def shard_log(spark: SparkSession, path: str, stream: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    return read_log(spark, path, SHARD_LOG_SCHEMA, stream, max_files_per_trigger)


def topic_messages(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Envelope of every distinct message of a captured topic (capture copies collapsed)."""
    log = topic_log(spark, path, topic).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    return topic_envelope(log)


def shard_records(spark: SparkSession, path: str) -> DataFrame:
    """Envelope of every distinct record of a captured shard stream."""
    return shard_envelope(shard_log(spark, path).dropDuplicates(["shard_id", "sequence_number"]))
