"""The source envelope every reader yields.

Whatever the source (a Kafka topic, a Kinesis stream, or a captured copy of
either), records reach the decoders with the same columns:

* ``source_partition`` - topic-partition text such as ``ad-events-3``, or the shard id
* ``source_offset`` - the offset, or the shard sequence number, as decimal text
* ``arrival_time`` - broker append time, or approximate arrival time
* ``value`` - the payload bytes, unchanged

Topic envelopes also keep ``topic``, ``kafka_partition``, ``kafka_offset`` and
``msg_key``; shard envelopes keep ``partition_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC_KEY = ["topic", "kafka_partition", "kafka_offset"]
SHARD_KEY = ["shard_id", "sequence_number"]
ENVELOPE = ["source_partition", "source_offset", "arrival_time", "value"]


def topic_envelope(log: DataFrame) -> DataFrame:
    """Envelope of a captured topic log (``topic, kafka_partition, kafka_offset, kafka_time, msg_key, value``)."""
    return log.select(
        F.concat(F.col("topic"), F.lit("-"), F.col("kafka_partition").cast("string")).alias("source_partition"),
        F.col("kafka_offset").cast("string").alias("source_offset"),
        F.col("kafka_time").alias("arrival_time"),
        F.col("value"),
        F.col("topic"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.col("msg_key"),
    )


def kafka_log(records: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source under the column names of a captured topic log."""
    return records.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_time"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def shard_envelope(log: DataFrame) -> DataFrame:
    """Envelope of a captured shard log (``shard_id, sequence_number, partition_key, approximate_arrival, data``)."""
    return log.select(
        F.col("shard_id").alias("source_partition"),
        F.col("sequence_number").alias("source_offset"),
        F.col("approximate_arrival").alias("arrival_time"),
        F.col("data").alias("value"),
        F.col("partition_key"),
    )


def distinct_messages(log: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per message: rows a capture repeated (same key) collapse to one.

    Copies are whole-row repeats, so which one survives does not matter.  The
    shuffle is on the unique message key, so a hot topic partition is spread
    over all reducers rather than landing on one.
    """
    if key is None:
        key = TOPIC_KEY if "kafka_offset" in log.columns else SHARD_KEY
    return log.dropDuplicates(key)
