"""Live topic reads through Spark's Kafka source, with the columns of a captured topic log.

Needs the ``spark-sql-kafka`` package on the classpath.  Progress lives in the
query's checkpoint; ``starting`` applies only to a query's first start.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.envelope import kafka_log


# A first start over a long backlog reads it in batches of at most this many messages.
BATCH_MESSAGES = 100_000_000


def starting_options(starting: str | dict | dt.datetime = "earliest") -> dict[str, str]:
    """Spark Kafka options for a first start: 'earliest', 'latest', per-partition offsets, or a time."""
    if isinstance(starting, dt.datetime):
        millis = int(starting.replace(tzinfo=starting.tzinfo or dt.timezone.utc).timestamp() * 1000)
        return {"startingTimestamp": str(millis), "startingOffsetsByTimestampStrategy": "latest"}
    if isinstance(starting, dict):
        # {topic: {partition: offset}}, e.g. from a consumer group's commits.
        return {"startingOffsets": json.dumps({t: {str(p): o for p, o in ps.items()} for t, ps in starting.items()})}
    return {"startingOffsets": starting}


def read_topic(spark: SparkSession, brokers: str, topic: str, starting: str | dict | dt.datetime = "earliest",
               group_id: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Unbounded read of one topic by broker list, as the landing jobs take it."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("failOnDataLoss", "true")
              .option("maxOffsetsPerTrigger", str(BATCH_MESSAGES)))
    for k, v in starting_options(starting).items():
        reader = reader.option(k, v)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_log(reader.load())


def group_start_offsets(starts: DataFrame) -> dict:
    """``{topic: {partition: offset}}`` from a (topic, kafka_partition, start_offset) table.

    The table has one row per topic partition, so collecting it is bounded.
    """
    out: dict = {}
    for r in starts.collect():
        out.setdefault(r["topic"], {})[int(r["kafka_partition"])] = int(r["start_offset"])
    return out
