"""Decoding reports over the ad topic, the device topic and the device shard stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.paths import bucket_directory, bucket_label as raw_bucket_label
from quayside.functions.text import is_valid_utf8, payload_text as text_of
from quayside.functions.times import hour_values, minute_values, utc_wallclock, zone_wallclock
from quayside.operators import decode as D
from quayside.operators.envelope import topic_envelope
from quayside.operators.records import required_name
from quayside.sources.capture import shard_records, topic_log, topic_messages

AD_TOPIC = "ad-events"
DEVICE_TOPIC = "device-events"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def ad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_messages(spark, _path(tables_dir, "ad_feed"), AD_TOPIC)


def device_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_messages(spark, _path(tables_dir, "device_feed"), DEVICE_TOPIC)


def shard_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_records(spark, _path(tables_dir, "shard_feed"))


def classified_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ad message with its decode status, event time and fate."""
    return D.classify_ad_messages(ad_messages(spark, tables_dir))


def ads_as_captured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ad message with its fate, decoded where it is read; see :func:`each_once`."""
    return D.classify_ad_messages(topic_envelope(topic_log(spark, _path(tables_dir, "ad_feed"), AD_TOPIC)))


def each_once(rows: DataFrame) -> DataFrame:
    """Rows of captured messages without copies.

    Select few columns first, ``source_partition`` and ``kafka_offset`` among them: these alone are shuffled and
    sorted then, and no payloads.
    """
    return rows.repartition("source_partition", "kafka_offset").dropDuplicates(["kafka_offset", "source_partition"])


def stored_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad messages the table job stores, with ``logday``, ``h`` and ``m``."""
    rows = classified_ads(spark, tables_dir).where(F.col("fate") == "stored")
    return rows.select("*", *minute_values(utc_wallclock(F.col("event_seconds"))))


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad message's payload as text (invalid UTF-8 replaced) and whether it was valid."""
    msgs = ad_messages(spark, tables_dir)
    return msgs.select(
        "source_partition", "source_offset",
        text_of("value").alias("text"), is_valid_utf8("value").alias("valid_utf8"),
    )


def decode_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad payloads decoded tolerantly: undecodable payloads give no row, unfit fields NULL."""
    rows = D.decoded_only(D.decode_tolerant(ad_messages(spark, tables_dir)))
    return rows.select("source_partition", "source_offset", *D.AD_EVENT.names)


def decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device payloads decoded strictly: one malformed payload or field fails the query."""
    rows = D.decode_strict(device_messages(spark, tables_dir), D.DEVICE_EVENT)
    return rows.select("source_partition", "source_offset", *D.DEVICE_EVENT.names)


def decode_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard records decoded, each unparsable one replaced by the sentinel row."""
    rows = D.decode_sentinel(shard_messages(spark, tables_dir))
    return rows.select("source_partition", "source_offset", "deviceId", "name", "is_sentinel")


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad messages the tolerant decode cannot store, with raw text and reason."""
    rows = classified_ads(spark, tables_dir).where(F.col("fate") == "rejected")
    return rows.select(
        "source_partition", "source_offset", "arrival_time",
        F.col("text").alias("payload"), "reason",
    )


def decode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source partition: messages = skipped + rejected + stored."""
    rows = classified_ads(spark, tables_dir)
    return rows.groupBy("source_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("fate") == "skipped").alias("skipped"),
        F.count_if(F.col("fate") == "rejected").alias("rejected"),
        F.count_if(F.col("fate") == "stored").alias("stored"),
    )


def decode_missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each decodable ad payload: absent fields, JSON-null fields, unknown key count."""
    rows = D.decoded_only(D.decode_tolerant(ad_messages(spark, tables_dir)))
    rows = D.missing_fields(rows)
    return rows.select("source_partition", "source_offset", "missing", "null_fields", "unknown")


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-second UTC event time of each decodable ad message."""
    rows = D.decoded_only(classified_ads(spark, tables_dir))
    return rows.select("source_partition", "source_offset", "timestamp", "event_time")


def minute_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, hour and minute partition values of each stored ad event."""
    return stored_ads(spark, tables_dir).select("source_partition", "source_offset", "logday", "h", "m")


def zone_partitions(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Minute partition values in a configured zone, with the local minute's start instant."""
    rows = classified_ads(spark, tables_dir).where(F.col("fate") == "stored")
    local = zone_wallclock(F.col("event_seconds"), zone)
    rows = rows.withColumn("_local", local)
    return rows.select(
        "source_partition", "source_offset", *minute_values(F.col("_local")),
        # Counted back from the event itself: a local minute that occurs twice a year has two starts.
        F.timestamp_seconds(F.col("event_seconds") - F.second("_local")).alias("partition_start"),
    )


def strict_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded device events with day and hour values; fails on any unusable ctime."""
    rows = D.decode_strict(device_messages(spark, tables_dir), D.DEVICE_EVENT)
    rows = D.require_event_time(rows, "ctime")
    rows = D.with_event_time(rows, "ctime")
    return rows.select("*", *hour_values(utc_wallclock(F.col("event_seconds"))))


def hour_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and hour partition values of each strictly decoded device event."""
    return strict_devices(spark, tables_dir).select(
        "source_partition", "source_offset", "deviceId", "name", "ctime", "logday", "h"
    )


def named_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentinel-decoded shard records that carry a name."""
    return required_name(D.decode_sentinel(shard_messages(spark, tables_dir)))


def required_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard records without a name dropped; empty names and sentinel rows kept."""
    return named_records(spark, tables_dir).select("source_partition", "source_offset", "deviceId", "name")


def bucket_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record name: raw bucket label, escaped directory, and record count."""
    counts = named_records(spark, tables_dir).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "name",
        raw_bucket_label("name", F.col("name")).alias("label"),
        bucket_directory("name", F.col("name")).alias("directory"),
        "rows",
    )


# What the variant type calls each kind of JSON value; all other type names are numbers.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def field_types(decoded: DataFrame) -> DataFrame:
    """Each top-level field of decoded payloads with its JSON type; a repeated key counts once, with its last value.

    Adds ``field`` and ``json_type`` to the payload's columns, in one row per field.
    """
    fields = F.from_json(D.json_text(F.col("text")), "map<string,variant>")
    keys = F.reverse(F.map_keys("_fields"))
    entries = F.filter(F.map_entries("_fields"), lambda e, i: F.array_position(keys, e["key"]) == F.size(keys) - i)
    rows = decoded.withColumn("_fields", fields).withColumn("_entry", F.explode(entries)).drop("_fields")
    name = F.regexp_extract(F.schema_of_variant("_entry.value"), "^[A-Z]+", 0)
    kind = F.coalesce(F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])[name], F.lit("number"))
    return rows.select("*", F.col("_entry.key").alias("field"), kind.alias("json_type")).drop("_entry")


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that decodable ad payloads carry, with how many messages and since when."""
    # Objects inside payloads may repeat keys as well; the last value wins there too.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    decoded = D.decoded_only(D.parse_payloads(ad_messages(spark, tables_dir), D.AD_EVENT)).select("text", "arrival_time")
    return field_types(decoded).groupBy("field", "json_type").agg(
        F.first(F.col("field").isin(D.AD_EVENT.names)).alias("in_schema"), F.count(F.lit(1)).alias("messages"),
        F.min("arrival_time").alias("first_seen"), F.max("arrival_time").alias("last_seen"))
