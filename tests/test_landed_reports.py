"""What the landing jobs leave, against plain Python over the same captured messages."""

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from quayside.plans import commits, decoding, jobs, streams
from quayside.sinks.files import Storage

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def messages(tables, name, key):
    """Each message once, by its key."""
    return {tuple(r[k] for k in key): r for r in pq.read_table(f"{tables}/{name}.parquet").to_pylist()}


def field(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module")
def devices(tables):
    """Decoded device events: partition, offset, the three fields, day and hour."""
    rows = []
    for (part, offset), r in messages(tables, "device_feed", ("kafka_partition", "kafka_offset")).items():
        text = (r["value"] or b"").decode("utf-8", "replace").removeprefix("﻿")
        if text.strip() not in ("", "null"):
            event = json.loads(text)
            ctime = int(Decimal(str(event["ctime"])))
            at = EPOCH + dt.timedelta(seconds=int(ctime / 1000))
            rows.append((part, offset, field(event.get("deviceId")), field(event.get("name")), ctime, at.strftime("%Y-%m-%d"), at.strftime("%H")))
    return rows


@pytest.fixture(scope="module")
def shards(tables):
    return messages(tables, "shard_feed", ("shard_id", "sequence_number"))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_payload_text(spark, tables):
    want = {}
    for (part, offset), r in messages(tables, "ad_feed", ("kafka_partition", "kafka_offset")).items():
        text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        want[f"ad-events-{part}", str(offset)] = (text, None if text is None else text.encode() == r["value"])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in decoding.payload_text(spark, tables).collect()} == want


def test_device_path(spark, tables, devices):
    assert bag(decoding.hour_partitions(spark, tables)) == Counter((f"device-events-{r[0]}", str(r[1]), *r[2:]) for r in devices)
    landed = Counter(r[2:] for r in devices)
    assert bag(jobs.job_path(spark, tables)) == landed
    assert bag(jobs.job_path_restart(spark, tables)) == landed
    hours = Counter(r[5:] for r in devices)
    for report in (jobs.path_sink, jobs.object_store_target):
        assert {tuple(r)[:2]: r["rows"] for r in report(spark, tables).collect()} == hours
    assert {r["h"]: r["rows"] for r in jobs.path_table(spark, tables).collect()} == {h: n for (d, h), n in hours.items() if d == jobs.PATH_TABLE_DAY}


def test_success_markers(spark, tables, devices):
    arrivals = {k: r["kafka_time"] for k, r in messages(tables, "device_feed", ("kafka_partition", "kafka_offset")).items()}
    start = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    batches = {}
    for part, offset, _, _, ctime, *hour in devices:
        at = arrivals[part, offset]
        at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
        batches.setdefault((at - start) // dt.timedelta(seconds=10), []).append((part, ctime // 1000, tuple(hour)))
    latest, watermark, waiting, marked = {}, None, {}, {}
    for batch in sorted(batches):
        for part, seconds, hour in batches[batch]:
            latest[part] = max(latest.get(part, seconds), seconds)
            waiting.setdefault(hour, seconds - seconds % 3600)
        watermark = max(min(latest.values()) - 5, watermark if watermark is not None else -10 ** 12)
        for hour, begins in waiting.items():
            if watermark > begins + 3600:
                marked.setdefault(hour, start + dt.timedelta(seconds=10 * batch))
    got = {(r["logday"], r["h"]): r["first_marker"] and r["first_marker"].astimezone(dt.timezone.utc) for r in commits.success_files(spark, tables).collect()}
    assert got == {hour: marked.get(hour) for hour in waiting}

    run = jobs.landed_devices(spark, tables)
    marks = {tuple(re.findall("=([^/]*)", f)) for f, _ in Storage(spark).list_files(run.location) if f.endswith("/_SUCCESS") and "logday=" in f}
    assert marks == set(waiting)  # the final flush marks every hour


def test_shard_buckets(spark, tables):
    named = bag(decoding.decode_sentinel(spark, tables).where("name IS NOT NULL").drop("is_sentinel"))
    assert bag(decoding.required_field(spark, tables)) == named
    landed = bag(jobs.job_bucket(spark, tables))
    assert Counter(k[:2] for k in landed.elements()) == Counter(k[2:4] for k in named.elements())
    assert bag(jobs.job_bucket_restart(spark, tables)) == landed
    own = bag(streams.custom_bucket(spark, tables).select("deviceId", "name", "bucket"))
    assert Counter(k[:2] for k in own.elements()) == Counter(k[:2] for k in landed.elements())
    assert all(bucket == name.strip(" ").lower() for _, name, bucket in own)
    writers = {r["directory"]: r for r in streams.sink_parallelism(spark, tables).collect()}
    assert {d: r["rows"] for d, r in writers.items()} == Counter(k[2] for k in landed.elements())
    assert all(1 <= r["files"] <= r["batches"] for r in writers.values())


def test_text_sink(spark, tables, shards):
    lines = Counter(line for r in shards.values() for line in re.split("\r\n|\n|\r", r["data"].decode("utf-8", "replace")))
    assert Counter(r["line"] for r in streams.text_sink(spark, tables).collect()) == lines


def test_stream_view(spark, tables):
    decoded = decoding.decode_tolerant(spark, tables).where("ad_type IS NOT NULL").select("source_partition", "source_offset", "uuid", "ad_type")
    assert bag(streams.stream_view(spark, tables).drop("event_time")) == bag(decoded)
