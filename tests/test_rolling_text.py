"""Rolling text files against a record-by-record simulation, over any split into batches; the records are made up."""

import datetime as dt
import glob
import random

import pytest

from quayside.sources.capture import SHARD_LOG_SCHEMA
from quayside.streaming.rolling import RollingLimits, RollingTextSink

T0 = dt.datetime(2026, 5, 4, 6, 40, tzinfo=dt.timezone.utc)
LIMITS = RollingLimits(max_bytes=40)


def records():
    rng, rows = random.Random(5), []
    for shard in ("shardId-0", "shardId-1"):
        at = T0
        for n in range(120):
            at += dt.timedelta(seconds=rng.choice([0, 20, 60, 200, 299, 300, 301]))
            rows.append((shard, str(n), "k", at, rng.choice([b"", b"one", b"two\nlines", "éé".encode(), b"\xff", b"x" * 41])))
    return rows


def simulate(rows):
    """Closed files, in order: shard, directory, first and last record, closing time, and content."""
    files, current = [], {}
    for shard, _, _, at, data in rows:
        directory = at.strftime("%Y-%m-%d--%H")
        f = current.get(shard)
        if f and (f["full"] or at >= min(f["first"] + dt.timedelta(minutes=15), f["last"] + dt.timedelta(minutes=5)) or f["dir"] != directory):
            f = None
        if f is None:
            f = current[shard] = {"shard": shard, "dir": directory, "first": at, "text": b"", "full": False}
            files.append(f)
        f["last"], f["text"] = at, f["text"] + data.decode(errors="replace").encode() + b"\n"
        f["full"] = len(f["text"]) > LIMITS.max_bytes
    for f in files:
        f["closed"] = f["last"] if f["full"] else min(f["first"] + dt.timedelta(minutes=15), f["last"] + dt.timedelta(minutes=5))
    return files


@pytest.mark.parametrize("size", [1000, 37])
def test_files_match_a_simulation(spark, tmp_path, size):
    rows = records()
    sink = RollingTextSink(spark, f"{tmp_path}/text", f"{tmp_path}/state", LIMITS)
    for batch, start in enumerate(range(0, len(rows), size)):
        part = spark.createDataFrame(rows[start:start + size], SHARD_LOG_SCHEMA)
        sink.process(part, batch)
        sink.process(part, batch)  # a batch that completed is not written again
    sink.flush()
    sink.flush()
    want = simulate(rows)
    naive = [{k: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for k, v in f.items()} for f in want]
    got = sorted(tuple(r) for r in sink.closed_files().collect())
    assert got == sorted((f["shard"], f["dir"], f["first"], f["last"], f["closed"], f["text"].count(b"\n"), len(f["text"])) for f in naive)
    assert sorted(open(p, "rb").read() for p in glob.glob(f"{tmp_path}/text/*/*.txt")) == sorted(f["text"] for f in want)


def test_a_crash_before_the_record_leaves_no_second_copy(spark, tmp_path, monkeypatch):
    rows = records()
    sink = RollingTextSink(spark, f"{tmp_path}/text", f"{tmp_path}/state", LIMITS)
    part = spark.createDataFrame(rows, SHARD_LOG_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(sink.storage, "write_json", lambda *a: (_ for _ in ()).throw(RuntimeError("killed")))
        with pytest.raises(RuntimeError, match="killed"):
            sink.process(part, 0)
    again = RollingTextSink(spark, f"{tmp_path}/text", f"{tmp_path}/state", LIMITS)
    again.process(part, 0)
    again.flush()
    assert sorted(open(p, "rb").read() for p in glob.glob(f"{tmp_path}/text/*/*.txt")) == sorted(f["text"] for f in simulate(rows))
