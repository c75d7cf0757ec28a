"""The hourly report and archive of a landed table, over two runs with late and retried events; all events are made up."""

import datetime as dt
import json
from collections import Counter

from quayside.plans import hours, jobs
from quayside.sources.capture import TOPIC_LOG_SCHEMA

T0 = dt.datetime(2026, 5, 4, 6, 0, tzinfo=dt.timezone.utc)
#: Per capture file: uuid, ad type and minute of each event.
FIRST = [("a", 1, 0), ("a", 1, 0), ("b", 1, 1), ("", 1, 1), ("", 1, 1), (None, None, 2), (None, None, 2), ("c", 2, 70), ("A", 1, 0)]
LATE = [("d", 1, 5), ("a", 1, 0), ("e", 3, 200)]


def write(spark, path, events, offset):
    rows = []
    for i, (uuid, kind, minute) in enumerate(events):
        at = T0 + dt.timedelta(minutes=minute)
        value = json.dumps({"uuid": uuid, "ad_type": kind, "timestamp": int(at.timestamp() * 1000)}).encode()
        rows.append(("ad-events", 0, offset + i, T0 + dt.timedelta(hours=4), None, value))
    spark.createDataFrame(rows, TOPIC_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def hour(minute):
    return f"{6 + minute // 60:02d}"


def test_report_and_archive_follow_the_table(spark, tmp_path):
    path = f"{tmp_path}/ads.parquet"
    run = jobs.LandingRun.fresh(spark, "ads_minute")
    report = hours.HourReport(spark, run.table, f"{run.state_dir}/report")
    archive = hours.HourArchive(spark, run.table, f"{run.table}_hours", f"{tmp_path}/archive")
    events = []
    for part, rewritten in ((FIRST, {"06", "07"}), (LATE, {"06", "09"})):
        write(spark, path, part, len(events))
        events += part
        jobs.land_ad_topic(spark, path, run, on_commit=report.update)
        want = {(hour(m), k): [0, set()] for _, k, m in events}
        for u, k, m in events:
            want[hour(m), k][0] += 1
            want[hour(m), k][1] |= {u} - {None}
        assert {(r["h"], r["ad_type"]): (r["events"], r["uuids"]) for r in report.read().collect()} == {k: (n, len(u)) for k, (n, u) in want.items()}

        assert {h for _, h in archive.update()} == rewritten
        assert archive.update() == []
        once = Counter({e: 1 if e[0] else n for e, n in Counter(events).items()})
        got = spark.table(archive.table).collect()
        assert Counter((r["uuid"], r["ad_type"], (r["timestamp"] // 1000 - int(T0.timestamp())) // 60) for r in got) == once
        assert all(r["h"] == hour((r["timestamp"] // 1000 - int(T0.timestamp())) // 60) for r in got)
