"""Device tables against SQL over the whole topic, for any split into batches and after a crash."""

import pytest
from pyspark.errors import StreamingQueryException

from quayside.plans import devices, jobs
from quayside.sources.capture import topic_log
from tests.compare import normalized


@pytest.fixture(scope="module")
def captured(spark, data_root, tmp_path_factory):
    """The device topic in ten capture files whose order has nothing to do with event time, and its decoded rows for SQL."""
    folder = tmp_path_factory.mktemp("devices")
    log = topic_log(spark, f"{data_root}/sf0.001/device_feed.parquet")
    log.repartition(10, "msg_key", "kafka_offset").write.parquet(f"{folder}/capture")
    rows = jobs.classify_device_stream(log.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]))
    rows.select("deviceId", "name", "ctime", "arrival_time", "kafka_partition", "kafka_offset").write.parquet(f"{folder}/events")
    return folder


def expected(folder, sql):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW device_events AS SELECT * FROM read_parquet('{folder}/events/*.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def same(got, folder, sql):
    cols, want = expected(folder, sql)
    assert got.columns == cols and normalized(got.collect(), cols) == normalized(want, cols)


def test_tables_survive_a_crash_and_any_batches(spark, captured, tmp_path):
    latest = devices.latest_table(spark, f"{tmp_path}/latest")
    sessions = devices.session_table(spark, f"{tmp_path}/sessions")
    calls = []

    def fails_once(events):
        calls.append(1)
        if len(calls) == 4:  # the latest-event table already holds this batch
            raise RuntimeError("injected failure")
        return devices.session_rows(events)

    tables = [(latest, devices.latest_rows), (sessions, fails_once)]
    with pytest.raises(StreamingQueryException, match="injected failure"):
        devices.update_device_tables(spark, f"{captured}/capture", f"{tmp_path}/checkpoint", tables, max_files_per_trigger=1)
    devices.update_device_tables(spark, f"{captured}/capture", f"{tmp_path}/checkpoint", tables, max_files_per_trigger=1)
    assert len(calls) > 10
    same(devices.read_latest(latest), captured, devices.DEVICE_LATEST_SQL)
    same(devices.read_sessions(sessions), captured, devices.DEVICE_SESSIONS_SQL)


def test_registered_tables_equal_one_pass(spark, captured, data_root):
    same(devices.device_latest(spark, f"{data_root}/sf0.001"), captured, devices.DEVICE_LATEST_SQL)
    same(devices.device_sessions(spark, f"{data_root}/sf0.001"), captured, devices.DEVICE_SESSIONS_SQL)


def test_pauses_at_and_over_the_limit(spark):
    limit = devices.PAUSE_MS
    times = [0, limit, 2 * limit + 1, -5, 2 * limit + 2]
    rows = spark.createDataFrame([("made-up", t, t, 1) for t in times], devices.SESSION_SCHEMA)
    got = devices.merge_sessions(limit)(rows).collect()
    assert sorted((r["start_ms"], r["end_ms"], r["events"]) for r in got) == [(-5, limit, 3), (2 * limit + 1, 2 * limit + 2, 2)]
