"""Column functions and small operators on rows the tests build, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions.paths import escape_path_value, unescape_path_value
from quayside.plans.metastore import partition_start_time, replay_partition_events


def test_escape_matches_spark_writer_and_round_trips(spark, tmp_path):
    values = ["a/b", "x=y", "数据", "007", "100%", "a\x01b", "{[]}^?*:#'\"\\", "plain", ".hidden"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "name string, i int")
    df.write.partitionBy("name").parquet(str(tmp_path / "t"))
    written = sorted(p.name for p in (tmp_path / "t").iterdir() if p.name.startswith("name="))
    ours = sorted(r[0] for r in df.select(F.concat(F.lit("name="), escape_path_value(F.col("name")))).collect())
    assert ours == written
    back = df.select("name", unescape_path_value(escape_path_value(F.col("name"))).alias("u")).collect()
    assert all(r["name"] == r["u"] for r in back)
    empty = spark.createDataFrame([("",), (None,)], "v string").select(escape_path_value(F.col("v"))).collect()
    assert [r[0] for r in empty] == ["__HIVE_DEFAULT_PARTITION__"] * 2


def test_unescape_accepts_either_case_and_keeps_stray_percent(spark):
    df = spark.createDataFrame([("x%3dy",), ("%%41",), ("a%2",), ("__HIVE_DEFAULT_PARTITION__",)], "v string")
    assert [r[0] for r in df.select(unescape_path_value(F.col("v"))).collect()] == ["x=y", "%A", "a%2", None]


def test_partition_start_time_needs_exact_digits(spark):
    rows = [(["2026-05-04", "06", "23"],), (["2026-05-04", "6"],), (["2026-05-04", "06"],),
            (["2026-02-30", "00", "00"],), (["2026-05-04", "24", "00"],), (["2026-05-04"],)]
    df = spark.createDataFrame(rows, "v array<string>")
    got = [r[0] for r in df.select(F.unix_seconds(partition_start_time(F.col("v")))).collect()]
    start = int(dt.datetime(2026, 5, 4, 6, 23, tzinfo=dt.timezone.utc).timestamp())
    assert got == [start, None, start - 23 * 60, None, None, None]


def test_partition_event_replay(spark):
    t = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    ev = [
        (1, t, "ADD_PARTITION", "a", "loc1"), (2, t + dt.timedelta(1), "ADD_PARTITION", "a", "loc2"),
        (3, t + dt.timedelta(2), "ALTER_PARTITION", "a", "loc3"),
        (4, t, "ALTER_PARTITION", "b", "x"), (5, t + dt.timedelta(1), "ADD_PARTITION", "b", "loc"),
        (6, t, "ADD_PARTITION", "c", "c1"), (7, t + dt.timedelta(1), "DROP_PARTITION", "c", None),
        (8, t, "ADD_PARTITION", "d", "d1"), (9, t + dt.timedelta(1), "DROP_PARTITION", "d", None),
        (10, t + dt.timedelta(2), "ADD_PARTITION", "d", "d2"),
    ]
    df = spark.createDataFrame([(i, ts, k, "db", "t", [p], loc) for i, ts, k, p, loc in ev],
                               "event_id bigint, event_time timestamp, event_type string, db_name string, "
                               "table_name string, partition_values array<string>, location string")
    got = {r["partition_values"][0]: (r["location"], r["last_event_id"]) for r in replay_partition_events(df).collect()}
    assert got == {"a": ("loc3", 3), "b": ("loc", 5), "d": ("d2", 10)}
