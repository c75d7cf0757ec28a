"""Rejected messages landed later, and catalog repairs; all messages and files are made up for the tests."""

import datetime as dt

import pytest

from quayside.plans import repair
from quayside.sinks import catalog
from quayside.sources.capture import TOPIC_LOG_SCHEMA

ARRIVAL = dt.datetime(2026, 5, 4, 6, 30, tzinfo=dt.timezone.utc)
PAYLOADS = [
    '{"uuid":"stored","timestamp":1777876200000}',
    "{'uuid':'it\\'s','date':{'b':[1,'q']},'ad_type':'7.9','timestamp':1777876200000}",  # 2026-05-04 06:30
    '{"uuid":"no time"}',
    '﻿{"uuid":"far","timestamp":9223372036854775807}',
    "{'uuid':'cut",
    "plain text",
    "null",
]


def write(spark, path, first):
    rows = [("ad-events", 0, first + i, ARRIVAL + dt.timedelta(minutes=i), None, p.encode()) for i, p in enumerate(PAYLOADS)]
    spark.createDataFrame(rows, TOPIC_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_repairs_change_the_catalog_once(spark, tmp_path):
    cols, table = ["logday", "h"], f"repaired_{tmp_path.name.replace('-', '_')}"
    catalog.create_partitioned_table(spark, table, "v int, logday string, h string", cols, f"{tmp_path}/data")
    spark.range(4).selectExpr("cast(id as int) v", "'2026-05-04' logday", "'0' || id h").write.partitionBy(*cols).mode("append").parquet(f"{tmp_path}/data")
    home = {h: f"file:{tmp_path}/data/logday=2026-05-04/h={h}" for h in ("00", "01", "02", "03")}
    # 00 is registered rightly, 01 at a lost place, 02 missed, 03 dropped on purpose, 09 without data.
    where = {"00": home["00"], "01": f"file:{tmp_path}/lost", "09": f"file:{tmp_path}/gone"}
    catalog.point_partitions(spark, table, cols, {("2026-05-04", h): at for h, at in where.items()})
    kind = "table_name string, partition_values array<string>, location string"
    folders = spark.createDataFrame([("t", ["2026-05-04", h], at) for h, at in home.items()], kind)
    dropped = spark.createDataFrame([("t", ["2026-05-04", "03"], None)], kind)

    def plan():
        registered = spark.createDataFrame([("t", ["2026-05-04", h], at) for h, at in where.items()], kind)
        return repair.repair_plan(registered, folders, dropped)

    actions = {r["partition_values"][1]: (r["action"], r["location"]) for r in plan().collect()}
    assert actions == {"00": ("keep", home["00"]), "01": ("move", home["01"]), "02": ("register", home["02"]), "03": ("leave", None), "09": ("unregister", None)}
    assert repair.apply_repairs(spark, plan(), "t", table, cols) == 3
    assert sorted((r["v"], r["h"]) for r in spark.table(table).collect()) == [(0, "00"), (1, "01"), (2, "02")]
    where = {h: at for h, (_, at) in actions.items() if at}
    assert repair.apply_repairs(spark, plan(), "t", table, cols) == 0
