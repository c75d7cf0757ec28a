"""Decoders: golden cases, and the tolerant decoder against a brute-force Python decoder."""

import datetime as dt
import decimal
import json
import re

import pytest
from pyspark.sql import functions as F

from quayside.operators import decode as D
from quayside.plans import decoding
from quayside.sources.capture import TOPIC_LOG_SCHEMA

SCHEMA = D.RecordSchema((("name", "string"), ("n", "int")))

# Payload, tolerant result (None = no row), sentinel name (None = dropped by the name filter).
CASES = [
    ('{"name":"a","n":1}', ("a", 1), "a"),
    ('{"name":"a"}', ("a", None), "a"),
    ('{"name":"a","n":"12"}', ("a", 12), "a"),
    ('{"name":"a","n":1.9}', ("a", 1), "a"),
    ('{"name":"a","n":"x"}', ("a", None), "a"),
    ('{"name":"a","n":3000000000}', ("a", None), "a"),
    ('{"name":7}', ("7", None), "7"),
    ('{"name":{"k":1}}', ('{"k":1}', None), "error"),
    ('{"name":"a","name":"b"}', ("b", None), "b"),
    ('{"Name":"a"}', (None, None), None),
    ("{}", (None, None), None),
    ('{"name":"a"', None, "error"),
    ('[{"name":"a"}]', None, "error"),
    ("{'name':'a'}", None, "a"),
    ("{name:a}", None, "error"),
    ('{"name":"a"} x', ("a", None), "a"),
    ("null", "skip", "error"),
    ("", "skip", "error"),
]


def envelope(spark, payloads):
    rows = [("t-0", str(i), None, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "source_partition string, source_offset string, arrival_time timestamp, value binary")


def test_tolerant_golden(spark):
    env = envelope(spark, [c[0] for c in CASES] + [None])
    out = {r["source_offset"]: r for r in D.decode_tolerant(env, SCHEMA).collect()}
    for i, (_, want, _) in enumerate(CASES):
        r = out[str(i)]
        if want == "skip":
            assert r["status"] == D.SKIPPED
        elif want is None:
            assert r["status"] == D.UNDECODABLE
        else:
            assert r["status"] == D.DECODED and (r["name"], r["n"]) == want, (CASES[i], r)
    assert out[str(len(CASES))]["status"] == D.SKIPPED


def test_sentinel_golden(spark):
    schema = D.RecordSchema((("deviceId", "string"), ("name", "string")))
    env = envelope(spark, [c[0] for c in CASES])
    out = {r["source_offset"]: r for r in D.decode_sentinel(env, schema).collect()}
    for i, (_, _, want) in enumerate(CASES):
        assert out[str(i)]["name"] == want, (CASES[i], out[str(i)])


def test_strict_fails_on_bad_field_even_when_only_counting(spark):
    env = envelope(spark, ['{"name":"a","n":1}', '{"name":"a","n":"x"}'])
    with pytest.raises(Exception):
        D.decode_strict(env, SCHEMA).count()
    ok = envelope(spark, ['{"name":"a","n":"7"}', "null", ""])
    assert [r["n"] for r in D.decode_strict(ok, SCHEMA).collect()] == [7]


def test_strict_fails_on_unparsable_payload(spark):
    env = envelope(spark, ["{'name':'a'}"])
    with pytest.raises(Exception):
        D.decode_strict(env, SCHEMA).select("source_offset").collect()


# --- brute force -------------------------------------------------------------
_WS = " \t\n\r"
INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _number(v, kind):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        d = decimal.Decimal(v.strip() if isinstance(v, str) else repr(v) if isinstance(v, float) else str(v))
    except decimal.InvalidOperation:
        return None
    if not d.is_finite():
        return None
    i = int(d)
    lo, hi = INT_RANGE[kind]
    return i if lo <= i <= hi else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def brute_force_tolerant(payload: bytes | None):
    if payload is None:
        return "skip"
    text = payload.decode("utf-8", errors="replace")
    if text == "" or re.fullmatch(r"\s*null\s*", text):
        return "skip"
    body = text.lstrip(_WS)
    try:
        obj, _ = json.JSONDecoder().raw_decode(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return (_text(obj.get("uuid")), _text(obj.get("date")), _number(obj.get("ad_type"), "int"),
            _text(obj.get("ad_type_name")), _number(obj.get("timestamp"), "bigint"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tolerant_matches_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    msgs = decoding.ad_messages(spark, tables)
    got = {(r["source_partition"], r["source_offset"]): r
           for r in D.decode_tolerant(msgs).select("source_partition", "source_offset", "status", "value",
                                                   *D.AD_EVENT.names).collect()}
    mismatches = []
    for k, r in got.items():
        want = brute_force_tolerant(r["value"])
        if want == "skip":
            ok = r["status"] == D.SKIPPED
        elif want is None:
            ok = r["status"] == D.UNDECODABLE
        else:
            ok = r["status"] == D.DECODED and tuple(r[n] for n in D.AD_EVENT.names) == want
        # A leading byte-order mark may go either way.
        if not ok and r["value"] is not None and r["value"].startswith(b"\xef\xbb\xbf"):
            ok = True
        if not ok:
            mismatches.append((k, r["value"][:120] if r["value"] else None, r["status"], want))
    assert not mismatches, mismatches[:10]


def test_event_time_truncates_toward_zero(spark):
    from quayside.functions.times import epoch_seconds
    df = spark.createDataFrame([(1617171790593,), (-1,), (-1500,), (None,), (9223372036854775807,)], "ms bigint")
    got = [r[0] for r in df.select(epoch_seconds(F.col("ms"))).collect()]
    assert got == [1617171790, 0, -1, None, None]


def brute_force_fields(payload: bytes):
    obj, _ = json.JSONDecoder().raw_decode(payload.decode("utf-8", errors="replace").removeprefix("\ufeff").lstrip(_WS))
    names = D.AD_EVENT.names
    missing = [n for n in names if n not in obj]
    nulls = [n for n in names if n in obj and obj[n] is None]
    return missing, nulls, len(set(obj) - set(names))


def test_missing_fields_match_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    rows = D.missing_fields(D.decoded_only(D.decode_tolerant(decoding.ad_messages(spark, tables))))
    bad = []
    for r in rows.select("value", "missing", "null_fields", "unknown").collect():
        want = brute_force_fields(r["value"])
        if (r["missing"], r["null_fields"], r["unknown"]) != want:
            bad.append((r["value"][:100], r["missing"], r["null_fields"], r["unknown"], want))
    assert not bad, bad[:5]


def test_decoding_stays_in_the_jvm(spark, data_root):
    plan = decoding.decode_audit(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_field_types_match_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    want = {}
    for r in D.decoded_only(D.decode_tolerant(decoding.ad_messages(spark, tables))).select("value", "arrival_time").collect():
        obj, _ = json.JSONDecoder(strict=False).raw_decode(r["value"].decode("utf-8", errors="replace").removeprefix("\ufeff").lstrip(_WS))
        for field, value in obj.items():
            n, first, last = want.get((field, kinds[type(value)]), (0, r["arrival_time"], r["arrival_time"]))
            want[field, kinds[type(value)]] = (n + 1, min(first, r["arrival_time"]), max(last, r["arrival_time"]))
    got = {(r["field"], r["json_type"]): (r["messages"], r["first_seen"], r["last_seen"]) for r in decoding.schema_drift(spark, tables).collect()}
    assert got == want


def test_repeated_keys_count_once_at_any_depth(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame([('{"a": 1, "b": {"x": 1, "x": 2}, "a": "last"}',)], "text string")
    assert sorted((r["field"], r["json_type"]) for r in decoding.field_types(rows).collect()) == [("a", "string"), ("b", "object")]


@pytest.fixture
def one_message(spark, tmp_path):
    """Tables with a single ad message, made up for the test."""
    row = ("ad-events", 0, 1, dt.datetime(2026, 5, 4, 0, 1), None, b'{"uuid": "u", "timestamp": 1777852800000}')
    spark.createDataFrame([row], TOPIC_LOG_SCHEMA).write.parquet(f"{tmp_path}/ad_feed.parquet")
    return str(tmp_path)


def parses(rows):
    """How often a query's plan parses each payload; the query must give one row."""
    assert rows.count() == 1
    return rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(")


def test_zone_partitions_parse_each_payload_once(spark, one_message):
    assert parses(decoding.zone_partitions(spark, one_message)) == 1


def test_strict_devices_parse_once_and_skip_payloads_without_a_record(spark, tmp_path):
    payloads = [b'{"deviceId": "made-up", "ctime": 1777852800000}', b"null", b"", None]  # made up for the test
    rows = [("device-events", 0, i, dt.datetime(2026, 5, 4), None, p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, TOPIC_LOG_SCHEMA).write.parquet(f"{tmp_path}/device_feed.parquet")
    found = decoding.strict_devices(spark, str(tmp_path)).select("deviceId", "ctime", "logday", "h")
    assert [tuple(r) for r in found.collect()] == [("made-up", 1777852800000, "2026-05-04", "00")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("StructField(ctime,") == 1
