"""JSON payload decoders under three error policies, plus their reports.

All three parse with ``from_json`` into text-typed fields and coerce afterwards,
so the work stays in the JVM:

* **tolerant** - an unparsable payload yields no row (it is *undecodable*); a
  field whose value does not fit its type becomes NULL and the row is kept.
* **strict** - any unparsable payload or unfit field fails the query, through a
  ``raise_error`` inside a filter that column pruning cannot remove.
* **sentinel** - any payload that fails to parse becomes a fixed sentinel row.

A payload parses when, after leading white space, it starts with one complete
JSON object; text after that object is ignored.  Keys match case-sensitively,
absent keys and JSON null give NULL, unknown keys are ignored, and a repeated
key's last value wins.  NULL, empty and ``null`` payloads are *skipped*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.numbers import integer_is_bad, json_integer
from quayside.functions.text import is_skipped_payload, payload_text
from quayside.functions.times import epoch_seconds, instant

CORRUPT = "_corrupt_record"

# Status of a message after decoding.
SKIPPED, UNDECODABLE, DECODED = "skipped", "undecodable", "decoded"
# Reasons a tolerant decode cannot store a message.
REASON_UNDECODABLE, REASON_BAD_TIME = "undecodable", "bad_time"


@dataclass(frozen=True)
class RecordSchema:
    """Field names and types of a decoded record, in schema order."""

    fields: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    def text_ddl(self) -> str:
        """The parse schema: every field as text, plus the corrupt-record column."""
        return ", ".join(f"`{n}` string" for n in self.names) + f", `{CORRUPT}` string"

    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.fields)

    @classmethod
    def from_ddl(cls, ddl: str) -> RecordSchema:
        """The schema that :meth:`ddl` describes."""
        return cls(tuple((f.name, f.dataType.simpleString()) for f in StructType.fromDDL(ddl)))


# Ad events of the minute-partitioned table job.
AD_EVENT = RecordSchema((("uuid", "string"), ("date", "string"), ("ad_type", "int"),
                         ("ad_type_name", "string"), ("timestamp", "bigint")))
# Device events of the hour-partitioned path job.
DEVICE_EVENT = RecordSchema((("deviceId", "string"), ("name", "string"), ("ctime", "bigint")))
# Device records of the field-bucketed shard job.
DEVICE_RECORD = RecordSchema((("deviceId", "string"), ("name", "string")))

# How the parser writes a fraction or an exponent into a text field; strings can look the same.
_LONG_NUMBER = r"^-?\d+\.\d+(E-?\d+)?$"

_STANDARD_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
_LENIENT_JSON = {"allowSingleQuotes": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _variant_text(value: Column) -> Column:
    """Text of a JSON value: a string as it is, anything else as compact JSON, numbers without exponent or trailing zeros."""
    text = value.cast("string")
    plain = F.coalesce(text.try_cast("decimal(38,19)").cast("string"), text.try_cast("decimal(38,0)").cast("string"), text)
    short = F.when(plain.contains("."), F.regexp_replace(plain, "\\.?0+$", "")).otherwise(plain)
    return F.when(F.schema_of_variant(value).rlike("^(DOUBLE|FLOAT|DECIMAL)"), short).otherwise(text)


def _typed(raw: Column, schema: RecordSchema, options: dict | None = None) -> list[Column]:
    """Typed fields of a payload parsed into text.

    The parser writes a fraction or an exponent as ``100.0`` or ``1.0E30``.  A text field that reads like that is
    looked up once more as a variant, which tells such a number from a string and has its shortest form.
    """
    texts = [n for n, t in schema.fields if t == "string"]
    exact = F.from_json(json_text(F.col("text")), ", ".join(f"`{n}` variant" for n in texts), options or _STANDARD_JSON) if texts else None
    cols = []
    for name, type_name in schema.fields:
        field = raw.getField(name)
        if type_name == "string":
            number = F.when(field.rlike(_LONG_NUMBER), _variant_text(exact.getField(name)))
            cols.append(F.coalesce(number, field).alias(name))
        else:
            cols.append(json_integer(field, type_name).alias(name))
    return cols


def text_field(name: str) -> Column:
    """A field of a decoded payload's ``text``, converted like a text field of the tolerant decode."""
    schema = RecordSchema(((name, "string"),))
    return _typed(F.from_json(json_text(F.col("text")), schema.text_ddl(), _LENIENT_JSON), schema, _LENIENT_JSON)[0]


def text_list_field(name: str) -> Column:
    """The elements of an array in the payload ``text``, each as text; NULL unless the field is an array."""
    def parsed(element: str) -> Column:
        return F.from_json(json_text(F.col("text")), f"`{name}` array<{element}>", _LENIENT_JSON).getField(name)

    pairs = F.arrays_zip(parsed("string").alias("plain"), parsed("variant").alias("exact"))
    short = F.transform(pairs, lambda e: F.coalesce(F.when(e["plain"].rlike(_LONG_NUMBER), _variant_text(e["exact"])), e["plain"]))
    return F.when(F.exists(parsed("string"), lambda e: e.rlike(_LONG_NUMBER)), short).otherwise(parsed("string"))


def number_field(parent: str, name: str) -> Column:
    """A JSON number inside the object ``parent`` of the payload ``text``; NULL for anything else and beyond a double's range."""
    value = F.from_json(json_text(F.col("text")), f"`{parent}` struct<`{name}` double>", _LENIENT_JSON).getField(parent).getField(name)
    return F.when(F.abs(value) < float("inf"), value)


def json_text(text: Column) -> Column:
    """What the JSON parser reads: the text without a leading byte-order mark."""
    return F.when(text.startswith("\ufeff"), F.substring(text, 2, 2 ** 31 - 1)).otherwise(text)


def computed_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are computed once for each row, however often later filters and columns use them.

    A filter on a plain column is moved below it by the optimizer, which repeats the column's expression at every
    use.  It never moves a filter below an explode, here of one element.
    """
    one = F.array(F.struct(*[value.alias(name) for name, value in values.items()]))
    return rows.select("*", F.explode_outer(one).alias("_once")).select("*", "_once.*").drop("_once")


def parse_payloads(env: DataFrame, schema: RecordSchema, options: dict | None = None) -> DataFrame:
    """Add ``text``, ``_raw`` (text-typed fields) and ``status`` to an envelope."""
    parsed = env.withColumn("text", payload_text("value")).withColumn(
        "_parsed", F.from_json(json_text(F.col("text")), schema.text_ddl(), options or _STANDARD_JSON)
    )
    status = (
        F.when(is_skipped_payload(json_text(F.col("text"))), F.lit(SKIPPED))
        .when(F.col("_parsed").isNull() | F.col("_parsed").getField(CORRUPT).isNotNull(), F.lit(UNDECODABLE))
        .otherwise(F.lit(DECODED))
    )
    # Both in one step: a check of the fields must not move below the filter that drops skipped payloads.
    return computed_once(parsed, _raw=F.col("_parsed"), status=status).drop("_parsed")


def decode_tolerant(env: DataFrame, schema: RecordSchema = AD_EVENT, single_quotes: bool = False) -> DataFrame:
    """Envelope plus ``text``, ``status`` and the typed fields (NULL unless decoded).

    With ``single_quotes``, keys and strings may stand in single quotes too.
    """
    options = _LENIENT_JSON if single_quotes else _STANDARD_JSON
    parsed = parse_payloads(env, schema, options)
    raw = F.when(F.col("status") == DECODED, F.col("_raw"))
    return parsed.select("*", *_typed(raw, schema, options)).drop("_raw")


def decoded_only(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == DECODED)


def decode_strict(env: DataFrame, schema: RecordSchema = DEVICE_EVENT) -> DataFrame:
    """Non-skipped messages with typed fields; the query fails on the first malformed one."""
    parsed = parse_payloads(env, schema).where(F.col("status") != SKIPPED)
    bad_field = F.lit(False)
    for name, type_name in schema.fields:
        if type_name != "string":
            bad_field = bad_field | integer_is_bad(F.col("_raw").getField(name), type_name)
    failure = F.concat(
        F.lit("malformed payload at "), F.col("source_partition"), F.lit("/"), F.col("source_offset")
    )
    checked = parsed.where(
        F.when((F.col("status") == UNDECODABLE) | bad_field, F.raise_error(failure)).otherwise(F.lit(True))
    )
    return checked.select("*", *_typed(F.col("_raw"), schema)).drop("_raw")


def require_event_time(decoded: DataFrame, millis_field: str) -> DataFrame:
    """Fail the query when a decoded row has no usable event time."""
    failure = F.concat(
        F.lit("no usable event time at "), F.col("source_partition"), F.lit("/"), F.col("source_offset")
    )
    return decoded.where(
        F.when(epoch_seconds(F.col(millis_field)).isNull(), F.raise_error(failure)).otherwise(F.lit(True))
    )


# The row that replaces an undecodable shard record.
SENTINEL_VALUE = "error"


def decode_sentinel(env: DataFrame, schema: RecordSchema = DEVICE_RECORD, sentinel: str = SENTINEL_VALUE) -> DataFrame:
    """Every record decoded, failures replaced by the sentinel row; adds ``is_sentinel``.

    Keys and strings may use single quotes here.  A field holding an object or
    an array fails the record; numbers and booleans become their JSON text.
    """
    variant_ddl = ", ".join(f"`{n}` variant" for n in schema.names) + f", `{CORRUPT}` string"
    parsed = computed_once(env.withColumn("text", payload_text("value")),
                           _raw=F.from_json(json_text(F.col("text")), variant_ddl, _LENIENT_JSON))
    raw = F.col("_raw")
    nested = F.lit(False)
    for name in schema.names:
        kind = F.schema_of_variant(raw.getField(name))
        nested = nested | F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))
    failed = (
        is_skipped_payload(json_text(F.col("text"))) | raw.isNull() | raw.getField(CORRUPT).isNotNull() | nested
    )
    cols = [F.when(failed, F.lit(sentinel)).otherwise(_variant_text(raw.getField(n))).alias(n) for n in schema.names]
    return parsed.select("*", *cols, failed.alias("is_sentinel")).drop("_raw")


def with_event_time(decoded: DataFrame, millis_field: str = "timestamp") -> DataFrame:
    """Add ``event_seconds`` and ``event_time`` (NULL when absent or out of range)."""
    secs = epoch_seconds(F.col(millis_field))
    return decoded.withColumn("event_seconds", secs).withColumn("event_time", instant(F.col("event_seconds")))


def classify_ad_messages(env: DataFrame, schema: RecordSchema = AD_EVENT) -> DataFrame:
    """Tolerant decode plus event time and the message's fate.

    ``fate`` is ``skipped``, ``rejected`` or ``stored``; ``reason`` is set for
    rejected messages only.
    """
    decoded = with_event_time(decode_tolerant(env, schema))
    fate = (
        F.when(F.col("status") == SKIPPED, F.lit("skipped"))
        .when(F.col("status") == UNDECODABLE, F.lit("rejected"))
        .when(F.col("event_time").isNull(), F.lit("rejected"))
        .otherwise(F.lit("stored"))
    )
    reason = (
        F.when(F.col("status") == UNDECODABLE, F.lit(REASON_UNDECODABLE))
        .when((F.col("status") == DECODED) & F.col("event_time").isNull(), F.lit(REASON_BAD_TIME))
    )
    return decoded.withColumn("fate", fate).withColumn("reason", reason)


def missing_fields(decoded: DataFrame, schema: RecordSchema = AD_EVENT) -> DataFrame:
    """For decoded payloads: absent schema fields, JSON-null fields, unknown key count."""
    keys = F.json_object_keys(json_text(F.col("text")))
    raw = F.from_json(json_text(F.col("text")), schema.text_ddl(), _STANDARD_JSON)
    missing = F.array_compact(F.array(*[
        F.when(~F.array_contains(keys, F.lit(n)), F.lit(n)) for n in schema.names
    ]))
    nulls = F.array_compact(F.array(*[
        F.when(F.array_contains(keys, F.lit(n)) & raw.getField(n).isNull(), F.lit(n)) for n in schema.names
    ]))
    known = F.array(*[F.lit(n) for n in schema.names])
    unknown = F.size(F.array_distinct(F.filter(keys, lambda k: ~F.array_contains(known, k))))
    return decoded.select(
        "*",
        missing.alias("missing"),
        nulls.alias("null_fields"),
        unknown.cast("int").alias("unknown"),
    )
