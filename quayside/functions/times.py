"""Event time and time-partition values, independent of the session time zone.

Epoch milliseconds become whole seconds with ``div`` (truncating toward zero).
Formatting goes through a zone-free wall-clock value (``TIMESTAMP_NTZ``), so
partition values never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC, the
# range a stored event time must fall in.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799



def _epoch_ntz() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def epoch_seconds(millis: Column) -> Column:
    """``millis div 1000`` when that second lies in years 1-9999, else NULL."""
    secs = _div(millis.cast("bigint"), 1000)
    return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), secs)


def _div(col: Column, n: int) -> Column:
    """Integral division truncating toward zero, like SQL ``div``."""
    return ((col - col % F.lit(n)) / F.lit(n)).cast("bigint")


def instant(seconds: Column) -> Column:
    """The UTC instant ``seconds`` after the epoch, as a TIMESTAMP."""
    return F.timestamp_seconds(seconds)


def utc_wallclock(seconds: Column) -> Column:
    """UTC wall-clock time of an in-range epoch second, as TIMESTAMP_NTZ."""
    return F.when(
        seconds.isNotNull(),
        F.timestamp_add("SECOND", seconds, _epoch_ntz()),
    )


def zone_wallclock(seconds: Column, zone: str = "UTC") -> Column:
    """Local wall-clock time in ``zone`` of an epoch second, as TIMESTAMP_NTZ."""
    utc = utc_wallclock(seconds)
    if zone == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def wallclock_to_instant(local: Column, zone: str = "UTC") -> Column:
    """The instant at which wall-clock time ``local`` occurs in ``zone``."""
    utc = local if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch_ntz(), utc))


def minute_values(local: Column) -> list[Column]:
    """``logday``, ``h`` and ``m`` of a wall-clock time: zero-padded strings.

    They are cut from the zone-free text form ``yyyy-MM-dd HH:mm:ss`` of the
    wall-clock value, so no session time zone can shift them.
    """
    text = local.cast("string")
    return [
        F.substring(text, 1, 10).alias("logday"),
        F.substring(text, 12, 2).alias("h"),
        F.substring(text, 15, 2).alias("m"),
    ]


def hour_values(local: Column) -> list[Column]:
    """``logday`` and ``h`` of a wall-clock time: zero-padded strings."""
    text = local.cast("string")
    return [
        F.substring(text, 1, 10).alias("logday"),
        F.substring(text, 12, 2).alias("h"),
    ]


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (zone-free)."""
    return F.unix_micros(ts)


def window_index(ts: Column, origin: _dt.datetime, seconds: int) -> Column:
    """Index of the ``seconds``-long window, counted from ``origin`` (UTC), holding ``ts``."""
    origin_us = int(origin.replace(tzinfo=_dt.timezone.utc).timestamp() * 1_000_000)
    return F.floor((micros(ts) - F.lit(origin_us)) / F.lit(seconds * 1_000_000)).cast("bigint")


def window_start(index: Column, origin: _dt.datetime, seconds: int) -> Column:
    """Start instant of window ``index``."""
    origin_s = int(origin.replace(tzinfo=_dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(origin_s) + index * F.lit(seconds))


def utc(text: str) -> _dt.datetime:
    """Parse ``YYYY-MM-DD[ HH:MM:SS]`` as a UTC datetime."""
    d = _dt.datetime.fromisoformat(text)
    return d if d.tzinfo else d.replace(tzinfo=_dt.timezone.utc)
