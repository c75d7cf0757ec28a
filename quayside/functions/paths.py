"""Partition directory names: escaping values the way Spark's writers do, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark writes this directory for a NULL or empty partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Characters Spark and Hive escape in partition directory values, as '%' plus two
# upper-case hex digits: the controls U+0001-U+001F, then  " # % ' * / : = ? \ DEL { [ ] ^
ESCAPED_CHARACTERS = [chr(c) for c in range(0x01, 0x20)] + [
    '"', "#", "%", "'", "*", "/", ":", "=", "?", "\\", "\x7f", "{", "[", "]", "^",
]


def escape_path_value(value: Column) -> Column:
    """Directory form of a partition value; NULL and '' give the default name."""
    out = F.replace(value, F.lit("%"), F.lit("%25"))
    for ch in ESCAPED_CHARACTERS:
        if ch == "%":
            continue
        out = F.replace(out, F.lit(ch), F.lit("%%%02X" % ord(ch)))
    return F.when(value.isNull() | (value == ""), F.lit(DEFAULT_PARTITION_NAME)).otherwise(out)


def unescape_path_value(value: Column) -> Column:
    """Partition value of a directory value: each %XX decoded, the default name NULL.

    Each '%' followed by two hex digits (either case) becomes the character with
    that code; any other '%' stays.  Runs as a higher-order SQL expression.
    """
    parts = F.split(value, "%", -1)
    rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))

    def step(acc: Column, part: Column) -> Column:
        hexed = part.rlike("^[0-9A-Fa-f]{2}")
        decoded = F.concat(F.chr(F.conv(F.substring(part, 1, 2), 16, 10).cast("bigint")), F.substring(part, 3, 1 << 30))
        return F.concat(acc, F.when(hexed, decoded).otherwise(F.concat(F.lit("%"), part)))

    out = F.aggregate(rest, parts[0], step)
    return F.when(value != DEFAULT_PARTITION_NAME, out)


def bucket_label(field: str, value: Column) -> Column:
    """The raw ``field=value`` label, with the value unescaped."""
    return F.concat(F.lit(f"{field}="), value)


def bucket_directory(field: str, value: Column) -> Column:
    """The escaped ``field=value`` directory a partition writer uses."""
    return F.concat(F.lit(f"{field}="), escape_path_value(value))


def bucket_digest(field: str, value: Column) -> Column:
    """Fixed-length stand-in for :func:`bucket_directory`, one for each distinct directory."""
    return F.sha2(bucket_directory(field, value), 256)
