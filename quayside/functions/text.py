"""Payload bytes to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(value: Column | str) -> Column:
    """UTF-8 text of a binary payload; each maximal invalid subpart becomes U+FFFD.

    NULL stays NULL; nothing is trimmed or normalised.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the payload bytes are well-formed UTF-8; NULL for a NULL payload."""
    v = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(v.cast("string"))


def is_skipped_payload(text: Column) -> Column:
    """A payload carries no record: NULL, empty text, or the JSON literal ``null``."""
    return text.isNull() | (text == F.lit("")) | text.rlike(r"^\s*null\s*$")
