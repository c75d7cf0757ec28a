"""Coercion of JSON field text to integer types.

Decoders read every scalar field as text first (a JSON string as is, any other
value as its JSON text), then coerce here.  Numbers and numeric strings are
truncated toward zero; anything else, or a value outside the type, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column

# decimal(38,18) keeps 20 integer digits, enough for every BIGINT, and 18
# fraction digits, so casting it to an integer type truncates toward zero.
_WIDE_DECIMAL = "decimal(38,18)"


def json_integer(text: Column, type_name: str = "int") -> Column:
    """Integer value of a field's text, truncated toward zero, or NULL."""
    return _coerce(text, type_name)


def _coerce(text: Column, type_name: str) -> Column:
    wide = text.try_cast(_WIDE_DECIMAL)
    return wide.try_cast(type_name)


def integer_is_bad(text: Column, type_name: str = "int") -> Column:
    """Present (non-NULL text) but not convertible to the integer type."""
    return text.isNotNull() & _coerce(text, type_name).isNull()
