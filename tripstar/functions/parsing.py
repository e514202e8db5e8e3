"""Parsing of the all-text trip export into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Date and time with a space or 'T' between them and an optional fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def parse_decimal(text: Column) -> Column:
    """Trimmed plain decimal as double; anything else (NaN, n/a, '') is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.f]' with ' ' or 'T' as timestamp_ntz, else NULL."""
    t = F.trim(text)
    return F.when(
        t.rlike(TIMESTAMP_PATTERN),
        F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"),
    )
