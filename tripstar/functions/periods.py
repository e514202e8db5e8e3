"""Periods (year, month) of monthly trip files, taken from their names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly file name ends in _YYYY-MM.parquet with month 01..12, matched
# case-sensitively and with nothing after ".parquet" (\z is end of input).
MONTHLY_FILE_PATTERN = r"_([0-9]{4})-(0[1-9]|1[0-2])\.parquet\z"


def file_name(path: Column) -> Column:
    """The part of a path after its last '/', unchanged."""
    return F.substring_index(path, "/", -1)


def is_monthly_file(name: Column) -> Column:
    return F.coalesce(name.rlike(MONTHLY_FILE_PATTERN), F.lit(False))


def period_year_text(name: Column) -> Column:
    """Four-digit year string of a valid name, else NULL."""
    return F.when(is_monthly_file(name), F.substring(name, -len("2024-09.parquet"), 4))


def period_month_text(name: Column) -> Column:
    """Two-digit month string of a valid name, else NULL."""
    return F.when(is_monthly_file(name), F.substring(name, -len("09.parquet"), 2))
