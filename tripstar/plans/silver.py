"""Bronze-to-silver builds for one period, every period, and the text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.functions.names import snake_case
from tripstar.operators.clean import silver_rows
from tripstar.schemas import TEXT_EXTRA_COLUMNS
from tripstar.sources.bronze import month_folder, new_columns, scan_bronze, scan_bronze_month, with_file_period
from tripstar.sources.tables import replace_silver_month, write_silver


def silver_month(spark: SparkSession, bronze_path: str, silver_path: str, year: str, month: str) -> None:
    """Clean one bronze period and replace that period's silver partition,
    also when no row is left. Columns new to the feed pass through as they
    are."""
    new = new_columns(spark, month_folder(bronze_path, year, month))
    rows = silver_rows(scan_bronze_month(spark, bronze_path, year, month, new), tuple(snake_case(field.name) for field in new), one_month=True)
    replace_silver_month(rows, silver_path, year, month)


def silver_all_months(spark: SparkSession, bronze_path: str, silver_path: str) -> None:
    """Clean every landed period in one job and replace their partitions.

    Zone statistics are grouped by period, so each month is still judged
    as its own batch; the processing order cannot change the result.
    """
    new = new_columns(spark, bronze_path)
    write_silver(silver_rows(scan_bronze(spark, bronze_path, new), tuple(snake_case(field.name) for field in new)), silver_path)


def text_silver_rows(text: DataFrame) -> DataFrame:
    """Silver rows of the all-text export, period taken from source_file.

    Names are matched to the published feed ignoring case; other columns
    (ehailFee) pass through in snake case as text."""
    return silver_rows(with_file_period(text), extra_columns=tuple(TEXT_EXTRA_COLUMNS))


def silver_from_text_feed(text: DataFrame, silver_path: str) -> None:
    """Write the text export's periods to silver beside the typed months."""
    write_silver(text_silver_rows(text), silver_path)
