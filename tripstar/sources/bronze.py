"""The bronze layer: raw trip rows filed under the period of their file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tripstar.functions.periods import is_monthly_file, period_month_text, period_year_text
from tripstar.schemas import BRONZE_SCHEMA, RAW_COLUMNS
from tripstar.session import SMALL_ROW_GROUPS, unsorted_folders


class MalformedFileName(ValueError):
    """A raw row names a file that does not follow the monthly naming rule."""


def with_file_period(raw: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Add year and month strings taken from the file name, never the pickup."""
    name = F.col(name_col)
    return raw.withColumns({"year": period_year_text(name), "month": period_month_text(name)})


def check_file_names(raw: DataFrame, name_col: str = "source_file") -> None:
    """Fail when any row's file name is not a monthly file name."""
    bad = (
        raw.select(name_col)
        .where(~is_monthly_file(F.col(name_col)))
        .limit(1)
        .collect()
    )
    if bad:
        raise MalformedFileName(f"not a monthly trip file name: {bad[0][0]!r}")


def land_monthly_files(raw: DataFrame, bronze_path: str, new_types: Mapping[str, DataType] = MappingProxyType({})) -> None:
    """Write raw rows to bronze, partitioned by the period of their file.

    Landing replaces exactly the periods present in the input (dynamic
    partition overwrite) and leaves the others. A malformed file name fails
    the run before anything is written. Rows are written where they are
    read, without a shuffle or sort: each task writes the periods it holds. Columns
    that the feed did not have before are kept, as text unless ``new_types`` names
    their type.
    """
    check_file_names(raw)
    new = [F.col(f"`{c}`").cast(new_types.get(c, StringType())).alias(c) for c in raw.columns if c not in BRONZE_SCHEMA.names]
    with unsorted_folders(raw.sparkSession):
        (
            with_file_period(raw)
            .select(*RAW_COLUMNS, *new, "year", "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**SMALL_ROW_GROUPS)
            .partitionBy("year", "month")
            .parquet(bronze_path)
        )


def new_columns(spark: SparkSession, bronze_folder: str) -> list[StructField]:
    """Columns below a bronze folder that the published feed does not have,
    from the files' footers."""
    stored = spark.read.option("mergeSchema", "true").parquet(bronze_folder)
    return [field for field in stored.schema if field.name not in BRONZE_SCHEMA.names]


def scan_bronze(spark: SparkSession, bronze_path: str, new: Sequence[StructField] = ()) -> DataFrame:
    """Bronze rows in the published columns, then those in ``new``."""
    schema = StructType([*BRONZE_SCHEMA.fields, *new])
    return spark.read.schema(schema).parquet(bronze_path)


def month_folder(path: str, year: str, month: str) -> str:
    return f"{path}/year={year}/month={month}"


def scan_bronze_month(spark: SparkSession, bronze_path: str, year: str, month: str, new: Sequence[StructField] = ()) -> DataFrame:
    """One period of bronze; the predicate on the partition columns prunes
    every other period's folder at planning time."""
    return scan_bronze(spark, bronze_path, new).where((F.col("year") == year) & (F.col("month") == month))
