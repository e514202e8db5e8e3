"""Readers of the raw inputs: trip files, the text export, arrivals, fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.schemas import TRIP_RECORD_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip rows with the published schema."""
    return spark.read.schema(TRIP_RECORD_SCHEMA).parquet(path)


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """The all-text export, every column read as a string.

    Column names keep the letter case of the files; matching to the trip
    feed happens by name ignoring case in the cleaning step.
    """
    df = spark.read.parquet(path)
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def read_file_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_trip_fixes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
