"""The stored layers (bronze, silver, star) built from one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.plans.gold import gold_full_load, read_star
from tripstar.plans.silver import silver_all_months
from tripstar.session import new_workspace
from tripstar.sources.bronze import land_monthly_files
from tripstar.sources.raw import (
    read_file_arrivals,
    read_text_export,
    read_trip_fixes,
    read_trip_records,
    table_path,
)
from tripstar.sources.tables import scan_silver


@dataclass(frozen=True)
class Layout:
    """Folders of one lakehouse."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_records(spark, table_path(data_dir, "trip_records"))


def raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_export(spark, table_path(data_dir, "legacy_trip_text"))


def raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_arrivals(spark, table_path(data_dir, "file_arrivals"))


def raw_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_fixes(spark, table_path(data_dir, "trip_fixes"))


def fresh_layout(spark: SparkSession, label: str) -> Layout:
    return Layout(new_workspace(spark, label))


# The shared layers of each input, and those of them that are complete.
_BUILT: dict[tuple, tuple[Layout, set[str]]] = {}


def _input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Changes whenever the trip files do, in any store that Spark reads."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, "trip_records"))
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first())


def shared_layers(spark: SparkSession, data_dir: str, last: str = "gold") -> Layout:
    """The layers of ``data_dir`` up to ``last`` (bronze, silver or gold), each
    built on first use in this session and reused by later jobs, as analysts
    query one loaded lakehouse. A layer that no job has asked for costs nothing."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), _input_stamp(spark, data_dir))
    if key not in _BUILT:
        _BUILT[key] = fresh_layout(spark, "lakehouse"), set()
    layout, complete = _BUILT[key]
    build = {
        "bronze": lambda: land_monthly_files(raw_trips(spark, data_dir), layout.bronze),
        "silver": lambda: silver_all_months(spark, layout.bronze, layout.silver),
        "gold": lambda: gold_full_load(spark, scan_silver(spark, layout.silver), layout.gold),
    }
    for layer in list(build)[: list(build).index(last) + 1]:
        if layer not in complete:
            build[layer]()
            complete.add(layer)
    return layout


def silver_of(spark: SparkSession, data_dir: str, with_period: bool = False) -> DataFrame:
    return scan_silver(spark, shared_layers(spark, data_dir, "silver").silver, with_period)


def star_of(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_star(spark, shared_layers(spark, data_dir).gold)
