"""Monthly trip files as vendors deliver them to a landing area.

A delivery is a Parquet file or a folder of them, named for its month, such as
``yellow_tripdata_2024-09.parquet``. A month may have several deliveries of
different names, which belong together. A name that comes again, in another
folder, replaces the earlier delivery.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from types import MappingProxyType
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tripstar.functions.names import match_ignoring_case
from tripstar.schemas import RAW_COLUMNS, TRIP_RECORD_SCHEMA
from tripstar.sources.bronze import MalformedFileName, land_monthly_files

FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"
_DELIVERY = re.compile(r"^(?:.*[/=])?([^/=]*_([0-9]{4})-(0[1-9]|1[0-2])\.parquet)(?=/|$)")


class Delivery(NamedTuple):
    """One delivered file or folder, and the month it is named for."""

    name: str
    year: str
    month: str
    place: str


def delivery_of(path: str) -> Delivery:
    """The delivery a data file belongs to; fails with the path of a file that
    is not named for a month."""
    found = _DELIVERY.match(path)
    if not found:
        raise MalformedFileName(f"not a monthly trip file name: {path!r}")
    return Delivery(found[1], found[2], found[3], path[: found.end(1)])


def listed_files(reader, landing: str) -> DataFrame:
    """Paths and times of all Parquet files below a folder, as a batch or as a
    stream; their contents are not read."""
    files = reader.format("binaryFile").schema(FILE_LISTING).option("recursiveFileLookup", "true")
    return files.option("pathGlobFilter", "*.parquet").load(landing).select("path", "modificationTime")


def current_deliveries(spark: SparkSession, landing: str, periods: set[tuple[str, str]] | None = None) -> dict[Delivery, list[str]]:
    """The files of the given months (year and month as text), by delivery, the
    newest for each name. Without months all files count, and one that is not
    named for a month is an error."""
    files = listed_files(spark.read, landing)
    if periods is not None:
        files = files.where(F.regexp_like("path", F.concat_ws("|", *[F.lit(f"_{y}-{m}[.]parquet(/|$)") for y, m in sorted(periods)])))
    files = files.collect()  # one row for each file
    newest: dict[str, tuple] = {}
    paths: dict[Delivery, list[str]] = {}
    for path, modified in files:
        delivery = delivery_of(path)
        paths.setdefault(delivery, []).append(path)
        newest[delivery.name] = max(newest.get(delivery.name, (modified, delivery)), (modified, delivery))
    return {d: sorted(paths[d]) for _, d in newest.values()}


def _local(uri: str) -> str:
    """A listed address as a path that readers take literally."""
    return unquote(urlparse(uri).path) if uri.startswith("file:") else uri


def as_trip_records(df: DataFrame, file_name: str, new_types: Mapping[str, DataType] = MappingProxyType({})) -> DataFrame:
    """Trip rows in the published columns and types, whatever types the file
    has. Columns the feed did not have before follow as text, unless ``new_types``
    names their type. Rows without a source_file get the delivery's name."""
    feed = match_ignoring_case(df.columns, RAW_COLUMNS)
    types = {f.name: f.dataType for f in TRIP_RECORD_SCHEMA.fields}
    have = {to: F.col(f"`{c}`") for c, to in feed.items()}

    def column(name: str) -> Column:
        value = have[name].try_cast(types[name]) if name in have else F.lit(None).cast(types[name])
        return (F.coalesce(value, F.lit(file_name)) if name == "source_file" else value).alias(name)

    new = [c.cast(new_types.get(name, StringType())).alias(name) for name, c in have.items() if name not in types]
    return df.select(*map(column, RAW_COLUMNS), *new)


def land_months(spark: SparkSession, landing: str, bronze_path: str, periods: set[tuple[str, str]]) -> None:
    """Land the given months from all their files in the landing area."""
    deliveries = current_deliveries(spark, landing, periods)
    frames = [as_trip_records(spark.read.parquet(*map(_local, paths)), d.name) for d, paths in deliveries.items()]
    if frames:
        land_monthly_files(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames), bronze_path)


def _new_column_types(frames: Iterable[DataFrame]) -> dict[str, DataType]:
    """Types of the columns that the feed did not have before: as delivered, or
    text where months disagree. Names are matched ignoring case; the first
    spelling counts."""
    published, found = {c.lower() for c in RAW_COLUMNS}, {}
    for field in (field for df in frames for field in df.schema if field.name.lower() not in published):
        name, kind = found.setdefault(field.name.lower(), (field.name, field.dataType))
        found[name.lower()] = name, kind if kind == field.dataType else StringType()
    return dict(found.values())


def land_plain_files(spark: SparkSession, landing: str, bronze_path: str) -> None:
    """Land all files below a folder, each month from the files named for it.

    Months may differ in their columns and types. The published columns get their
    published types; new ones keep theirs, and are null in months without them. A
    file that is not named for a month fails the run before anything is written."""
    files = {d: spark.read.parquet(*map(_local, paths)) for d, paths in current_deliveries(spark, landing).items()}
    types = _new_column_types(files.values())
    frames = []
    for delivery, df in files.items():
        spelled = match_ignoring_case(df.columns, list(types))
        frames.append(as_trip_records(df.withColumnsRenamed(spelled), delivery.name, types))
    if frames:
        land_monthly_files(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames), bronze_path, types)
