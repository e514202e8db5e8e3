"""Registration of the stored layers as named SQL tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar.schemas import BRONZE_SCHEMA, DIMENSION_SCHEMAS, FACT_STORED_SCHEMA, SILVER_STORED_SCHEMA

# Schema and partition columns of every stored table.
LAYER_TABLES: dict[str, tuple[StructType, list[str]]] = {
    "bronze": (BRONZE_SCHEMA, ["year", "month"]),
    "silver": (SILVER_STORED_SCHEMA, ["year", "month"]),
    **{name: (schema, []) for name, schema in DIMENSION_SCHEMAS.items()},
    "fact_trips": (FACT_STORED_SCHEMA, ["pickup_month", "pickup_date"]),
}


def _ddl_columns(schema: StructType, partitions: list[str]) -> str:
    fields = {f.name: f for f in schema.fields}
    order = [n for n in fields if n not in partitions] + partitions
    return ", ".join(f"`{n}` {fields[n].dataType.simpleString()}" for n in order)


def _plain(path: str) -> str:
    """A path without a local scheme or a closing slash."""
    return re.sub(r"^file:/+", "/", path).rstrip("/")


def _location(spark: SparkSession, database: str, name: str) -> str | None:
    """Where a registered table's files are; None if there is no such table."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return None
    about = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").where("col_name = 'Location'")
    return _plain(about.first()["data_type"])


def register_tables(
    spark: SparkSession, database: str, locations: dict[str, str], database_location: str | None = None
) -> None:
    """Create the database and an external Parquet table per location with
    its declared schema, then discover every stored partition. Calling it
    again after a load picks up partitions that load added. A table registered
    at another location is registered anew; its files stay."""
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, path in locations.items():
        schema, partitions = LAYER_TABLES[name]
        qualified = f"`{database}`.`{name}`"
        if _location(spark, database, name) not in (None, _plain(path)):
            spark.sql(f"DROP TABLE {qualified}")
        if not spark.catalog.tableExists(f"{database}.{name}"):
            partitioned = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
            spark.sql(
                f"CREATE TABLE {qualified} ({_ddl_columns(schema, partitions)}) USING parquet"
                f"{partitioned} LOCATION '{path}'"
            )
        if partitions:
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        spark.catalog.refreshTable(qualified)


def table_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Row count of each table, read through the catalog by name."""
    parts = [
        spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), "rows"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
