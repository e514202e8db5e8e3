"""Reading and writing the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar.operators.joins import release_lookups
from tripstar.operators.keys import max_id, release_numbering
from tripstar.session import SMALL_ROW_GROUPS, long_expressions, unsorted_folders
from tripstar.sources.bronze import month_folder
from tripstar.schemas import (
    DIMENSION_SCHEMAS,
    FACT_COLUMNS,
    FACT_STORED_SCHEMA,
    SILVER_COLUMNS,
    SILVER_STORED_SCHEMA,
)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the path holds data files.

    Only a missing or file-less folder counts as an absent table; any other
    problem reading it is raised to the caller.
    """
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def partition_values(spark: SparkSession, path: str, keys: list[str]) -> list[tuple[str, ...]]:
    """Values of the partition folders ``k1=v1/k2=v2/...`` below a table
    path that hold data files, read from folder names only (no file is
    opened, whatever the table's size)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    pattern = "/".join(f"{k}=*" for k in keys)
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{pattern}")) or []
    values = []
    for status in statuses:
        if not status.isDirectory():
            continue
        leaf = status.getPath()
        has_data = any(
            not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(leaf) if f.isFile()
        )
        if not has_data:
            continue
        parts, node = [], leaf
        for _ in keys:
            parts.append(node.getName().split("=", 1)[1])
            node = node.getParent()
        values.append(tuple(reversed(parts)))
    return sorted(values)


def stored_fact_dates(spark: SparkSession, gold_path: str) -> list[str]:
    """Pickup dates present in the stored fact, from its folder names."""
    return [v[1] for v in partition_values(spark, f"{gold_path}/fact_trips", ["pickup_month", "pickup_date"])]


def scan_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty table of the same schema when missing."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.range(0).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in schema])


def write_silver(silver_with_period: DataFrame, silver_path: str) -> None:
    """Replace the silver partitions of the periods present, keep the rest."""
    with long_expressions(silver_with_period.sparkSession):
        (
            silver_with_period.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**SMALL_ROW_GROUPS)
            .partitionBy("year", "month")
            .parquet(silver_path)
        )
    release_lookups()


def replace_silver_month(silver: DataFrame, silver_path: str, year: str, month: str) -> None:
    """Replace one silver month with the given rows, which may be none."""
    rows = silver.drop("year", "month")
    with long_expressions(rows.sparkSession):
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**SMALL_ROW_GROUPS)
        writer.parquet(month_folder(silver_path, year, month))
    release_lookups()


def scan_silver(spark: SparkSession, silver_path: str, with_period: bool = False) -> DataFrame:
    df = scan_or_empty(spark, silver_path, SILVER_STORED_SCHEMA)
    return df if with_period else df.select(*SILVER_COLUMNS)


def scan_dimension(spark: SparkSession, gold_path: str, name: str) -> DataFrame:
    return scan_or_empty(spark, f"{gold_path}/{name}", DIMENSION_SCHEMAS[name])


def scan_fact(spark: SparkSession, gold_path: str) -> DataFrame:
    return scan_or_empty(spark, f"{gold_path}/fact_trips", FACT_STORED_SCHEMA).select(*FACT_COLUMNS)


def fact_month(date_col: str = "pickup_date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def append_dimension(df: DataFrame, gold_path: str, name: str) -> None:
    df.write.mode("append").parquet(f"{gold_path}/{name}")


def _marks(spark: SparkSession, gold_path: str, pattern: str) -> list[str]:
    """Names of the marks in the fact's folder that match."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{gold_path}/fact_trips/{pattern}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().getName() for status in found]


def _mark(spark: SparkSession, gold_path: str, name: str) -> None:
    """Leave an empty file in the fact's folder, which Spark's readers skip and
    a full load replaces together with the fact."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{gold_path}/fact_trips/{name}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True).close()


def claim_trip_ids(fact: DataFrame, gold_path: str, offset: int, load: str = "") -> None:
    """Record that a load gives the trip ids above ``offset`` to its rows.

    Appending loads claim their ids before they write, so no other load can give
    them again; one that stops in between leaves a gap."""
    _mark(fact.sparkSession, gold_path, f"_trip_ids-{offset + 1}-{offset + fact._numbering.rows}-{load}")


def claimed_trip_ids(spark: SparkSession, gold_path: str, load: str = "*") -> list[tuple[int, int]]:
    """The first and last trip id of each load."""
    return [tuple(map(int, name.split("-")[1:3])) for name in _marks(spark, gold_path, f"_trip_ids-*-*-{load}")]


def highest_trip_id(spark: SparkSession, gold_path: str) -> int:
    """The highest trip id given so far, from the names of the loads' marks. Only
    a fact without any mark is searched."""
    claimed = claimed_trip_ids(spark, gold_path)
    return max(last for _, last in claimed) if claimed else max_id(scan_fact(spark, gold_path), "trip_id")


def mark_finished(spark: SparkSession, gold_path: str, load: str) -> None:
    _mark(spark, gold_path, f"_finished-{load}")


def is_finished(spark: SparkSession, gold_path: str, load: str) -> bool:
    """Whether a load's trips are in the fact: it is marked as finished, or
    stopped just before that."""
    if _marks(spark, gold_path, f"_finished-{load}"):
        return True
    fact = scan_fact(spark, gold_path)
    return any(not fact.where(F.col("trip_id").between(*ids)).isEmpty() for ids in claimed_trip_ids(spark, gold_path, load))


def write_fact(fact: DataFrame, gold_path: str, mode: str, written: Observation | None = None) -> None:
    """Write fact rows under pickup_month/pickup_date folders.

    mode 'append' adds rows; 'overwrite' replaces the whole table;
    'dynamic' replaces only the dates present in the input. ``written``
    gets the number of rows, as "rows".
    """
    out = fact.withColumn("pickup_month", fact_month()).select(*FACT_COLUMNS, "pickup_month")
    writer = (out.observe(written, F.count(F.lit(1)).alias("rows")) if written else out).write
    if mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode("append")
    with unsorted_folders(fact.sparkSession):
        writer.partitionBy("pickup_month", "pickup_date").parquet(f"{gold_path}/fact_trips")
    release_numbering(fact)
    release_lookups()


def replace_fact_month(fact_rows: DataFrame, gold_path: str, year: int, month: int) -> None:
    """Replace every stored date of one pickup month with the given rows.

    The month's folder is overwritten as a whole, so dates that vanished
    from the new rows are cleared as well; other months are untouched.
    """
    with unsorted_folders(fact_rows.sparkSession):
        (
            fact_rows.select(*FACT_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("pickup_date")
            .parquet(f"{gold_path}/fact_trips/pickup_month={year:04d}-{month:02d}")
        )
    release_numbering(fact_rows)
    release_lookups()
