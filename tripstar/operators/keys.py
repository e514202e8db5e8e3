"""Dense, deterministic surrogate keys."""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripstar.session import new_workspace

# The most rows that one task numbers as a group, about as many trips as one
# file split holds.
LARGEST_GROUP = 5_000_000


def max_id(df: DataFrame, col: str) -> int:
    """Largest key of a table, or 0 when it is empty."""
    return int(df.agg(F.coalesce(F.max(col), F.lit(0))).collect()[0][0])


def range_partition_count(spark: SparkSession, scan: DataFrame) -> int:
    """spark.sql.shuffle.partitions, or more when ``scan``, a filtered read of
    stored files, has more file splits."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), scan.rdd.getNumPartitions())


class Numbering(NamedTuple):
    """How many rows a numbered frame has, and where they are kept if they are."""

    folder: str | None
    rows: int


def number_rows_globally(
    spark: SparkSession,
    df: DataFrame,
    order: list[Column],
    id_col: str,
    offset: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Give every row its position in ``order`` (offset+1 ...), at any scale.

    A global row_number would pull all rows into one task. Instead rows are
    range-partitioned on the full ordering plus a random tiebreak (so even
    a run of identical rows is spread over tasks; identical rows may take
    their ids in either order), sorted within partitions and written once to a
    working folder with their partition and place. The number of rows in each
    partition then gives the id that its first row has. Nothing is cached, so a
    lost executor costs no more than its own tasks.

    Pass the number of the input's file splits as ``partitions`` (see
    ``range_partition_count``), so that a range partition stays about one file
    split's size however large the load. ``release_numbering`` removes the
    working folder once the numbered rows are written.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, F.col("__tie")]
    ranged = df.withColumn("__tie", F.rand(17)).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    placed = ranged.drop("__tie").withColumn("__place", F.monotonically_increasing_id())
    folder = new_workspace(spark, "numbering")
    placed.write.parquet(folder)
    placed = spark.read.schema(placed.schema).parquet(folder)
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the position within the partition in the lower 33 bits.
    partition, position = F.shiftright("__place", 33), F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    counts = dict(placed.groupBy(partition.cast("int")).agg(F.count("*")).collect())  # one row for each partition
    starts = list(accumulate((counts.get(k, 0) for k in range(n)), initial=offset + 1))
    start = F.get(F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>"), partition.cast("int"))
    numbered = placed.withColumn(id_col, start + position).drop("__place")
    numbered._numbering = Numbering(folder, starts[-1] - offset - 1)
    return numbered


def number_rows_by_group(
    spark: SparkSession, df: DataFrame, group: str, order: list[Column], id_col: str, offset: int = 0, partitions: int | None = None
) -> DataFrame:
    """Give every row its position by ``group``, ascending with NULLs first, then
    ``order`` (offset+1 ...).

    For columns that split the rows into many parts of similar size, as days do
    with trips. The number of rows in each group gives the id that its first row
    has, so the groups are numbered side by side on their way to the output, and
    nothing is sampled or stored in between. Where a group is too large for one
    task, ``number_rows_globally`` numbers all rows.
    """
    sizes = dict(df.groupBy(group).count().collect())  # one row for each group
    if max(sizes.values(), default=0) > LARGEST_GROUP:
        return number_rows_globally(spark, df, [F.col(group).asc_nulls_first(), *order], id_col, offset, partitions)
    groups = sorted(sizes, key=lambda g: (g is not None, g))
    starts = list(accumulate((sizes[g] for g in groups), initial=offset))
    schema = StructType([StructField("__group", df.schema[group].dataType), StructField("__start", LongType())])
    first = F.broadcast(spark.createDataFrame(list(zip(groups, starts)), schema))
    if partitions and partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(partitions, group)
    placed = df.withColumn("__place", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    numbered = placed.join(first, F.col(group).eqNullSafe(F.col("__group")), "left")
    numbered = numbered.withColumn(id_col, F.col("__start") + F.col("__place")).drop("__group", "__start", "__place")
    numbered._numbering = Numbering(None, starts[-1] - offset)
    return numbered


def release_numbering(df: DataFrame) -> None:
    """Remove the working folder behind a numbered frame once it is written."""
    numbering = getattr(df, "_numbering", None)
    if numbering and numbering.folder:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(numbering.folder)
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
