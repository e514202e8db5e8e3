"""Contiguous shards of nearly equal size.

Rows are put in order, their sizes are summed up from the first row to the
last, and the running total is cut at equal distances. The total before a row is
the sum of all earlier partitions plus the running sum in its own, so no task
sees more than one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.storage import stored


def balanced_shards(rows: DataFrame, order: list[str], size: Column, shards: int, folder: str) -> DataFrame:
    """Deal rows out to ``shards`` shards, in the order of the given columns.

    Returns the rows with size, shard (from 0) and slot, the row's place in its
    shard, gapless from 0; these replace columns of the same names. A row goes where its middle byte falls, so each
    shard's size is within one row of an equal share. Nulls come first; equal
    rows keep any order. One row larger than a share can leave shards empty. An
    empty table gives no rows. Keep only narrow columns: the rows are written
    below ``folder`` once and shuffled by partition number.
    """
    columns = [c for c in rows.columns if c not in ("size", "shard", "slot")]
    narrow = rows.select(F.struct(*columns).alias("row"), *(F.col(c).alias(f"by_{i}") for i, c in enumerate(order)), size.cast("long").alias("size"), F.monotonically_increasing_id().alias("tie"))
    place = [*(f"by_{i}" for i in range(len(order))), "tie"]
    parted = stored(narrow.repartitionByRange(*place).withColumn("_part", F.spark_partition_id()), f"{folder}/parted")

    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parted.groupBy("_part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select("_part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in ("bytes", "rows")))
    total = parted.agg(F.sum("size")).first()[0] or 0

    within = Window.partitionBy("_part").orderBy(*place)
    middle = F.col("_bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle / F.lit(float(max(total, 1))) * shards).cast("int"))
    dealt = parted.join(starts, "_part").withColumns({"shard": shard, "_row": F.col("_rows_before") + F.row_number().over(within) - 1})
    dealt = stored(dealt.select("row", "size", "shard", "_row"), f"{folder}/dealt")
    firsts = dealt.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row per shard
    return dealt.join(F.broadcast(firsts), "shard").select("row.*", "size", "shard", (F.col("_row") - F.col("_first")).alias("slot"))
