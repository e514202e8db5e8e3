"""A replay-safe sink for streaming aggregates.

Each micro-batch's updated aggregate rows are written under their batch id
with an overwrite of that batch's folder, so a batch replayed after a
failure replaces its own output instead of adding to it. Readers take, per
key, the row of the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def batch_versioned_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def latest_per_key(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest version of every key's aggregate row."""
    stored = spark.read.schema(StructType(schema.fields + [StructField("batch_id", LongType())])).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return stored.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_until_caught_up(stream: DataFrame, sink_path: str, checkpoint: str, output_mode: str = "update") -> None:
    """Process every file available now, then stop; the checkpoint lets the
    next run continue with files that arrive later."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_versioned_writer(sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
