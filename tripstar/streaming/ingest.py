"""Ingest month files as they arrive and take their months through to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.plans.gold import bronze_to_gold
from tripstar.sources.deliveries import delivery_of, land_months, listed_files


def ingest_on_arrival(
    spark: SparkSession, landing: str, bronze_path: str, silver_path: str, gold_path: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Take in the files that arrived since the last run.

    The stream carries only file paths. Every month with a new file is landed
    again from all its files in the landing area, not from the new ones alone,
    and rebuilt through silver and the star. So a month may arrive in several
    files and runs, and a replayed batch gives the same tables. A file that is
    not named for a month stops the run before anything is written, with its
    path in the error; take it out of the landing area and start again.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = {delivery_of(row["path"]) for row in batch.select("path").collect()}
        periods = {(d.year, d.month) for d in arrived}
        if not periods:
            return
        land_months(spark, landing, bronze_path, periods)
        for year, month in sorted(periods):
            bronze_to_gold(spark, bronze_path, silver_path, gold_path, int(year), int(month))

    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        listed_files(reader, landing)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
