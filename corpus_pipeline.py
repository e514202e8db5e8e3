"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns the documents it keeps, with the columns of ``documents``; the last
returns the packed pieces. ``run`` applies them all, each to what the one before
has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import packing, quality, repeated_lines, simhash
from tripstar.llm.queries import END_ID, SEQUENCE_TOKENS
from tripstar.llm.storage import new_workspace, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that the quality rules reject. Cutoffs are fitted to
    the labelled ones among ``docs``."""
    folder = new_workspace(spark, "quality")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    measure = quality.measured(F.col("text").cast("string"))
    features = stored(docs.select("doc_id", F.col("lang").alias("stratum"), measure.alias("features")), f"{folder}/features")
    cutoffs = quality.fit_cutoffs(quality.labelled_features(features, labels), pool=True)
    judged = docs.withColumn("_features", measure)
    return judged.where(~quality.rejected(F.col("_features"), F.col("lang"), cutoffs)).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines found in ten or more documents.
    Documents stay, even if no line is left."""
    bitmaps = repeated_lines.repeated_lines(docs, new_workspace(spark, "lines"), min_documents=10, keep_first=True)
    kept = repeated_lines.drop_lines(docs, bitmaps)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest
    id. Null ids come after all others, and of rows with equal ids one stays."""
    folder = new_workspace(spark, "simhash")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = stored(docs.withColumn("_row", row), f"{folder}/documents")
    groups = simhash.near_duplicates(rows, folder, radius=3, shingle_words=3, id_column="_row")
    first = groups.where("_row.number = component_id.number").select(F.col("_row.number").alias("_first"))
    return rows.join(first, F.col("_row.number") == F.col("_first"), "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in full-length sequences."""
    folder = new_workspace(spark, "packing")
    pieces = packing.cut_texts(docs, "byte_bpe_50k.json", END_ID, SEQUENCE_TOKENS, keep_ids=True)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, folder)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_workspace(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
