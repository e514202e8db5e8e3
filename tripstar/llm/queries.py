"""Each operator applied to a whole table below a data folder.

Functions take (spark, data_dir) and return a DataFrame. Files and working
tables go below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import archives, links, minhash, packing, quality, repeated_lines, segmenting, sharding, simhash, token_files
from tripstar.llm.storage import new_workspace, stored

END_ID = 2
SEQUENCE_TOKENS = 1024
SHARDS = 24

URL_RULES = [
    links.Rule("allow", "org", "/"), links.Rule("block", "example.org", "/es/"), links.Rule("block", "example.org", "/en/1"),
    links.Rule("allow", "com", "/fr/"), links.Rule("block", "com", "/de/"),
]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into packed token files and read them back: where
    each document's ids start, how many there are, and their checksum."""
    documents = _read(spark, data_dir, "documents")
    files = token_files.write_token_files(documents, new_workspace(spark, "token-files"), "word_bpe_49k.json", END_ID)
    return token_files.read_token_digests(files, documents.schema["doc_id"].dataType)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible: each
    piece's sequence and its offset there."""
    folder = new_workspace(spark, "packing")
    pieces = packing.cut_texts(_read(spark, data_dir, "documents"), "byte_bpe_50k.json", END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, folder)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by rules, else by its host's neighbours
    in the link graph."""
    return links.judge_urls(_read(spark, data_dir, "pages"), URL_RULES, new_workspace(spark, "url-verdicts"))


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, such as menus and notices:
    how many lines each document had and lost, and a digest of what is left."""
    documents = _read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bitmaps = repeated_lines.repeated_lines(documents, new_workspace(spark, "lines"), min_documents=10, keep_first=False)
    kept = repeated_lines.drop_lines(documents, bitmaps)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to shards of nearly equal bytes, in document
    order. A document counts its text's bytes and 8 more for its length."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, data_dir, "documents").select("doc_id", F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 8).alias("bytes"))
    dealt = sharding.balanced_shards(rows, ["doc_id", "text_crc32"], F.col("bytes"), SHARDS, new_workspace(spark, "shards"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are at most 3 bits apart."""
    groups = simhash.near_duplicates(_read(spark, data_dir, "documents"), new_workspace(spark, "simhash"), radius=3, shingle_words=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their four-word shingles and
    keep the first of each group."""
    groups = minhash.near_duplicates(_read(spark, data_dir, "documents"), new_workspace(spark, "minhash"), similarity=0.8, shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all documents with merge-dropout and decode them again: the
    piece ids, their number, and whether the decoded text is the original."""
    new_workspace(spark, "segments")
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    segmented = segmenting.segment(documents, "piece_bpe_32k.model", dropout=0.1, seed=1, decode=True)
    return segmented.select(
        "doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_pieces"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and reject those beyond the cutoffs that labelled
    documents show to be safe: those of their language, or of all languages
    together where it has too few."""
    folder = new_workspace(spark, "quality")
    measured = _read(spark, data_dir, "documents").select("doc_id", F.col("lang").alias("stratum"), quality.measured(F.col("text").cast("string")).alias("features"))
    features = stored(measured, f"{folder}/features")
    cutoffs = quality.fit_cutoffs(quality.labelled_features(features, _read(spark, data_dir, "labels")), pool=True)
    f = F.col("features")
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return features.select(
        "doc_id", *(f[c].alias(c) for c in base), quality.base_failed(f).alias("base_failed"),
        (~quality.rejected(f, F.col("stratum"), cutoffs)).alias("kept"),
    )


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into seekable web archives, equal pages once, and read
    every record back."""
    pages = _read(spark, data_dir, "pages")
    records = archives.read_archives(archives.write_archives(pages, new_workspace(spark, "archives")))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"),
    )
