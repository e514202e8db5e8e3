"""Near-duplicate groups by b-bit MinHash.

Each text's set of word shingles gets ``MINIMA`` minimum hashes. Sets that agree
in all minima of a band become candidates. Of every minimum only ``BITS`` low bits
are kept, packed into a signature; counting the bits in which two signatures
differ, and correcting for those that agree by chance, estimates how alike the sets
are. An odd sketch beside it tells how many shingles two sets differ in at least,
which rules out nearly all pairs that are just not alike enough. The rest is then
confirmed on the full sets.

Two rounds keep the number of pairs small where very many texts are alike. First
each set is compared with a few others only: of the smallest members of its
buckets, those that it meets most often. That joins most groups, and the second
round compares what is still in different groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.components import connected_components
from tripstar.llm.storage import stored

#: Two sets with a similarity of 0.8 share no band once in 8 million times.
BANDS, ROWS, BITS = 40, 5, 2
MINIMA = BANDS * ROWS
#: Others that each set is compared with in the first round.
FIRST_PARTNERS = 8
#: Standard errors that an estimate may lie below the wanted similarity.
MARGIN = 5
_PLANE = -(-MINIMA // 64)  # 64-bit numbers for one bit of each minimum
#: 64-bit numbers in an odd sketch.
SKETCH = 16

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, MINIMA, np.uint32) * 2 + 1
_SHIFTS = _random.integers(0, 2**32, MINIMA, np.uint32)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are split at ASCII white space, with A-Z in lower case. Fewer words
    make one shingle; a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.int64)
    runs = zip(*(found[k:] for k in range(words))) if len(found) >= words else [found]
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, map(b" ".join, runs)), np.uint64).view(np.int64))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The set's minimum under each of the hash functions."""
    values, least = (shingles.view(np.uint64) >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(least, (values[at : at + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each minimum, as planes of one bit each."""
    planes = np.zeros((BITS, _PLANE * 64), np.uint8)
    for bit in range(BITS):
        planes[bit, :MINIMA] = least >> bit & 1
    return np.packbits(planes, axis=1, bitorder="little").view(np.int64).ravel()


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that each tell whether an odd number of the set's shingles fall on it.

    Shingles that two sets share cancel out. So where their sketches differ, each
    bit stands for at least one shingle that only one of the sets has."""
    odd = np.bincount(shingles & (SKETCH * 64 - 1), minlength=SKETCH * 64) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def least_difference(a: Column, b: Column) -> Column:
    """The number of shingles that only one of two sets has, or less, by their sketches."""
    return sum((F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(SKETCH)), F.lit(0))


def estimated_similarity(a: Column, b: Column) -> Column:
    """How alike two sets are by their signatures, without chance agreement."""
    differing = [F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k))) for k in range(BITS * _PLANE)]
    either = [differing[k] if BITS == 1 else differing[k].bitwiseOR(differing[k + _PLANE]) for k in range(_PLANE)]
    agreeing = 1 - sum((F.bit_count(x) for x in either), F.lit(0)) / MINIMA
    return (agreeing - 2.0**-BITS) / (1 - 2.0**-BITS)


def least_estimate(similarity: float) -> float:
    """The estimate that sets of this similarity hardly ever fall below."""
    chance = 2.0**-BITS
    agreeing = similarity + (1 - similarity) * chance
    return similarity - MARGIN * (agreeing * (1 - agreeing) / MINIMA) ** 0.5 / (1 - chance)


def signatures(documents: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """Per row: id, name (a 128-bit digest of its set; null for no words),
    n_shingles, signature, sketch and bands, a hash for each band's minima."""
    schema = T.StructType().add("id", documents.schema[id_column].dataType).add("name", "binary").add("n_shingles", "long")
    for name in ("signature", "sketch", "bands"):
        schema = schema.add(name, T.ArrayType(T.LongType()))

    def sign(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                if not len(shingles):
                    rows.append((None, 0, None, None, None))
                    continue
                least = minima(shingles)
                bands = [xxhash.xxh3_64_intdigest(band.tobytes(), k) for k, band in enumerate(least.reshape(BANDS, ROWS))]
                rows.append((xxhash.xxh3_128_digest(shingles.tobytes()), len(shingles), pack_low_bits(least), odd_sketch(shingles), np.array(bands, np.uint64).view(np.int64)))
            if rows:
                kinds = pa.binary(), pa.int64(), *[pa.list_(pa.int64())] * 3
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], schema.names)

    return documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(sign, schema)


def _confirmed(pairs: DataFrame, documents: DataFrame, sets: DataFrame, similarity: float, shingle_words: int, folder: str) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are alike enough."""
    pairs = stored(pairs, f"{folder}/pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()

    def full(batches):
        for batch in batches:
            shingles = [shingle_set(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shingles, pa.list_(pa.int64()))], ["set", "shingles"])

    texts = documents.join(sets.join(needed, "set").select("row", "set"), "row").select("set", "text")
    whole = stored(texts.mapInArrow(full, "set long, shingles array<bigint>"), f"{folder}/sets")
    both = pairs.join(whole.select(F.col("set").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(whole.select(F.col("set").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    alike = shared >= F.lit(similarity) * (F.size("of_a") + F.size("of_b") - shared) - 1e-9
    return stored(both.where(alike).select("a", "b"), f"{folder}/links")


def near_duplicates(
    documents: DataFrame, folder: str, similarity: float = 0.8, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Group documents whose sets of word shingles are alike: the number of
    shared shingles is at least ``similarity`` times that of all their shingles.

    Returns one row per row of ``documents``: its id, n_shingles and component_id,
    the smallest id that it reaches over such links. Equal sets are compared once,
    however many documents have them. Texts without words, null included, are
    linked with nothing and have their own id. Null ids get a group but never name
    one, unless all its ids are null. Other columns are ignored.
    """
    rows = stored(documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.monotonically_increasing_id().alias("row")).select(F.struct("id", "row").alias("id"), "row", "text"), f"{folder}/rows")
    own = stored(signatures(rows, shingle_words, "id", "text").select("id.*", "name", "n_shingles", "signature", "sketch", "bands"), f"{folder}/signatures")
    first = own.where("name is not null").groupBy("name").agg(F.min("row").alias("set"), F.min("id").alias("least"))
    sets = stored(first.join(own.select(F.col("row").alias("set"), "n_shingles", "signature", "sketch", "bands"), "set").withColumn("row", F.col("set")), f"{folder}/distinct")

    # A band's hash takes its number as a seed, so one column names the bucket.
    members = sets.select("set", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first < last")
    members = stored(members.join(buckets, "bucket").select("bucket", "set", "first"), f"{folder}/members")
    marks = sets.select("set", "n_shingles", "signature", "sketch")
    of = lambda side: marks.select(F.col("set").alias(side), F.col("n_shingles").alias(f"n_{side}"), *(F.col(c).alias(f"{c}_{side}") for c in ("signature", "sketch")))
    near = (F.least("n_a", "n_b") >= F.lit(similarity) * F.greatest("n_a", "n_b") - 1e-9) & (estimated_similarity(F.col("signature_a"), F.col("signature_b")) >= least_estimate(similarity))
    # Sets of n_a and n_b shingles, d of them in one set only, share (n_a + n_b - d) / 2 of (n_a + n_b + d) / 2.
    near &= least_difference(F.col("sketch_a"), F.col("sketch_b")) * (1 + similarity) <= (F.col("n_a") + F.col("n_b")) * (1 - similarity) + 1e-6
    met = members.where("first < set").groupBy(F.col("set").alias("b"), "first").count()
    often = F.slice(F.sort_array(F.collect_list(F.struct("count", -F.col("first"))), asc=False), 1, FIRST_PARTNERS)  # of one for each band at most
    stars = met.groupBy("b").agg(often.alias("often")).select("b", F.explode("often").alias("a")).select((-F.col("a.col2")).alias("a"), "b")
    stars = stars.join(of("a"), "a").join(of("b"), "b").where(near).select("a", "b")
    links = _confirmed(stars, rows, sets, similarity, shingle_words, f"{folder}/stars")

    # Of buckets with several groups, all but the largest meet all members.
    groups = connected_components(links, f"{folder}/groups")
    grouped = members.join(groups.withColumnRenamed("node", "set"), "set", "left").select("bucket", "set", F.coalesce("root", "set").alias("group"))
    sizes = grouped.groupBy("bucket", "group").count()
    split = sizes.groupBy("bucket").agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("n")).where("n > 1")
    open_ = stored(grouped.join(split.select("bucket", "largest"), "bucket").join(marks, "set"), f"{folder}/open")
    side = lambda name: open_.select("bucket", F.col("set").alias(name), F.col("group").alias(f"group_{name}"), F.col("n_shingles").alias(f"n_{name}"), F.col("signature").alias(f"signature_{name}"), F.col("sketch").alias(f"sketch_{name}"), F.col("largest").alias(f"largest_{name}"))
    once = (F.col("group_b") == F.col("largest_b")) | (F.col("a") < F.col("b"))
    crossing = side("a").where("group_a != largest_a").join(side("b"), "bucket").where((F.col("group_a") != F.col("group_b")) & once & near)
    more = _confirmed(crossing.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), rows, sets, similarity, shingle_words, f"{folder}/crossing")

    roots = connected_components(links.union(more), f"{folder}/components").withColumnRenamed("node", "set")
    rooted = sets.select("name", "set", "least").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("name", "component_id")
    alone = F.when(F.col("name").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return own.select("id", "name", "n_shingles").join(named, "name", "left").select(F.col("id").alias(id_column), "n_shingles", alone.alias("component_id"))
