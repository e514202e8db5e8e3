"""Bottom-k sketches: small fingerprints of a text's set of word shingles.

A sketch holds the k smallest of the text's distinct shingle hashes, sorted. Two
sketches give estimates of resemblance and containment, one gives the number of
distinct shingles, and sketches of parts merge into the sketch of the whole.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS, SKETCH_SIZE = 5, 128


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, not at every mention."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The distinct hashes of all runs of ``words`` words; of the whole text if
    it has fewer; none for null or a text without words."""
    def runs(hashes: Column) -> Column:
        run = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(words)))
        return (
            F.when(F.size(hashes) == 0, F.array().cast("array<bigint>"))
            .when(F.size(hashes) < words, F.array(F.xxhash64(hashes)))
            .otherwise(F.transform(F.sequence(F.lit(0), F.size(hashes) - words), run))
        )

    found = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")
    return F.array_distinct(_let(F.transform(found, lambda w: F.xxhash64(w)), runs))


def sketch(text: Column, words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The bottom-k sketch of a text. Equal texts have equal sketches."""
    return F.slice(F.sort_array(shingle_hashes(text, words)), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of all distinct shingles that both have, 0 to 1. Two
    empty texts are alike (1); an empty and another text are not (0)."""
    both = lambda u: F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)
    return _let(merged(a, b, size), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(both(u)))


def distinct_shingles(s: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch's size."""
    spread = (F.get(s, F.lit(size - 1)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(s) < size, F.size(s).cast("double")).otherwise((size - 1) / spread)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's distinct shingles that b has too, 0 to 1; 1 if a
    is empty."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(s: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(s, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def merge_sketches(sketches: DataFrame, keys: list[str], column: str = "sketch", size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group of rows. Each task first keeps a group's
    smallest hashes, so a very large group is merged from small parts."""
    hashes = sketches.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    smallest = Window.partitionBy(*keys).orderBy("_hash")
    kept = hashes.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= size + 1)
    return kept.groupBy(*keys).agg(F.slice(F.sort_array(F.collect_list("_hash")), 1, size).alias(column))
