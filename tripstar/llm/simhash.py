"""Near-duplicate groups by SimHash fingerprints a few bits apart.

Pairs are found by covering locality-sensitive hashing. Each of the 64 bits gets
a code of ``radius + 1`` binary digits, not all zero; each table t, another such
code, compares the bits whose code has an odd overlap with t. Any ``radius``
differing bits leave some t with an even overlap with them all, so two
fingerprints within the radius always meet in some table, none by luck.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.components import connected_components
from tripstar.llm.storage import stored, then_none

#: Distinct fingerprints compared with each other in one task at most. A larger
#: group is split by tables over the bits that were not compared yet.
LARGEST_GROUP = 2048


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if more than half the shingles' XXH64 hashes (seed 42) have it.
    Words are split at ASCII white space, with A-Z in lower case. Fewer words
    make one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(run, 42) for run in map(b" ".join, runs)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """Document ids with their fingerprints, as signed 64-bit numbers."""
    schema = T.StructType().add("id", documents.schema[id_column].dataType).add("fingerprint", "long")

    def digest(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], schema.names)

    return documents.select(id_column, F.col(text_column).cast("string")).mapInArrow(digest, schema)


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks within the set bits of ``free``, one of which avoids any ``radius``
    of them."""
    codes = (1 << (radius + 1)) - 1
    bits = [i for i in range(64) if free >> i & 1]
    return [sum(1 << b for k, b in enumerate(bits) if ((k % codes + 1) & table).bit_count() % 2) for table in range(1, codes + 1)]


def _into_tables(rows: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint in each table below its present mask."""
    def deal(batches):
        for batch in batches:
            values, masks = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            for mask in np.unique(masks):
                own = values[masks == mask]
                for more in covering_masks(~int(mask) & (1 << 64) - 1, radius):
                    wider = np.uint64(int(mask) | more)
                    columns = own, np.full(len(own), wider), own & wider
                    yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["fingerprint", "mask", "key"])

    return rows.select("fingerprint", "mask").mapInArrow(deal, "fingerprint long, mask long, key long")


def _links_within(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect a group as all pairs within the radius would, fewer
    than it has members."""
    links, rest, front = [], values[1:], [values[0]]
    while len(rest):
        if not front:
            front, rest = [rest[0]], rest[1:]
            continue
        at = front.pop()
        near = np.bitwise_count(rest ^ at) <= radius
        if near.any():
            links += [(at, x) for x in rest[near]]
            front += list(rest[near])
            rest = rest[~near]
    return links


def near_links(distinct: DataFrame, radius: int, folder: str) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius``
    bits of each other, directly or through others."""
    def compare(batches):
        rest = None
        for batch in then_none(batches):
            tables = [pa.Table.from_batches([b]) for b in (rest, batch) if b is not None and b.num_rows]
            if not tables:
                continue
            rows = pa.concat_tables(tables).combine_chunks().to_batches()[0]
            mask, key, value = (rows.column(c).to_numpy() for c in ("mask", "key", "fingerprint"))
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
            ends = np.r_[starts[1:], len(mask)]
            if batch is not None:  # the last group may go on
                rest, starts, ends = rows.slice(int(starts[-1])), starts[:-1], ends[:-1]
            found, many = [], ends - starts > 1
            for a, z in zip(starts[many], ends[many]):
                found += _links_within(value[a:z].view(np.uint64), radius)
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, i].copy()) for i in (0, 1)], ["a", "b"])

    links, rows, level = None, distinct.select("fingerprint", F.lit(0).cast("long").alias("mask")), 0
    while True:
        dealt = stored(_into_tables(rows, radius), f"{folder}/tables-{level}")
        sizes = dealt.groupBy("mask", "key").count()
        large = stored(sizes.where(F.col("count") > LARGEST_GROUP).select("mask", "key"), f"{folder}/large-{level}")
        more = not large.isEmpty()
        small = dealt.join(large, ["mask", "key"], "left_anti") if more else dealt
        found = small.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(compare, "a long, b long")
        links = found if links is None else links.union(found)
        if not more:
            return links
        rows, level = dealt.join(large, ["mask", "key"], "left_semi"), level + 1


def near_duplicates(
    documents: DataFrame, folder: str, radius: int = 3, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits,
    directly or through others.

    Returns one row per document: its id, fingerprint and component_id, the
    smallest id in its group. Texts without words, null included, share the
    fingerprint 0 and are linked like any other. Equal fingerprints are compared
    once, however many documents have them. Null ids get a group but never name
    one, unless all its ids are null. Other columns are ignored.
    """
    own = stored(fingerprints(documents, id_column, text_column, shingle_words), f"{folder}/fingerprints")
    distinct = stored(own.groupBy("fingerprint").agg(F.min("id").alias("least")), f"{folder}/distinct")
    roots = connected_components(near_links(distinct, radius, folder), folder)
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(rooted.join(groups, "root").select("fingerprint", "component_id"), f"{folder}/groups")
    return own.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
