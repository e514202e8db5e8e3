"""Finding lines that many documents share, and dropping them.

Only line hashes travel. They are partitioned by range and sorted by hash,
document and position, so a stream over each partition meets a line's
occurrences in order and can tell the first from the later ones. A line so
common that it fills several partitions is counted from all of them: the runs at
the partitions' edges, at most two for each, are summed up in between. The
result is a compressed bitmap of kept lines for each document that loses any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.storage import stored, then_none
from tripstar.session import shared_root

WHITE = b" \t\n\x0b\x0c\r"


def _copy(id_column: str, text_column: str) -> Column:
    """Tells rows with the same id but other texts apart."""
    return F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))


def line_hashes(documents: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    """One row per line that counts: its key's 128-bit hash (high, low), the
    document (id, copy), its number of lines and the line's position."""
    schema = T.StructType().add("high", "long").add("low", "long").add("id", documents.schema[id_column].dataType)
    schema = schema.add("copy", "long").add("n_lines", "integer").add("position", "integer")

    def split(batches):
        for batch in batches:
            hashes, owners, places = [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                lines = (text or "").encode().split(b"\n")
                for at, line in enumerate(lines):
                    key = line.strip(WHITE).lower()  # bytes: A-Z only
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        hashes.append(xxhash.xxh3_128_digest(key))
                        owners.append(i)
                        places.append((len(lines), at))
            if hashes:
                keys = np.frombuffer(b"".join(hashes), ">i8").astype("i8").reshape(-1, 2)
                lines, at = np.array(places, np.int32).T
                own = batch.select([0, 1]).take(pa.array(owners))
                columns = [keys[:, 0].copy(), keys[:, 1].copy(), *own.columns, lines.copy(), at.copy()]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema.names)

    rows = documents.select(id_column, _copy(id_column, text_column), F.col(text_column).cast("string"))
    return rows.mapInArrow(split, schema)


class _Runs:
    """The runs of equal hashes in a stream of sorted batches.

    ``push`` returns rows, the run each is in, whether a run begins with its
    first row, and each run's number of documents so far. With ``hold``, rows
    of the last run wait for the next batch while it has fewer documents.
    """

    def __init__(self, hold: int = 0):
        self._hold, self._waiting, self._open = hold, None, None

    def push(self, batch: pa.RecordBatch | None):
        tables = [pa.Table.from_batches([b]) for b in (self._waiting, batch) if b is not None and b.num_rows]
        if not tables:
            return None
        rows = pa.concat_tables(tables).combine_chunks().to_batches()[0]
        high, low, copy = (rows.column(c).to_numpy() for c in ("high", "low", "copy"))
        begins, new = np.ones(len(high), bool), np.ones(len(high), bool)
        begins[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[1:] = begins[1:] | (copy[1:] != copy[:-1])
        earlier = 0
        fresh = np.ones(int(begins.sum()), bool)
        if self._open and self._open[0] == (high[0], low[0]):
            _, earlier, last = self._open
            fresh[0], new[0] = False, copy[0] != last
        starts, run = np.flatnonzero(begins), np.cumsum(begins) - 1
        documents = np.add.reduceat(new.astype(np.int64), starts)
        documents[0] += earlier
        key = (high[-1], low[-1])
        self._waiting = None
        if batch is not None and documents[-1] < self._hold:
            # Not decided yet; the run's rows so far are few documents.
            at = int(starts[-1])
            self._waiting, self._open = rows.slice(at), None if fresh[-1] else self._open
            rows, run, fresh, documents, starts = rows.slice(0, at), run[:at], fresh[:-1], documents[:-1], starts[:-1]
        else:
            self._open = (key, int(documents[-1]), copy[-1])
        return rows, run, starts, fresh, documents, [(int(high[s]), int(low[s])) for s in (starts[[0, -1]] if len(starts) else [])]


def _edge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last run of a partition, with their documents."""
    runs, first, last = _Runs(), None, None
    for batch in batches:
        if found := runs.push(batch):
            rows, _, starts, _, documents, keys = found
            copies = rows.column("copy").to_numpy()
            ends = [*starts[1:], len(copies)]
            if first is None or first[0] == keys[0]:
                first = [keys[0], int(documents[0]), int(copies[0]) if first is None else first[2], int(copies[ends[0] - 1])]
            same = last is not None and last[0] == keys[1] and len(starts) == 1
            last = [keys[1], int(documents[-1]), last[2] if same else int(copies[starts[-1]]), int(copies[-1])]
    if first:
        edges = [first] if first[0] == last[0] else [first, last]
        part = TaskContext.get().partitionId()
        table = [(part, i, *key, n, a, z) for i, (key, n, a, z) in enumerate(edges)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*table)], ["part", "edge", "high", "low", "n", "first_copy", "last_copy"])


def repeated_lines(
    documents: DataFrame, folder: str, min_documents: int = 2, keep_first: bool = True, min_chars: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Bitmaps of the lines that documents keep.

    A line's key is the line without white space at both ends and with A-Z in
    lower case. Keys of at least ``min_chars`` characters that are in at least
    ``min_documents`` documents lose all their lines, or with ``keep_first`` all
    but the first, by document id and position.

    Returns one row per document that loses lines: id, copy (which tells rows
    with equal ids and other texts apart), n_dropped and kept, a zlib-compressed
    bitmap with one bit per line, lowest first. Rows equal in id and text count
    as one document. A null text is one empty line, which has no key.
    """
    shared_root(documents.sparkSession)  # sets the checkpoint folder
    lines = stored(line_hashes(documents, id_column, text_column, min_chars), f"{folder}/lines")
    order = ["high", "low", "id", "copy", "position"]
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    edges: dict[tuple[int, int], list[int]] = {}
    found = ordered.mapInArrow(_edge_runs, "part long, edge long, high long, low long, n long, first_copy long, last_copy long")
    for part, _, high, low, n, first, last in sorted(map(tuple, found.collect())):  # two rows for each partition at most
        of = edges.setdefault((high, low), [0, part, None])
        of[0] += n - (of[2] == first)
        of[2] = last

    def drop(batches):
        runs, part = _Runs(hold=min_documents), TaskContext.get().partitionId()
        for batch in then_none(batches):
            if not (got := runs.push(batch)) or not got[0].num_rows:
                continue
            rows, run, starts, fresh, documents, keys = got
            for at, key in zip((0, -1), keys):
                if key in edges:
                    documents[at] = edges[key][0]
                    fresh[at] &= edges[key][1] == part
            dropped = documents[run] >= min_documents
            if keep_first:
                dropped[starts[fresh]] = False
            if dropped.any():
                yield rows.select(["id", "copy", "n_lines", "position"]).filter(pa.array(dropped))

    kinds = lines.select("id", "copy", "n_lines", "position").schema
    gone = ordered.mapInArrow(drop, kinds).groupBy("id", "copy").agg(F.max("n_lines").alias("n_lines"), F.collect_set("position").alias("gone"))

    def pack(batches):
        for batch in batches:
            maps = []
            for n, positions in zip(batch.column("n_lines").to_pylist(), batch.column("gone")):
                kept = np.ones(n, np.uint8)
                kept[positions.values.to_numpy()] = 0
                maps.append(zlib.compress(np.packbits(kept, bitorder="little").tobytes()))
            counts = pc.list_value_length(batch.column("gone"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copy"), counts, pa.array(maps, pa.binary())], ["id", "copy", "n_dropped", "kept"])

    return gone.mapInArrow(pack, T.StructType([kinds["id"], kinds["copy"]]).add("n_dropped", "integer").add("kept", "binary"))


@F.pandas_udf(T.StringType())
def _kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def kept(text, bitmap):
        if bitmap is None:
            return None
        lines = (text or "").split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines), bitorder="little")
        return "\n".join([line for line, bit in zip(lines, bits) if bit])

    return texts.combine(bitmaps, kept)


def drop_lines(documents: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with only the lines that ``bitmaps`` keeps, joined by newlines,
    and two more columns: n_lines before and n_dropped, which replace columns of
    these names. Other texts stay as they are, null included. All other columns and
    all rows stay."""
    documents = documents.drop("n_lines", "n_dropped")
    text = F.col(text_column)
    marks = bitmaps.select(F.col("id").alias("_id"), F.col("copy").alias("_copy"), F.col("n_dropped").alias("_dropped"), F.col("kept").alias("_kept"))
    joined = documents.withColumn("_own", _copy(id_column, text_column)).join(marks, F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_copy")), "left")
    some = F.col("_kept").isNotNull()
    n_lines = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    return joined.select(
        *(F.when(some, _kept_lines(F.when(some, text), "_kept")).otherwise(text).alias(c) if c == text_column else F.col(c) for c in documents.columns),
        n_lines.cast("long").alias("n_lines"), F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
