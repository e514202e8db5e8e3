"""Packing token pieces of mixed lengths into as few full sequences as possible.

How many pieces there are of each length is a small table, whatever the number
of pieces. From it ``plan_sequences`` decides which mixtures of lengths
(configurations) to use and how often. The pieces then take their places by
their number among the pieces of the same length, each on its own.

The plan solves the configuration linear program: cover every length's count
with the least total weight of configurations. Multiplicative weights price
the lengths, up where they are under-covered and down where over-covered, and
an unbounded-knapsack dynamic program finds the best fillings at those prices.
Configurations are rounded down to whole numbers; what is left over goes
through the program again, and the last few pieces are placed by best fit. Should
best fit alone ever need fewer sequences, its plan is taken.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.storage import stored
from tripstar.llm.tokenizing import text_encoder, tokenizer_path

#: Pricing rounds of one pass of the program, and passes over what is left.
ROUNDS, PASSES = 100, 2
#: How strongly a length's price follows its lag in cover. A price change of
#: more than a token's share would pay for sequences that aren't full.
STEP = 0.002


def _fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every space up to the capacity, the best value that pieces can fill
    it with, and the index of the piece to place first (-1: none)."""
    value, first = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for space in range(1, capacity + 1):
        if n := fitting[space]:
            values = value[space - lengths[:n]] + prices[:n]
            best = n - 1 - int(values[::-1].argmax())  # of equals the longest
            value[space], first[space] = values[best], best
    return value, first


def _price_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Counter:
    """A fractional cover: configurations (sorted index tuples) with weights."""
    chosen: Counter = Counter()
    covered, n = np.zeros(len(lengths)), len(lengths)
    for turn in range(1, ROUNDS + 1):
        lag = np.clip(turn - 1 - covered / counts * ROUNDS, -6, 6)
        prices = lengths / capacity * np.exp(STEP * lag)
        _, first = _fillings(lengths, prices, capacity)
        wanted = np.maximum(counts * turn / ROUNDS - covered, 0)
        for i in range(n - 1, -1, -1):
            if wanted[i] <= 0:
                continue
            parts, space = [i], capacity - lengths[i]
            while (k := first[space]) >= 0:
                parts.append(int(k))
                space -= lengths[k]
            held = Counter(parts)
            weight = wanted[i] / held[i]
            chosen[tuple(sorted(parts, reverse=True))] += weight
            for k, times in held.items():
                covered[k] += weight * times
                wanted[k] = max(0, wanted[k] - weight * times)
    return chosen


def _best_fit(left: dict[int, int], bins: dict[int, Counter], capacity: int) -> None:
    """Place what is left, longest first, into the fullest sequences that can
    take it. ``bins``: by free space, configurations and how many there are."""
    for length in sorted(left, reverse=True):
        need = left[length]
        for space in range(length, capacity + 1):
            while need and bins.get(space):
                config, there = bins[space].popitem()
                each = min(space // length, need)
                used = min(there, need // each)
                if there > used:
                    bins[space][config] = there - used
                bins[space - each * length][config + (length,) * each] += used
                need -= used * each
        while need:
            each = min(capacity // length, need)
            used = need // each
            bins[capacity - each * length][(length,) * each] += used
            need -= used * each


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations of piece lengths and how many sequences have each.

    ``histogram``: pieces of each length from 1 to the capacity. Every piece is
    placed exactly once and no sequence holds more than the capacity.
    """
    left = {int(k): int(v) for k, v in histogram.items() if v}
    if left and not 1 <= min(left) <= max(left) <= capacity:
        raise ValueError("piece lengths must lie between 1 and the capacity")
    bins: dict[int, Counter] = defaultdict(Counter)
    # Rounding can cost the program's plan more than best fit alone loses, so the
    # shorter of the two plans counts. Both depend on the number of lengths only.
    fitted: dict[int, Counter] = defaultdict(Counter)
    _best_fit(left, fitted, capacity)
    for turn in range(PASSES):
        # What a pass leaves over is soon too little for whole configurations.
        if not left or turn and sum(left.values()) <= 2 * len(left):
            break
        lengths = np.array(sorted(left))
        priced = _price_configurations(lengths, np.array([left[k] for k in lengths], float), capacity)
        for config, weight in sorted(priced.items(), key=lambda x: -x[1]):
            parts = tuple(int(lengths[i]) for i in config)
            times = min(int(weight), *(left.get(k, 0) // n for k, n in Counter(parts).items()))
            if times:
                bins[capacity - sum(parts)][parts] += times
                for k in parts:
                    left[k] -= times
        left = {k: v for k, v in left.items() if v}
    _best_fit(left, bins, capacity)
    bins = min(bins, fitted, key=lambda b: sum(sum(of_space.values()) for of_space in b.values()))
    return [(config, times) for of_space in bins.values() for config, times in of_space.items() if times]


class Places:
    """Where each piece goes, looked up by its length and number."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        rows, sequence, given = [], 0, Counter()
        for config, times in plan:
            offset = 0
            for length, each in sorted(Counter(config).items(), reverse=True):
                rows.append((length, given[length], each, sequence, offset))
                given[length] += times * each
                offset += length * each
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self._length, self._start, self._each, self._sequence, self._offset = table.T
        self._keys = self._length << 48 | self._start

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence ids and offsets of pieces, numbered from 0 in each length."""
        row = np.searchsorted(self._keys, lengths << 48 | numbers, "right") - 1
        turn, which = np.divmod(numbers - self._start[row], self._each[row])
        return self._sequence[row] + turn, self._offset[row] + which * lengths


def cut_texts(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int,
    id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False, tokenizer_folder: str | None = None,
) -> DataFrame:
    """Encode whole texts, add ``end_id`` and cut what is longer than the
    capacity into full pieces, of which only the first may be shorter.

    Returns per piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids_crc32, part and number (its place among the pieces of the
    same length that the same task made), and with ``keep_ids`` the ids as
    little-endian unsigned 32-bit numbers. A null or empty text is one piece
    that holds the end id.
    """
    schema = T.StructType().add("doc_id", documents.schema[id_column].dataType).add("piece", "integer")
    for name in ("start", "length", "ids_crc32", "part", "number"):
        schema = schema.add(name, "long")
    if keep_ids:
        schema = schema.add("ids", "binary")

    def cut(batches):
        encoder = text_encoder(tokenizer_path(tokenizer, tokenizer_folder))
        end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
        part, made = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            owners, rows, held = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                edge = (len(ids) - 1) % width + 1
                cuts = [0, *range(edge, len(ids) + 1, width)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    n = (b - a) // 4
                    owners.append(i)
                    rows.append((piece, a // 4, n, zlib.crc32(ids[a:b]), part, made[n]))
                    held.append(ids[a:b] if keep_ids else None)
                    made[n] += 1
            if rows:
                columns = [batch.column(0).take(pa.array(owners)), *(np.array(x) for x in zip(*rows))]
                columns[1] = columns[1].astype(np.int32)
                columns += [pa.array(held, pa.binary())] * keep_ids
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], schema.names)

    return documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int, folder: str) -> DataFrame:
    """Give every piece a sequence_id and an offset in that sequence.

    ``pieces``: as from ``cut_texts``; written below ``folder`` once, since
    both the plan and the placing read them. Only the counts by length reach
    the driver. An empty table gives no rows. Other columns stay.
    """
    pieces = stored(pieces, f"{folder}/pieces")
    made = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), f"{folder}/made")
    histogram = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_sequences(histogram, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = made.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row for each task, so the table stays small enough to send everywhere.
    by_length = F.map_from_entries(F.collect_list(F.struct(F.col("length").cast("int"), "before")))
    starts = numbered.groupBy("part").agg(by_length.alias("known")).select(
        "part", F.transform(F.sequence(F.lit(0), F.lit(capacity)), lambda k: F.try_element_at("known", k)).alias("_before"),
    )
    columns = pieces.columns

    def place(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            numbers = batch.column("number").to_numpy() + batch.column("numbered_before").to_numpy()
            sequences, offsets = places.find(lengths, numbers)
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequences), pa.array(offsets)], [*columns, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")
    numbered = pieces.join(starts, "part").select(*columns, F.get("_before", F.col("length").cast("int")).alias("numbered_before"))
    return numbered.mapInArrow(place, schema).drop("part", "number")
