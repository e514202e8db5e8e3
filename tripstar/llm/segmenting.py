"""Varied segmentations of texts into the pieces of a SentencePiece BPE model.

Encoding merges neighbouring pieces, best score first, from an agenda of
candidates. With merge-dropout, a candidate that comes up is skipped with a
given probability. A keyed hash decides, so a seed always gives the same
segmentation, and another seed another one. All of them decode to the same text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"  # stands for a space in the model's pieces

#: Characters of text that are merged together.
_PORTION = 60_000
#: Parts up to which a word is merged together with others.
_SHORT = 24
#: Texts that a worker holds as Python objects at once.
_SLICE = 500
_PIECE_BITS = 20
_NONE = 1 << 62
_FIRST_SPACE = re.compile("(?<! ) ")


def _skipped(salt, piece, below):
    """Whether the merge to ``piece`` is dropped at the place with this salt, for
    numbers or arrays of unsigned 64-bit ones: a mixed hash is under ``below``."""
    x = salt ^ piece
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> shift) * factor & 0xFFFFFFFFFFFFFFFF
    return x >> 32 < below


class _Merges:
    """The piece that two neighbours merge to, for whole arrays of neighbours:
    a hash table with linear probing."""

    def __init__(self, merges: dict[int, int], none: int):
        self._shift = 64 - max(4, (8 * len(merges)).bit_length())
        pairs, pieces = np.array([*merges], "i8"), np.array([*merges.values()], "i8")
        self._pairs, self._pieces = np.full(1 << 64 - self._shift, -1), np.full(1 << 64 - self._shift, none)
        self._probes, slots = 0, self._slots(pairs)
        while len(pairs):
            free = np.flatnonzero(self._pairs[slots] < 0)
            taken = free[np.unique(slots[free], return_index=True)[1]]
            self._pairs[slots[taken]], self._pieces[slots[taken]] = pairs[taken], pieces[taken]
            pairs, pieces, slots = (np.delete(x, taken) for x in (pairs, pieces, slots))
            slots = (slots + 1) % len(self._pairs)
            self._probes += 1

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(self._shift)).view("i8")

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a pair merges, and to which pieces."""
        slots, places, pieces = self._slots(pairs), [], []
        rest = np.arange(len(pairs))
        for _ in range(self._probes):
            there = self._pairs[slots]
            found = there == pairs
            places.append(rest[found])
            pieces.append(self._pieces[slots[found]])
            on = ~found & (there >= 0)
            rest, pairs, slots = rest[on], pairs[on], (slots[on] + 1) % len(self._pairs)
        return np.concatenate(places), np.concatenate(pieces)


class PieceModel:
    """Encodes and decodes with the pieces and scores of a BPE model file that
    has byte pieces.

    Inside, a piece's number is its place by score, so of two candidate merges
    the one to the smaller number comes first. The numbers after the pieces
    stand for the end of a word and for the 256 bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self._bytes, byte_ids, ids = [], {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                self._bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self._bytes.append(b"")
            else:
                ids[piece] = i
                self._bytes.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces with spaces inside words are not supported")
        numbers = {piece: n for n, piece in enumerate(sorted(ids, key=lambda p: -model.get_score(ids[p])))}
        self._end = len(numbers)
        self._ids = np.array([*map(ids.get, numbers), 0, *(byte_ids[b] for b in range(256))], "i4")
        self._merges = {
            numbers[piece[:k]] << _PIECE_BITS | numbers[piece[k:]]: n
            for piece, n in numbers.items() for k in range(1, len(piece)) if piece[:k] in numbers and piece[k:] in numbers
        }
        self._table = _Merges(self._merges, self._end)
        # A space mark in the text itself is no space: it is left to its bytes.
        self._chars = np.full(0x110000, self._end, "i8")
        for piece, n in numbers.items():
            if len(piece) == 1:
                self._chars[ord(piece)] = n
        self._chars[[ord(" "), ord(SPACE)]] = numbers[SPACE], self._end
        # No piece reaches over the start of a run of spaces, nor over a
        # character that no longer piece has. Words between are independent.
        self._alone = np.ones(0x110000, bool)
        self._alone[[ord(c) for c in {" "}.union(*(piece.replace(SPACE, " ") for piece in ids if len(piece) > 1))]] = False

    def encode(self, texts: list[str | None], dropout: float = 0.0, keys: list[int] | None = None) -> list[bytes]:
        """The piece ids of each text as 32-bit integers. Each merge is skipped
        with the probability ``dropout``, as the text's key, the place in the text
        and the piece decide. An empty or null text has no ids."""
        keys = keys or [0] * len(texts)
        rows: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, int, str]] = []
        size = 0
        for row, text in enumerate(texts):
            for start, portion in self._portions(" " + text if text else ""):
                waiting.append((row, start, portion))
                size += len(portion)
                if size >= _PORTION:
                    self._encode_portions(waiting, rows, dropout, keys)
                    waiting, size = [], 0
        if waiting:
            self._encode_portions(waiting, rows, dropout, keys)
        return [b"".join(row) for row in rows]

    @staticmethod
    def _portions(text: str) -> Iterator[tuple[int, str]]:
        """A text with its start, a long one cut where a word starts."""
        start = 0
        while start < len(text):
            cut = _FIRST_SPACE.search(text, start + _PORTION) if len(text) - start > _PORTION else None
            end = cut.start() if cut else len(text)
            yield start, text[start:end]
            start = end

    def _encode_portions(self, portions: list[tuple[int, int, str]], rows: list[list[bytes]], dropout: float, keys: list[int]) -> None:
        lengths = np.array([len(text) for _, _, text in portions])
        codes = np.frombuffer("".join(text for _, _, text in portions).encode("utf-32-le"), "u4")
        firsts = np.cumsum(lengths) - lengths
        space, alone = codes == ord(" "), self._alone[codes]
        begins = alone | space
        begins[1:] &= alone[1:] | ~space[:-1]
        begins[1:] |= alone[:-1]
        begins[firsts] = True

        seeds = np.array([xxhash.xxh64_intdigest(b"", keys[row] % 2**64) for row, _, _ in portions], "u8")
        offsets = np.arange(len(codes)) + np.repeat([start for _, start, _ in portions] - firsts, lengths)
        salts = np.repeat(seeds, lengths) ^ offsets.view("u8") << _PIECE_BITS

        # Characters that are no piece become their UTF-8 bytes.
        parts, other = self._chars[codes], self._chars[codes] == self._end
        words, ends = np.flatnonzero(begins), np.cumsum(lengths)
        if other.any():
            repeats = np.where(other, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
            places = np.append(0, np.cumsum(repeats))
            parts, salts = np.repeat(parts, repeats), np.repeat(salts, repeats)
            as_bytes = codes[other].tobytes().decode("utf-32-le").encode()
            parts[np.repeat(other, repeats)] = np.frombuffer(as_bytes, "u1") + np.int64(self._end + 1)
            words, ends = places[words], places[ends]

        self._merge_words(parts, words, salts, int(dropout * 2**32))
        left = parts >= 0
        data, cuts = self._ids[parts[left]].tobytes(), 4 * np.cumsum(left)[ends - 1]
        for (row, _, _), a, b in zip(portions, [0, *cuts.tolist()], cuts.tolist()):
            rows[row].append(data[a:b])

    def _merge_words(self, parts: np.ndarray, words: np.ndarray, salts: np.ndarray, below: int) -> None:
        """Merge the parts of all words, given by their starts, in place. A merged
        piece stands where its first part was; the others become -1."""
        size = len(parts)
        stops = np.append(words[1:], size)
        for a, b in zip(words[stops - words > _SHORT].tolist(), stops[stops - words > _SHORT].tolist()):
            parts[a:b] = self._merge_long_word(parts[a:b].tolist(), salts[a:b].tolist(), below)
        words, stops = words[stops - words <= _SHORT], stops[stops - words <= _SHORT]

        # One place more is the end mark, before and after every word.
        parts_ = np.append(parts, self._end)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[stops - 1], before[words] = size, size
        agenda = np.full(size + 1, _NONE)

        def renew(left: np.ndarray, right: np.ndarray) -> None:
            """Put the merges of these neighbours on the agenda, if any."""
            agenda[left] = _NONE
            found, pieces = self._table.find(parts_[left] << _PIECE_BITS | parts_[right])
            places = left[found]
            if below:
                stay = ~_skipped(salts[places], pieces.view("u8"), below)
                places, pieces = places[stay], pieces[stay]
            agenda[places] = pieces << 32 | places

        inside = np.flatnonzero((after[:size] < size) & (parts >= 0))
        renew(inside, inside + 1)
        while len(words):
            # Every word takes its best candidate, the first of equal ones.
            best = np.minimum.reduceat(agenda, np.stack([words, stops], 1).ravel())[::2]
            live = best < _NONE
            words, stops, best = words[live], stops[live], best[live]
            place = best & 0xFFFFFFFF
            gone = after[place]
            parts_[place], parts_[gone] = best >> 32, -1
            agenda[place] = agenda[gone] = _NONE
            after[place] = after[gone]
            before[after[gone]] = place
            left, right = np.concatenate([before[place], place]), np.concatenate([place, after[place]])
            inside = (left < size) & (right < size)
            renew(left[inside], right[inside])
        parts[:] = parts_[:size]

    def _merge_long_word(self, parts: list[int], salts: list[int], below: int) -> list[int]:
        """The same for one word, from a sorted agenda."""
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))

        def candidates(i: int, j: int) -> Iterator[tuple[int, int, int, int]]:
            piece = self._merges.get(parts[i] << _PIECE_BITS | parts[j])
            if piece is not None and not _skipped(salts[i], piece, below):
                yield piece, i, parts[i], parts[j]

        agenda = [c for i in range(len(parts) - 1) for c in candidates(i, i + 1)]
        heapify(agenda)
        while agenda:
            piece, i, left, right = heappop(agenda)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue  # one of the two has been merged otherwise
            parts[i], parts[j] = piece, -1
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                for c in candidates(i, k):
                    heappush(agenda, c)
            if (h := before[i]) >= 0:
                for c in candidates(h, i):
                    heappush(agenda, c)
        return parts

    def decode(self, ids) -> str:
        """The text that was encoded, exactly."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model of this worker process, kept between tasks."""
    return PieceModel(path)


def _path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def segment(
    documents: DataFrame, model: str, dropout: float, seed: int, id_column: str = "doc_id", text_column: str = "text",
    model_folder: str | None = None, decode: bool = False,
) -> DataFrame:
    """Add ``ids``, a sampled segmentation of every whole text.

    A document's id and the seed give its key, so equal texts under other ids
    vary. A null text has null ids, an empty one none. All rows and other columns
    stay; a column named ids is replaced. With ``decode``, the same task decodes
    the ids again and adds the text they give as ``decoded``.
    """
    kind = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))] + [T.StructField("decoded", T.StringType())] * decode)

    @F.arrow_udf(kind)
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pieces = piece_model(_path(model, model_folder))
        for keys, texts in batches:
            # Small slices keep a worker's memory far below the size of a batch.
            for start in range(0, len(texts), _SLICE):
                part = texts.slice(start, _SLICE)
                ids = pieces.encode(part.to_pylist(), dropout, keys.slice(start, _SLICE).to_pylist())
                ends = np.cumsum([0, *(len(row) // 4 for row in ids)], dtype="i4")
                columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "i4")), mask=part.is_null())]
                if decode:
                    columns.append(_decode(pieces, columns[0]))
                yield pa.StructArray.from_arrays(columns, kind.names)

    key = F.xxhash64(F.lit(seed), F.col(id_column))
    # It is deterministic, but Spark would else run it again for each use of ids.
    once = encode.asNondeterministic()
    found = documents.withColumn("_segmented", once(key, F.col(text_column).cast("string")))
    return found.withColumns({name: F.col("_segmented")[name] for name in kind.names}).drop("_segmented")


def _decode(pieces: PieceModel, rows: pa.Array) -> pa.Array:
    return pa.array((None if r.values is None else pieces.decode(r.values.to_numpy().tolist()) for r in rows), pa.string())


def decoded(ids: Column, model: str, model_folder: str | None = None) -> Column:
    """The texts that piece ids stand for; null for null."""
    @F.arrow_udf(T.StringType())
    def decode(rows: pa.Array) -> pa.Array:
        return _decode(piece_model(_path(model, model_folder)), rows)

    return decode(ids)
