"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds the ids of consecutive documents:

    blocks      BLOCK_IDS ids each (the last may hold fewer), packed from the
                lowest bit up, every block starting on a byte
    offsets     the position of each block, unsigned 64-bit
    documents   an Arrow stream of (document id, first id, number of ids)
    footer      positions and counts, fixed size, ending in the magic bytes

A reader loads the footer, then unpacks only the blocks it needs with numpy.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.storage import open_input, open_output, stored, unique_name
from tripstar.llm.tokenizing import text_encoder, tokenizer_path

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 16
_FOOTER = struct.Struct("<QQQQHI8s")


def id_bits(vocabulary: int) -> int:
    """Bits that hold every id below the vocabulary size."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids of fixed width, without gaps, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype("<u4")[:, None] >> np.arange(bits, dtype="<u4")) & 1
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data, as unsigned 32-bit numbers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    spread = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    padded = np.zeros((count, 32), np.uint8)
    padded[:, :bits] = spread.reshape(count, bits)
    return np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes documents' ids to one file, holding one block at a time."""

    def __init__(self, uri: str, vocabulary: int, id_type: pa.DataType):
        self._out, self._bits, self._id_type = open_output(uri), id_bits(vocabulary), id_type
        self._position, self._offsets, self._rest = 0, [], []
        self._waiting = self.ids = 0
        self._keys: list = []
        self._lengths: list[int] = []

    def add(self, key, ids: np.ndarray) -> None:
        self._keys.append(key)
        self._lengths.append(len(ids))
        self._rest.append(ids)
        self._waiting += len(ids)
        self.ids += len(ids)
        if self._waiting >= BLOCK_IDS:
            waiting = np.concatenate(self._rest)
            whole = len(waiting) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._write_block(waiting[at : at + BLOCK_IDS])
            self._rest, self._waiting = [waiting[whole:]], len(waiting) - whole

    def _write_block(self, ids: np.ndarray) -> None:
        self._offsets.append(self._position)
        self._position += self._out.write(pack_ids(ids, self._bits))

    def close(self) -> None:
        if self._waiting:
            self._write_block(np.concatenate(self._rest))
        lengths = np.array(self._lengths, np.int64)
        documents = pa.table({"id": pa.array(self._keys, self._id_type), "start": np.cumsum(lengths) - lengths, "length": lengths})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        offsets_at = self._position
        documents_at = offsets_at + self._out.write(np.array(self._offsets, "<u8").tobytes())
        end = documents_at + self._out.write(sink.getvalue())
        self._out.write(_FOOTER.pack(offsets_at, documents_at, end, self.ids, self._bits, BLOCK_IDS, MAGIC))
        self._out.close()


class TokenFile:
    """Random access to one file of packed ids."""

    def __init__(self, uri: str):
        self._file = open_input(uri)
        size = self._file.size()
        *places, self.n_ids, self._bits, self._block, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, _FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        offsets_at, documents_at, end = places
        self._offsets = np.append(np.frombuffer(self._read(offsets_at, documents_at - offsets_at), "<u8"), offsets_at)
        self.documents = pa.ipc.open_stream(self._read(documents_at, end - documents_at)).read_all()

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, counted through the file."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = start // self._block, (stop - 1) // self._block
        data = self._read(int(self._offsets[first]), int(self._offsets[last + 1] - self._offsets[first]))
        # All blocks but the last are full, and a full block ends on a byte.
        count = min((last + 1) * self._block, self.n_ids) - first * self._block
        return unpack_ids(data, self._bits, count)[start - first * self._block : stop - first * self._block]


    def runs(self, most: int = 1 << 20):
        """All documents in turn, as (documents, ids) of at most ``most`` ids
        together, or of one longer document."""
        ends = np.cumsum(self.documents["length"].to_numpy())
        at = start = 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, start + most, "right")))
            yield self.documents.slice(at, to - at).combine_chunks(), self.ids(start, int(ends[to - 1]))
            at, start = to, int(ends[to - 1])


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int | None = None,
    id_column: str = "doc_id", text_column: str = "text", tokenizer_folder: str | None = None,
) -> DataFrame:
    """Encode all texts into token files below ``folder``, in ascending id order.

    Returns one row per file: part (files in document order), path, n_docs,
    n_ids and first_id, the number of ids in all earlier files. Each document
    gets ``end_id`` appended, if given. A null or empty text has only the end
    id. Null document ids come first; equal ids stay next to each other, in no
    fixed order. An empty table gives no rows. Other columns are ignored.
    """
    def write(batches):
        encoder = text_encoder(tokenizer_path(tokenizer, tokenizer_folder))
        end = np.array([] if end_id is None else [end_id], "<u4").tobytes()
        vocabulary = max(encoder.vocabulary, (end_id or 0) + 1)
        part, writer, n_docs = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if writer is None:
                    path = f"{folder}/{unique_name(part, '.ids')}"
                    writer = TokenFileWriter(path, vocabulary, batch.schema.field(0).type)
                writer.add(doc, np.frombuffer(encoder.encode(text) + end, "<u4"))
                n_docs += 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [writer.ids]})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = stored(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_digests(files: DataFrame, id_type: T.DataType = T.LongType()) -> DataFrame:
    """Read token files back: one row per document with its id, ``start`` (the
    ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids
    as little-endian unsigned 32-bit numbers). ``files`` has the columns that
    ``write_token_files`` returns."""

    def read(batches):
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                source = TokenFile(path)
                for documents, ids in source.runs():
                    starts, lengths = documents["start"].to_numpy(), documents["length"].to_numpy()
                    sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts - starts[0], lengths)]
                    columns = {"doc_id": documents["id"], "start": starts + first, "n_tokens": lengths, "ids_crc32": sums}
                    yield from pa.table(columns).to_batches()

    schema = T.StructType().add("doc_id", id_type).add("start", "long").add("n_tokens", "long").add("ids_crc32", "long")
    return files.select("path", "first_id").repartition(max(1, files.count())).mapInArrow(read, schema)
