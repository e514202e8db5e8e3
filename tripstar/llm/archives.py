"""Web archives (WARC) in seekable Zstandard bundles.

Records are grouped into independent frames of about a megabyte. The file ends
in a seek table, itself a frame that other readers skip, with the packed and
unpacked size of each frame. An index maps each record to its frame and its
place in the unpacked frame, so one record costs one frame to read.
"""

from __future__ import annotations

import base64
import hashlib
import struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.storage import open_input, open_output, stored, unique_name

FRAME_BYTES = 1 << 20
#: Zstandard's skippable frame and the seekable format's closing mark.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


class BundleWriter:
    """Writes records to one file, holding one frame at a time."""

    def __init__(self, uri: str):
        self._out, self._held, self._size, self._sizes = open_output(uri), [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record. Returns its frame and its offset in that frame."""
        if self._size and self._size + len(record) > FRAME_BYTES:
            self._flush()
        place = len(self._sizes), self._size
        self._held.append(record)
        self._size += len(record)
        return place

    def _flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self._held))
        self._out.write(packed)
        self._sizes.append((len(packed), self._size))
        self._held, self._size = [], 0

    def close(self) -> None:
        if self._size:
            self._flush()
        entries = np.array(self._sizes, "<u4").tobytes()
        footer = struct.pack("<IBI", len(self._sizes), 0, SEEKABLE)
        self._out.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self._out.close()


class Bundle:
    """Reads frames and single records of one file."""

    def __init__(self, uri: str):
        self._file = open_input(uri)
        end = self._file.size()
        frames, _, mark = struct.unpack("<IBI", self._read(end - 9, 9))
        if mark != SEEKABLE:
            raise ValueError(f"no seek table at the end of {uri}")
        self._sizes = np.frombuffer(self._read(end - 9 - 8 * frames, 8 * frames), "<u4").reshape(-1, 2).astype(np.int64)
        self._starts = np.cumsum(self._sizes[:, 0]) - self._sizes[:, 0]

    def __len__(self) -> int:
        return len(self._sizes)

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)

    def frame(self, number: int) -> bytes:
        """One frame, unpacked."""
        packed = self._read(int(self._starts[number]), int(self._sizes[number, 0]))
        return zstandard.ZstdDecompressor().decompressobj().decompress(packed)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        """The record at a place the index names: its headers and its block."""
        return next(read_records(self.frame(frame), offset))


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def read_records(data: bytes, offset: int = 0):
    """The records in unpacked data from an offset on, as headers and block."""
    while offset < len(data):
        body = data.index(b"\r\n\r\n", offset) + 4
        headers = _headers(data[offset : body - 4])
        offset = body + int(headers["Content-Length"])
        yield headers, data[body:offset]
        offset += 4


def _line(value) -> str:
    """A value that may stand in a header: no control characters."""
    return "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in str(value))


def warc_record(page, url: str | None, payload: bytes, refers_to=None) -> bytes:
    """One record. A revisit (``refers_to`` given) has the response's HTTP head,
    which tells the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {DATE}"]
    if url:
        lines.append(f"WARC-Target-URI: {_line(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", min_shared_bytes: int = 1000,
) -> DataFrame:
    """Write all pages into WARC bundles below ``folder``.

    Of pages with equal payloads of at least ``min_shared_bytes`` bytes, the one
    with the largest id is a response and the others revisit it; rows that
    repeat that id are responses too. Others are responses. A null payload is
    empty, a null URL is left out, a null id revisits or is a response without
    being referred to. Returns the index: page (as text), path, frame and
    offset. An empty table gives an empty index.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), payload.alias("payload"))
    large = F.octet_length("payload") >= min_shared_bytes
    digest = F.when(large, F.unhex(F.sha1("payload")))
    shared = rows.where(large).groupBy(digest.alias("digest")).agg(F.max("page").alias("leader"), F.count("*").alias("n")).where("n > 1 and leader is not null")
    leaders = stored(shared.select("digest", "leader"), f"{folder}/leaders")

    def write(batches):
        writer, path = None, f"{folder}/{unique_name(TaskContext.get().partitionId(), '.warc.zst')}"
        for batch in batches:
            pages_, places = [], []
            for page, url, text, leader in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or BundleWriter(path)
                places.append(writer.add(warc_record(page, url, text.encode(), None if leader == page else leader)))
                pages_.append(None if page is None else str(page))
            if places:
                frames, offsets = np.array(places, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(pages_, pa.string()), pa.array([path] * len(places)), pa.array(frames.copy()), pa.array(offsets.copy())], ["page", "path", "frame", "offset"])
        if writer:
            writer.close()

    joined = rows.withColumn("digest", digest).join(leaders, "digest", "left").select("page", "url", "payload", "leader")
    return stored(joined.mapInArrow(write, "page string, path string, frame long, offset long"), f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read whole archives back, one row per record: page and refers_to (as
    text), url, record_type, payload_bytes and payload_digest (SHA-1 in
    hexadecimal) of the full payload, and payload (null for a revisit). The
    digest of a response is taken from its payload, not from its header."""
    schema = T.StructType().add("page", "string").add("url", "string").add("record_type", "string").add("refers_to", "string")
    schema = schema.add("payload_bytes", "long").add("payload_digest", "string").add("payload", "binary")

    def read(batches):
        name = lambda uri: None if uri in (None, "<urn:page:None>") else uri[len("<urn:page:") : -1]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                bundle = Bundle(path)
                for number in range(len(bundle)):
                    rows = []
                    for headers, block in read_records(bundle.frame(number)):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        kind, length = headers["WARC-Type"], int(_headers(head)["Content-Length"])
                        if kind == "response":
                            digest = hashlib.sha1(payload).hexdigest()
                        else:
                            digest, payload = base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex(), None
                        rows.append((name(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), kind, name(headers.get("WARC-Refers-To")), length, digest, payload))
                    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema.names)

    paths = index.select("path").distinct()
    return paths.repartition(max(1, paths.count())).mapInArrow(read, schema)
