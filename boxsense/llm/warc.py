"""Web archives in seekable Zstandard bundles.

Records are grouped into frames of about ``FRAME_BYTES`` that decompress on their
own. Behind the frames stands a seek table in a skippable frame, in the public
seekable format, so any Zstandard tool can read a bundle from front to back. A
Parquet index maps each record to its bundle, its frame and its place in the frame.

Of records with equal payloads of at least ``LEAST_REVISIT`` bytes the one with the
smallest id is a response; the others are revisit records that name it and keep the
length and digest of the full payload in their headers. A null payload is written as
an empty one. Ids must be distinct. An empty table gives an empty index.

A task writes bundles under names of its own and the index lists only those of tasks
that finished, so a lost executor leaves at most unlisted files.
"""

from __future__ import annotations

import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 128 << 20
FRAMES_A_TASK = 32
LEAST_REVISIT = 100

# Constants of the seekable format: the skippable frame's magic number and the footer's.
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame int, offset long, length long"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def record_uri(value: str) -> str:
    """The archive's identifier of a row's id."""
    return f"<urn:record:{value}>"


def build_record(record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: {record_uri(record_id)}",
        f"WARC-Target-URI: {' '.join(url.split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: {record_uri(refers_to)}", f"WARC-Profile: {PROFILE}"] if refers_to else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4 : end + 4 + int(head["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["WARC-Type"] == "revisit"
        plain = lambda uri: uri and uri.removeprefix("<urn:record:").removesuffix(">")
        yield {
            "record_id": plain(head["WARC-Record-ID"]),
            "url": head["WARC-Target-URI"],
            "record_type": head["WARC-Type"],
            "refers_to": plain(head.get("WARC-Refers-To")),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "payload": None if revisit else payload,
        }
        at = end + 8 + len(block)


class BundleWriter:
    """Writes records to one bundle and remembers where each lies."""

    def __init__(self, folder: str):
        self.uri = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.zst")
        files, path = pafs.FileSystem.from_uri(self.uri)
        files.create_dir(posixpath.dirname(path), recursive=True)
        self.file, self.zstd = files.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.waiting, self.size, self.written = [], 0, 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        place = (self.uri, len(self.frames), self.size, len(record))
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        frame = self.zstd.compress(b"".join(self.waiting))
        self.file.write(frame)
        self.frames.append((len(frame), self.size))
        self.written += len(frame)
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, uri: str):
        files, path = pafs.FileSystem.from_uri(uri)
        self.file = files.open_input_file(path)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table in {uri}")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, full in sizes:
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)

    def record(self, frame: int, offset: int, length: int) -> dict:
        """One record by its place in the index."""
        return next(parse_records(self.frame(frame)[offset : offset + length]))


def write_bundles(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Writes every row as a record into bundles under ``folder``; returns the index, which is stored there too."""
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    rows = rows.join(firsts.where("copies > 1").drop("copies"), "digest", "left")
    refers_to = F.when(F.col("id") != F.col("first"), F.col("first")).cast("string")
    rows = rows.select(F.col("id").cast("string"), "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for row in zip(*batch.columns):
                bundle = bundle or BundleWriter(folder)
                record = [x.as_py() for x in row]
                places.append((record[0], *bundle.add(build_record(*record))))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if places:
                types = (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*places), types)], names=["record_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    index = posixpath.join(folder, "index.parquet")
    rows.mapInArrow(write, INDEX).write.parquet(index)
    return pages.sparkSession.read.schema(INDEX).parquet(index)


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the bundles that an index lists, a frame at a time."""
    frames = index.select("bundle", "frame").distinct()
    frames = frames.repartition(frames.count() // FRAMES_A_TASK + 1, "bundle", F.floor(F.col("frame") / FRAMES_A_TASK))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, frame in sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if not opened or opened[0] != bundle:
                    opened[:] = bundle, BundleReader(bundle)
                yield pa.RecordBatch.from_pylist(list(parse_records(opened[1].frame(frame))), schema=schema)

    opened: list = []
    text, number = pa.string(), pa.int64()
    schema = pa.schema(dict(record_id=text, url=text, record_type=text, refers_to=text, payload_bytes=number, payload_digest=text, payload=pa.binary()))
    return frames.mapInArrow(read, RECORDS)


def archive_folder(root: str) -> str:
    """``root`` as a URI that Python on every executor can open."""
    return root if "://" in root else "file://" + root.removeprefix("file:")
