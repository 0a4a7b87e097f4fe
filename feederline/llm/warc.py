"""Web archives compressed with Zstandard: one frame per record behind a dictionary frame.

An archive starts with a skippable frame that holds the dictionary; every record is a frame of its
own, so records can be read singly. Pages with equal payloads are stored once, as the response with
the largest page id; the others are revisit records that name it and keep its HTTP headers.

Archives lie in the shared work folder and are written and read as streams by the tasks.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.llm.stored import stored
from feederline.sources.storage import new_run_folder

DICTIONARY_MAGIC = 0x184D2A5D
ARCHIVE_BYTES = 64 << 20
MAX_READERS = 20_000
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
_CHUNK = 128 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = 1 << 64


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NO_ID if page_id is None else page_id % _NO_ID)}>"


def _page_id(record_id: str) -> int | None:
    number = uuid.UUID(record_id.strip("<>")).int
    return None if number == _NO_ID else number - _NO_ID * (number >= _NO_ID // 2)


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record when ``refers_to`` names the page that has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_record_id(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url:
        lines.append(f"WARC-Target-URI: {''.join(url.split())}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().split(":", 1) for line in lines)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_record(record: bytes) -> dict:
    """The page a record stands for; raises ValueError when headers, lengths or digest don't agree."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not version.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    headers = _headers(lines)
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {headers['warc-record-id']}: content length {length} does not match")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http.split(b"\r\n")[1:])["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"record {headers['warc-record-id']}: payload does not match its length or digest")
    refers = headers.get("warc-refers-to")
    return {"page_id": _page_id(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest, "record_type": headers["warc-type"],
            "refers_to": refers and _page_id(refers), "payload": payload if refers is None else None}


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary trained on the archive's first records, or an empty one when they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


class _Archive:
    """One archive that is being written."""

    def __init__(self, system: fs.FileSystem, path: str, sample: list[bytes]):
        self.path, self.records, self.bytes = path, 0, 0
        self._out = system.open_output_stream(path)
        dictionary = _dictionary(sample)
        self._out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
        self._zstd = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def add(self, record: bytes) -> None:
        frame = self._zstd.compress(record)
        self._out.write(frame)
        self.records += 1
        self.bytes += len(frame)

    def close(self) -> tuple[str, int]:
        self._out.close()
        return self.path, self.records


def _write_archives(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)

        def start(sample):  # a task that runs again writes new files; those of the lost one are never listed
            return _Archive(system, f"{root}/{uuid.uuid4().hex}.warc.zst", sample)

        archive, waiting, size = None, [], 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                record = build_record(row["page_id"], row["url"], row["payload"] or b"", row["refers_to"])
                if archive is None:
                    waiting.append(record)
                    size += len(record)
                    if size < SAMPLE_BYTES:
                        continue
                    archive = start(waiting)
                    for record in waiting:
                        archive.add(record)
                    waiting, size = [], 0
                else:
                    archive.add(record)
                if archive.bytes >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
            yield _paths(done)
        if waiting:
            archive = start(waiting)
            for record in waiting:
                archive.add(record)
        if archive:
            yield _paths([archive.close()])

    return write


def _paths(done: list[tuple[str, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": pa.array([p for p, _ in done], pa.string()),
                                       "records": pa.array([n for _, n in done], pa.int64())})


def read_frames(stream) -> Iterator[bytes]:
    """The records of an archive, one decompressed frame at a time."""
    magic, length = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive has no leading dictionary frame")
    dictionary = stream.read(length)
    if len(dictionary) != length:
        raise ValueError("the dictionary frame is cut off")
    zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    data = stream.read(_CHUNK)
    while data:
        frame, parts = zstd.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(_CHUNK)
        yield b"".join(parts)
        data = data or stream.read(_CHUNK)


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])


def _read_archives(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, records in zip(*(column.to_pylist() for column in batch.columns)):
                rows, size, count = [], 0, 0
                with system.open_input_stream(path) as stream:
                    for record in read_frames(stream):
                        rows.append(parse_record(record))
                        size += len(record)
                        count += 1
                        if size > SAMPLE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                            rows, size = [], 0
                if count != records:
                    raise ValueError(f"{path} has {count} records instead of {records}")
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return read


def _uri(folder: str) -> str:
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page into archives under ``folder``; returns their paths and record counts.

    Of pages with equal payloads of at least ``revisit_bytes`` the one with the largest id is stored
    whole. A null html is an empty payload, a page without id never refers or is referred to, and rows
    that repeat the largest id are all stored whole. Other columns are not read.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.encode(F.coalesce(html_column, F.lit("")), "UTF-8").alias("payload"))
    digests = stored(rows.where("page_id is not null").select("page_id", F.sha1("payload").alias("digest"),
                                                              F.octet_length("payload").alias("size")), "page-digests")
    same = digests.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = digests.join(same, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    records = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "payload", "refers_to")
    return stored(records.mapInArrow(_write_archives(_uri(folder)), "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """A row per record of the archives that ``write_archives`` listed; a revisit has no payload.

    The list is short and each archive long, so the number of tasks is set here: left to itself, Spark
    would join the few bytes of the list into one task.
    """
    tasks = min(MAX_READERS, max(1, archives.count()))
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")
    return archives.repartition(tasks).mapInArrow(_read_archives(_uri(folder)), schema)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the cluster's shared work folder."""
    return new_run_folder(spark, "warc")
