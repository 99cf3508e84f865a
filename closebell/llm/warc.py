"""Write web pages to WARC files and read WARC files, tolerating corrupt records."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.batches import SLICE_BYTES, slices
from closebell.sources import files
from closebell.sources.workspace import materialize

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
RECORD_END = b"\r\n\r\n"
INFLATE_CHUNK_BYTES = 1 << 14
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, archive_bytes: int = 1 << 26
) -> DataFrame:
    """Write each ``url`` and ``html`` as a compressed record and return one row per ``archive`` file.

    The folder must be new or empty. Files roll over after reaching ``archive_bytes``, so a page is
    never split. Task retries are idempotent. Duplicate rows are written as separate records. Null
    HTML becomes an empty payload, null URLs are omitted, and control characters and spaces in URLs
    are percent-encoded. Other columns are ignored. Empty input produces no files.
    """
    if files.list_dir(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    normalized_df = pages.selectExpr(
        "make_valid_utf8(url) AS url", "binary(html) AS html"
    )
    stamp = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_partition,
        files.qualify_path(pages.sparkSession, folder),
        stamp,
        archive_bytes,
    )
    sorted_df = normalized_df.sortWithinPartitions(F.xxhash64("url", "html"), "url")
    return materialize(
        sorted_df.mapInArrow(write, "archive string, records long, bytes long")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read WARC files recursively, returning each file's relative path (``archive``) and ``content``."""
    if not files.exists(spark, folder):
        return spark.range(0).selectExpr("'' AS archive", "binary('') AS content")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
    relative_path_start = len(files.qualify_path(spark, folder)) + 2
    return files_df.selectExpr(
        f"substr(path, {relative_path_start}) AS archive", "content"
    )


def read_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse uncompressed or per-record gzipped archives into rows matching ``RECORD_SCHEMA``.

    ``offset``, ``length`` and ``sha256`` describe the stored bytes, and an archive's rows cover the
    entire file. Bytes that are malformed or fail a checksum produce one row with ``intact`` set to
    false, extending to the next valid record. Empty or null archives produce no rows. Each task
    holds one archive in memory at a time, or a few small ones.
    """
    schema = (
        "archive string, offset long, length long, sha256 binary, intact boolean, "
        "record_id string, url string, payload binary"
    )
    return archives.select("archive", "content").mapInArrow(
        partial(_read_partition, payloads), schema
    )


def write_file_atomically(folder: str, name: str, content: bytes) -> None:
    """Write a file atomically from within a task. ``folder`` must be a URI."""
    file_system, path = FileSystem.from_uri(quote(f"{folder}/{name}", safe="/:@"))
    parent = path.rpartition("/")[0]
    file_system.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def _write_partition(
    folder: str, stamp: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    pages = chain.from_iterable(batch.to_pylist() for batch in slices(batches))
    records = (
        _serialize_record(f"{partition_id} {index}", stamp, **page)
        for index, page in enumerate(pages)
    )
    for file_index, members in enumerate(_batch_by_size(records, len, archive_bytes)):
        name = f"pages-{partition_id:06}-{file_index:04}.warc.gz"
        content = b"".join(members)
        write_file_atomically(folder, name, content)
        file_stats = {"archive": name, "records": len(members), "bytes": len(content)}
        yield pa.RecordBatch.from_pylist([file_stats])


def _serialize_record(
    place: str, stamp: str, url: str | None, html: bytes | None
) -> bytes:
    block = html or b""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{place} {stamp} {digest}').urn}>",
        "WARC-Date": stamp,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    record = f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END
    return zlib.compress(record, zlib.Z_BEST_SPEED, GZIP_WBITS)


def _batch_by_size(items: Iterable, size_fn: Callable, limit: int) -> Iterator[list]:
    """Group consecutive items into batches, flushing when the total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _read_partition(
    payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
            data = memoryview(content.as_buffer() or b"").cast("B")
            overrides = (
                {"archive": name} if payloads else {"archive": name, "payload": None}
            )
            records = (record | overrides for record in _split_records(data))
            for chunk in _batch_by_size(
                records, lambda record: record["length"], SLICE_BYTES
            ):
                yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)


def _split_records(data: memoryview) -> Iterator[dict]:
    def build_span_metadata(start: int, end: int, intact: bool) -> dict:
        digest = hashlib.sha256(data[start:end]).digest()
        return {
            "offset": start,
            "length": end - start,
            "sha256": digest,
            "intact": intact,
        }

    last_end = search_pos = 0
    while match := RECORD_START.search(data, search_pos):
        start = match.start()
        try:
            length, record = _parse_record(data[start:])
        except (ValueError, zlib.error):
            search_pos = start + 1
            continue
        if last_end < start:
            yield build_span_metadata(last_end, start, False)
        yield build_span_metadata(start, start + length, True) | record
        last_end = search_pos = start + length
    if last_end < len(data):
        yield build_span_metadata(last_end, len(data), False)


def _parse_record(data: memoryview) -> tuple[int, dict]:
    """Parse the record at the start of ``data`` and return its stored length and fields."""
    if data[: len(GZIP_MAGIC)] == GZIP_MAGIC:
        length, member = _inflate(data)
        record_length, record = _parse_uncompressed_record(memoryview(member))
        if record_length < len(member):
            raise ValueError("A gzip member holds more than one record")
        return length, record
    return _parse_uncompressed_record(data)


def _inflate(data: memoryview) -> tuple[int, bytes]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = []
    for start in count(0, INFLATE_CHUNK_BYTES):
        chunk = data[start : start + INFLATE_CHUNK_BYTES]
        if not chunk:
            raise ValueError("A gzip member is cut off")
        parts.append(decompressor.decompress(chunk))
        if decompressor.eof:
            return start + len(chunk) - len(decompressor.unused_data), b"".join(parts)


def _parse_uncompressed_record(data: memoryview) -> tuple[int, dict]:
    header = HEADER.match(data)
    if not header:
        raise ValueError("A record has no header")
    lines = (
        line.partition(":") for line in header[1].decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    end = header.end() + int(fields.get("content-length", ""))
    if end < header.end() or data[end : end + len(RECORD_END)] != RECORD_END:
        raise ValueError("A record does not end where its length says")
    block = data[header.end() : end]
    digest_match = re.fullmatch(
        "sha256:([0-9a-f]{64})", fields.get("warc-block-digest", "")
    )
    if digest_match and digest_match[1] != hashlib.sha256(block).hexdigest():
        raise ValueError("A record does not have the digest that it states")
    return end + len(RECORD_END), {
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "payload": bytes(block),
    }
