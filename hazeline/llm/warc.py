"""Read and write Zstandard-compressed WARC 1.1 archives.

An archive starts with a skippable frame containing a dictionary, followed by one frame per record.
This allows random access by offset while compressing almost as well as a single stream, because
the headers and markup that records share are in the dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.errors import OutputExistsError
from hazeline.llm.frames import (
    SLICE_BYTES,
    arrow_schema,
    slice_batches,
    materialize_table,
)
from hazeline.runtime.folders import join_path, create_marker, exists, qualify_path

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 6

# The dictionary is trained on the leading bytes of at most this many records, sampled by hash.
SAMPLE_RECORDS = 2000
SAMPLE_RECORD_BYTES = 16 << 10
DICTIONARY_BYTES = 110 << 10

# Defined by the WARC specifications.
DICTIONARY_FRAME = "<II"
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC requires a target URI, so this replaces a null or empty URL.
PLACEHOLDER_URL = "about:invalid"

_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_ARCHIVE_SCHEMA = "path string, n_records bigint, n_bytes bigint"
_RECORD_SCHEMA = (
    "path string, record_type string, record_id string, refers_to_record string, page_id bigint, url string, "
    "date string, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder and return (path, n_records, n_bytes) per archive.

    The payload is the UTF-8 encoded html. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest `page_id` is written as a response and the others as
    revisits of it. Each archive is renamed to its final path only when complete, and a retried task
    rewrites the same archive. A `_SUCCESS` marker is written once the folder is complete.

    Null html becomes an empty payload. Characters not allowed in a URI are percent-encoded. A null
    `page_id` sorts first, and ties are broken by the greater URL. Duplicate rows each get a record,
    of the same type. Other columns are ignored. Empty input produces no archives.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise OutputExistsError(f"{folder} is already there")
    folder = qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _build_captures(pages)
    index = materialize_table(
        captures.select(
            "capture",
            "page_id",
            "url",
            "content",
            F.octet_length("payload").alias("size"),
        )
    )
    dictionary = _train_dictionary(captures, index.count(), date)
    records = captures.drop("content").join(
        _find_revisits(index, min_revisit_bytes), "capture", "left"
    )
    if not index.groupBy("capture").count().where("count > 1").isEmpty():
        # Duplicate rows must be in the same partition to be assigned distinct record IDs.
        records = records.repartition("capture")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        path_prefix = f"{folder}/part-{TaskContext.get().partitionId():05d}"
        archive_stats = list(
            _write_files(
                _format_records(rows, date), path_prefix, dictionary, archive_bytes
            )
        )
        yield pa.RecordBatch.from_pylist(archive_stats, archives_schema)

    archives_schema = arrow_schema(_ARCHIVE_SCHEMA)
    archives = materialize_table(
        records.sortWithinPartitions("capture").mapInArrow(
            write_partition, _ARCHIVE_SCHEMA
        )
    )
    create_marker(spark, join_path(folder, "_SUCCESS"))
    return archives


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records of all archives in a folder, streaming each archive in one task.

    A revisit has an empty `payload`; its `refers_to_record` is the `record_id` of the response that
    contains it. `payload_digest` is base32 without the algorithm prefix. A corrupt or truncated
    record fails the read.
    """
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _read_file(path):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + 512
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files.select("path").mapInArrow(read_files, _RECORD_SCHEMA)


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page with its `payload`, the payload hash as `content`, and the row hash as `capture`."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(F.col("page_id").cast("bigint"), "url", payload).toDF(
        "page_id", "url", "payload"
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    return df.withColumn(
        "capture",
        F.unhex(F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)),
    )


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return one (capture, original) row for each capture whose payload is stored by another capture."""
    candidates = index.where(F.col("size") >= min_bytes)
    original = F.max(F.struct("page_id", "url", "capture")).alias("original")
    originals = materialize_table(
        candidates.groupBy("content")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = candidates.join(originals, "content").where(
        "capture <> original.capture"
    )
    # Materialize for accurate size statistics, so Spark can broadcast a small result instead of shuffling payloads.
    return materialize_table(revisits.select("capture", "original").distinct())


def _train_dictionary(captures: DataFrame, n_captures: int, date: str) -> bytes:
    sampled = captures.where(
        F.pmod(F.xxhash64("capture"), F.lit(max(1, n_captures))) < SAMPLE_RECORDS
    )
    truncated = sampled.withColumn(
        "payload", F.substring("payload", 1, SAMPLE_RECORD_BYTES)
    ).distinct()
    rows = [
        row.asDict()
        for row in truncated.orderBy("capture").limit(SAMPLE_RECORDS).collect()
    ]
    samples = list(
        _format_records(
            rows or [{"capture": b"", "page_id": None, "url": None, "payload": b""}],
            date,
        )
    )
    # Training fails with too few samples, so repeat them to get at least 32.
    samples *= -(-32 // len(samples))
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=512, d=8, split_point=1.0, level=COMPRESSION_LEVEL
    ).as_bytes()


def _format_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Serialize rows as WARC records. Rows with the same `capture` must be adjacent."""
    for _, group in groupby(rows, lambda row: row["capture"]):
        for occurrence, row in enumerate(group):
            yield _format_record(row, occurrence, date)


def _format_record(row: dict, occurrence: int, date: str) -> bytes:
    payload = row["payload"]
    original = row.get("original")
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row["capture"], occurrence, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original["capture"], 0, date)
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(capture: bytes, occurrence: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {capture.hex()} {occurrence}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, _URI_PUNCTUATION) if url else PLACEHOLDER_URL


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_files(
    records: Iterator[bytes], path_prefix: str, dictionary: bytes, archive_bytes: int
) -> Iterator[dict]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data=compression_dict, write_checksum=True
    )
    compressed_dictionary = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, write_checksum=True
    ).compress(dictionary)
    dictionary_frame = (
        struct.pack(DICTIONARY_FRAME, DICTIONARY_MAGIC, len(compressed_dictionary))
        + compressed_dictionary
    )
    for file_idx, first_record in enumerate(records):
        path = f"{path_prefix}-{file_idx:04d}{SUFFIX}"
        file_system, fs_path = _resolve_filesystem(path)
        parent, _, name = fs_path.rpartition("/")
        temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}.open"
        file_system.create_dir(parent)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as out:
            n_bytes = out.write(dictionary_frame)
            n_records = 0
            for record in chain([first_record], records):
                n_bytes += out.write(compressor.compress(record))
                n_records += 1
                if n_bytes >= archive_bytes:
                    break
        file_system.move(temp_path, fs_path)
        yield {"path": path, "n_records": n_records, "n_bytes": n_bytes}


def _read_file(path: str) -> Iterator[dict]:
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as source:
        for fields, block in _parse_records(_decompress_frames(source)):
            if fields["warc-type"] not in ("response", "revisit"):
                continue
            payload = block.partition(b"\r\n\r\n")[2]
            algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
            if (
                fields["warc-type"] == "response"
                and algorithm == "sha1"
                and digest != _payload_digest(payload)
            ):
                raise ValueError(f"a payload in {path} does not match its digest")
            yield {
                "path": path,
                "record_type": fields["warc-type"],
                "record_id": fields["warc-record-id"],
                "refers_to_record": fields.get("warc-refers-to"),
                "page_id": (
                    int(fields["warc-page-id"]) if "warc-page-id" in fields else None
                ),
                "url": (
                    None
                    if fields["warc-target-uri"] == PLACEHOLDER_URL
                    else fields["warc-target-uri"]
                ),
                "date": fields["warc-date"],
                "payload_digest": digest or None,
                "payload": payload,
            }


def _decompress_frames(source: BinaryIO) -> Iterator[bytes]:
    """Yield an archive's decompressed content in chunks. Its dictionary may be uncompressed, compressed or absent."""
    magic, length = struct.unpack(
        DICTIONARY_FRAME, source.read(struct.calcsize(DICTIONARY_FRAME))
    )
    dictionary = None
    if magic == DICTIONARY_MAGIC:
        content = source.read(length)
        is_compressed = content.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content) if is_compressed else content
        )
    else:
        source.seek(0)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame = None
    while chunk := source.read(16 << 10):
        while chunk:
            frame = frame or decompressor.decompressobj()
            yield frame.decompress(chunk)
            chunk, frame = (frame.unused_data, None) if frame.eof else (b"", frame)
    if frame:
        raise ValueError("an archive ends in the middle of a frame")


def _parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, with lowercase names, and its content block."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while (header_end := buffer.find(b"\r\n\r\n")) >= 0:
            lines = (
                line.partition(":")
                for line in buffer[:header_end].decode().split("\r\n")[1:]
            )
            fields = {name.lower(): value.strip() for name, _, value in lines}
            block_end = header_end + 4 + int(fields["content-length"])
            if len(buffer) < block_end + 4:
                break
            yield fields, bytes(buffer[header_end + 4 : block_end])
            del buffer[: block_end + 4]
    if buffer:
        raise ValueError("an archive ends in the middle of a record")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
