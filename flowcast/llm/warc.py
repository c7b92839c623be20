"""Read and write WARC 1.1 archives with one gzip member per record.

The reader is splittable. Each task scans its byte range for the gzip magic bytes, validates each candidate by
decoding its headers, and reads the records that start inside the range, even if they extend past its end.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowcast.operators.joins import lookup_join
from flowcast.operators.shipping import register_pickle_by_value
from flowcast.sources import folders
from flowcast.sources.task_files import resolve_filesystem, whole_file

register_pickle_by_value(__name__)

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DAMAGED = "damaged"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "warc_headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20
_TYPICAL_HEADER_BYTES = 1 << 10
_COMPRESSION_LEVEL = 4


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row to a new directory, and return ``file``, ``records`` and ``bytes`` per archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ID becomes a
    response record and the others become revisit records. The ``Page-ID`` and ``Refers-To-Page-ID`` headers hold
    the IDs. Rows that tie for the smallest ID are all responses, and a row with a null ID is never a revisit target.
    Null payloads are written as empty, null URLs as ``about:blank``, and URL control characters are percent-encoded.

    Each task writes to a hidden file and renames it on completion, so retries do not create duplicates.
    """
    spark = pages.sparkSession
    folders.create_dir(spark, folder)
    hashed_pages = pages.select(
        col(id_column).alias("id"),
        make_valid_utf8(coalesce(col(url_column), lit("about:blank"))).alias("url"),
        coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "bytes": length("payload")})
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with folders.scratch_tables(spark) as checkpoint:
        originals = checkpoint(
            hashed_pages.where(
                (col("bytes") >= min_revisit_bytes) & col("id").isNotNull()
            )
            .groupBy("digest")
            .agg(F.min("id").alias("original"), count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
            col("id")
        )
        records = lookup_join(hashed_pages, originals, ["digest"], "id", "left").select(
            col("id").cast("string"),
            "url",
            "digest",
            "bytes",
            when(is_revisit, col("original").cast("string")).alias("original"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        write_partition = partial(
            _write_archive, folders.qualify_path(spark, folder), date
        )
        return folders.materialize(
            records.mapInArrow(write_partition, "file string, records long, bytes long")
        )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all ``*.warc.gz`` files under a path as ``RECORD_SCHEMA`` rows, in splits of ``range_bytes``.

    ``offset`` is the start of the record's gzip member, and header names are lowercased. ``payload`` is the raw
    body for HTTP messages, and the record's entire block otherwise. Each corrupt section produces one row of
    type ``damaged``, and reading resumes after it. The output does not depend on the split boundaries.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    start_offsets = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges = files.where(col("length") > 0).select("path", start_offsets.alias("start"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        total_bytes // max(range_bytes, _READ_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return ranges.repartition(num_tasks).mapInArrow(
        partial(_read_ranges, range_bytes), from_arrow_schema(RECORD_SCHEMA)
    )


class ArchiveReader:
    """Reads records from any byte range of a seekable archive."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield the records assigned to a byte range.

        These are the records that start in the range, plus any directly following records that are too
        close to a subsequent corrupt section for the next range to confirm them.
        """
        offset = self._first_confirmed(start, end) if start else 0
        while offset < self._size and (offset < end or not self._is_confirmed(offset)):
            member_records, next_offset = self._member(offset)
            for record in member_records or [{"record_type": DAMAGED}]:
                yield record | {"offset": offset}
            offset = (
                next_offset
                if member_records
                else self._first_confirmed(offset + 1, end)
            )

    def _first_confirmed(self, start: int, end: int) -> int:
        """Return the offset of the first confirmed gzip member in a range, or the file size if there is none."""
        for chunk_start in range(start, min(end, self._size), _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            for candidate in re.finditer(_GZIP_MAGIC, chunk):
                if self._is_confirmed(chunk_start + candidate.start()):
                    return chunk_start + candidate.start()
        return self._size

    def _is_confirmed(self, offset: int) -> bool:
        """Check whether consecutive valid members from ``offset`` reach EOF or exceed the maximum stored block size.

        A payload may itself be an archive, which deflate copies verbatim into stored blocks. Its nested members
        decode like top-level ones, but their sequence breaks at the end of the enclosing block.
        """
        target_offset = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset:
            member_records, offset = self._member(offset)
            if not member_records:
                return False
        return True

    def _member(self, offset: int) -> tuple[list[dict], int]:
        """Decode the gzip member at ``offset`` and return its records (empty if invalid) and end offset."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = bytearray()
        try:
            while (
                not decompressor.eof
                and offset < self._size
                and b"WARC/".startswith(content[:5])
            ):
                chunk = self._read(offset, _INFLATE_BYTES)
                content += decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)
            return (
                list(_parse_records(bytes(content))) if decompressor.eof else []
            ), offset
        except (zlib.error, ValueError):
            return [], offset

    def _read(self, offset: int, size: int) -> bytes:
        if offset < self._window_start or min(
            offset + size, self._size
        ) > self._window_start + len(self._window):
            self._window, self._window_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + size
        ]


def _parse_records(content: bytes) -> Iterator[dict]:
    position = 0
    while position < len(content):
        start = content.index(_BLANK_LINE, position) + len(_BLANK_LINE)
        headers = _parse_headers(content[position:start])
        end = start + int(headers.get("content-length", ""))
        if not (
            content.startswith(b"WARC/", position)
            and "warc-type" in headers
            and start <= end <= len(content)
        ):
            raise ValueError("not a WARC record")
        raw_http_headers = b""
        payload = content[start:end]
        if headers.get("content-type", "").startswith("application/http"):
            raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
        yield {
            "record_type": headers["warc-type"],
            "url": headers.get("warc-target-uri"),
            "warc_headers": headers,
            "http_headers": _parse_headers(raw_http_headers),
            "payload": payload,
        }
        position = end + len(_BLANK_LINE)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the headers after the start line, joining folded lines. Duplicate headers keep the last value."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def _read_ranges(
    range_bytes: int, ranges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in ranges):
        file_system, path = resolve_filesystem(byte_range["path"])
        with file_system.open_input_file(path) as file:
            for record in ArchiveReader(file).records(
                byte_range["start"], byte_range["start"] + range_bytes
            ):
                buffer.append(record | {"file": byte_range["path"]})
                buffered_bytes += (
                    len(record.get("payload", b"")) + _TYPICAL_HEADER_BYTES
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _write_archive(
    folder: str, date: str, pages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in pages
        for start in range(0, len(batch), 64)
        for row in batch.slice(start, 64).to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    file_system, path = resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    with whole_file(file_system, f"{path}/{file_name}") as file:
        for record_count, row in enumerate(chain([first_row], rows), 1):
            file.write(
                gzip.compress(_format_record(row, date), _COMPRESSION_LEVEL, mtime=0)
            )
        file_size = file.tell()
    yield pa.record_batch(
        {
            "file": [f"{folder}/{file_name}"],
            "records": [record_count],
            "bytes": [file_size],
        }
    )


def _format_record(page: dict, date: str) -> bytes:
    def build_record_id(page_id: str | None) -> str:
        name = f"{date} {page['digest']} {page['url'] if page_id is None else page_id}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["bytes"],
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["original"] is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(page["original"]),
            "Refers-To-Page-ID": page["original"],
        }
    return _format_head("WARC/1.1", headers) + block + _BLANK_LINE


def _format_head(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    escaped = (
        (
            line
            if line.isprintable()
            else re.sub(r"[\x00-\x1f\x7f]", lambda m: quote(m[0]), line)
        )
        for line in lines
    )
    return "\r\n".join([start_line, *escaped]).encode() + _BLANK_LINE
