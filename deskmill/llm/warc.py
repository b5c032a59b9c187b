"""Build, read and write WARC records as DataFrame rows.

A record has two binary columns, `header` and `payload`. The header holds every byte before the
payload: the WARC fields and, for an HTTP record, the HTTP status line and headers. Concatenated,
the two give the record as stored in a file, excluding the trailing blank lines.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import count
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.arrays import bounded_batches
from deskmill.llm.columns import text_or_empty
from deskmill.sources.storage import HadoopDirectory

BATCH_BYTES = 4 << 20
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
# A gzip member ends with its uncompressed size (little-endian), so below 16 MB its last byte is 0.
_MEMBER_BYTES = (1 << 24) - 1


def sha1_base32(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC digest fields.

    Each group of ten hex digits converts to eight Base32 digits.
    """
    hex_groups = (F.substring(F.sha1(payload), start, 10) for start in range(1, 40, 10))
    digits = F.concat(*(F.lpad(F.conv(group, 16, 32), 8, "0") for group in hex_groups))
    return F.translate(
        digits, "0123456789" + ascii_uppercase[:22], ascii_uppercase + "234567"
    )


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    fields = F.substring_index(header.cast("string"), _BLANK_LINE.decode(), 1)
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all(fields, F.lit(pattern)), 0)


def build_response_records(pages_df: DataFrame, captured_at: str) -> DataFrame:
    """Build a WARC response record from each row of `page_id`, `url` and `html`.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Spaces and control characters
    in the URL are percent-encoded, and a missing URL becomes `about:blank`. The page ID is returned
    as `position` and, unless null, stored in the `Page-ID` field. `captured_at` is an ISO 8601
    timestamp such as 2025-07-01T00:00:00Z.
    """

    def percent_encode(segment: Column) -> Column:
        escaped = F.regexp_replace(F.hex(segment), "..", "%$0")
        return F.when(segment.rlike(r"[\x00-\x20]"), escaped).otherwise(segment)

    url = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank"))
    segments = F.regexp_extract_all(url, F.lit(r"[\x00-\x20]+|[^\x00-\x20]+"), 0)
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages_df.select(
        F.col("page_id").alias("position"),
        F.array_join(F.transform(segments, percent_encode), "").alias("uri"),
        sha1_base32(payload).alias("sha1"),
        payload.alias("payload"),
    )
    id_hash = F.md5(F.concat_ws(" ", F.lit(captured_at), "position", "uri", "sha1"))
    uuid = F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    fields = {
        "WARC-Type": F.lit("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "Page-ID": F.col("position"),
        "Content-Type": F.lit(HTTP_RESPONSE_CONTENT_TYPE),
        "Content-Length": F.length(http_header) + F.length("payload"),
    }
    header = _build_header(F.lit("WARC/1.1"), fields, http_header)
    return hashed_df.select("position", header.alias("header"), "payload")


def build_revisit_header(header: Column, original_header: Column) -> Column:
    """Rewrite a response header as a revisit header that refers to the original record."""
    fields = F.substring_index(header.cast("string"), _BLANK_LINE.decode(), 1)
    http_header = F.substr(header, F.octet_length(fields) + len(_BLANK_LINE) + 1)
    overrides = {
        "WARC-Type": F.lit("revisit"),
        "WARC-Profile": F.lit(IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": get_header_field(original_header, "WARC-Record-ID"),
        "WARC-Refers-To-Target-URI": get_header_field(
            original_header, "WARC-Target-URI"
        ),
        "WARC-Refers-To-Date": get_header_field(original_header, "WARC-Date"),
        "WARC-Block-Digest": F.lit(None),
        "Content-Length": F.length(http_header),
    }
    unchanged_fields = F.regexp_replace(
        fields, rf"(?i)\r\n({'|'.join(overrides)}):[^\r]*", ""
    )
    return _build_header(unchanged_fields, overrides, http_header.cast("string"))


def _build_header(
    prefix: Column, fields: Mapping[str, Column], http_header: Column
) -> Column:
    """Serialize a record header to binary, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", prefix, *lines, F.lit(""), http_header).cast("binary")


def write_warc(
    records_df: DataFrame,
    output_dir: str,
    *,
    records_per_file: int = 10_000,
    level: int = 6,
) -> None:
    """Write records to `.warc.gz` files in a new directory, compressing each record separately.

    Uses Spark's text writer so that files are committed once per task on any file system. The
    line separator it appends to each row supplies the last byte of the gzip member.
    """

    def compress_record(header: bytes | None, payload: bytes | None) -> bytes:
        record = b"".join([header or b"", payload or b"", _BLANK_LINE])
        chunks = (
            record[i : i + _MEMBER_BYTES] for i in range(0, len(record), _MEMBER_BYTES)
        )
        return b"".join(zlib.compress(chunk, level, wbits=31) for chunk in chunks)[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "payload", BATCH_BYTES):
            members = map(
                compress_record,
                batch["header"].to_pylist(),
                batch["payload"].to_pylist(),
            )
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members_df = records_df.select("header", "payload").mapInArrow(
        compress_batches, "member binary"
    )
    writer = members_df.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    HadoopDirectory(records_df.sparkSession, output_dir).change_suffix(
        ".txt", ".warc.gz"
    )


def read_warc(
    spark: SparkSession, path: str, *, report_damage: bool = False
) -> DataFrame:
    """Read records from plain or gzipped WARC files.

    `position` holds the file path and the record's index within that file. A task loads one file's
    raw bytes into memory and decompresses them incrementally.

    By default, a corrupt file fails the read with an error that names the file. With
    `report_damage`, the valid records before the corruption are returned instead, followed by a
    row with a null header and payload and the error message in `damage`.
    """
    position_type = pa.struct({"file": pa.string(), "number": pa.int64()})
    record_type = pa.struct(
        {
            "position": position_type,
            "header": pa.binary(),
            "payload": pa.binary(),
            "damage": pa.string(),
        }
    )

    def parse_file(name: str, content: pa.Buffer) -> Iterator[list[tuple]]:
        rows = []
        buffered_bytes = 0
        record_counter = count()
        try:
            for header, payload in parse_records(content):
                rows.append(((name, next(record_counter)), header, payload, None))
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= BATCH_BYTES:
                    yield rows
                    rows, buffered_bytes = [], 0
        except (ValueError, EOFError, OSError, zlib.error) as error:
            if not report_damage:
                raise ValueError(f"{name} is no sound WARC file: {error}") from error
            rows.append(((name, next(record_counter)), None, None, str(error)))
        yield rows

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                for rows in parse_file(name.as_py(), content.as_buffer()):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "position struct<file:string,number:long>, header binary, payload binary"
    records_df = files_df.mapInArrow(parse_batches, f"{schema}, damage string")
    return records_df if report_damage else records_df.drop("damage")


def parse_records(content: pa.Buffer | bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield `(header, payload)` for each record in the contents of a WARC file."""
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while version_line := stream.readline():
        lines = [version_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        fields = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(fields)
        if not fields.startswith(b"WARC/") or not length_match:
            raise ValueError("a record lacks its version or its length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record doesn't end where its length says")
        has_http_header = (
            _HTTP_CONTENT_TYPE_PATTERN.search(fields) and _BLANK_LINE in block
        )
        payload_offset = (
            block.index(_BLANK_LINE) + len(_BLANK_LINE) if has_http_header else 0
        )
        yield fields + block[:payload_offset], block[payload_offset:]
