"""Write pages to WARC 1.1 archives and read records from arbitrary WARC files.

I/O goes through Spark's built-in writer and reader, so any Hadoop file system is supported and
task retries do not produce duplicate output.
"""

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    md5,
    regexp_extract_all,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from footfall.functions.text import null_if_empty
from footfall.llm.words import batch_slices
from footfall.operators.joins import lookup_join
from footfall.storage import files
from footfall.storage.scratch import materialize, work_folder

MIN_REVISIT_BYTES = 1000
MAX_BROADCAST_PAYLOADS = 500_000

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_TARGET = re.compile(r"(?:[^/]*://([^/?#]*))?([^#]*)")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_BATCH_BYTES = 4 << 20


def _record_id(key: str, record_index: int) -> str:
    """Build a version 8 (custom) UUID from a capture's key and the record's index within it."""
    return f"<urn:uuid:{key[:8]}-{key[8:12]}-8{key[12:15]}-8{key[15:18]}-{key[18:29]}{record_index}>"


def _encode_record(kind: str, record_id: str, fields: dict, block: bytes) -> bytes:
    """Encode one WARC record as a separate gzip member."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, **fields}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level=1, wbits=31
    )


def _encode_capture(page: dict, date: str) -> bytes:
    """Encode a page's request, response (or revisit) and metadata records."""
    url = quote(page["url"] or b"about:blank", safe=punctuation)
    host, target = _HOST_AND_TARGET.match(url).groups("")
    request_id, response_id, metadata_id = (
        _record_id(page["key"], index) for index in range(3)
    )
    common_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    linked_headers = {**common_headers, "WARC-Concurrent-To": response_id}

    request_block = (
        f"GET /{target.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    request_headers = {
        **linked_headers,
        "Content-Type": "application/http; msgtype=request",
    }
    response_block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    ).encode() + page["payload"]
    response_headers = {
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    metadata = {"page-id": page["page_id"], "payload-length": page["size"]}
    if original := page["original"]:
        response_headers["WARC-Profile"] = _REVISIT_PROFILE
        response_headers["WARC-Refers-To"] = _record_id(original["key"], 1)
        metadata["refers-to-page-id"] = original["page_id"]
    metadata_text = "".join(
        f"{name}: {value}\r\n" for name, value in metadata.items() if value is not None
    )
    metadata_headers = {**linked_headers, "Content-Type": "application/warc-fields"}
    return (
        _encode_record("request", request_id, request_headers, request_block)
        + _encode_record(
            "revisit" if original else "response",
            response_id,
            response_headers,
            response_block,
        )
        + _encode_record(
            "metadata", metadata_id, metadata_headers, metadata_text.encode()
        )
    )


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the final zero byte, which the text writer restores as its mandatory line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is 0 below
    16 MB. If that byte is nonzero, an empty member is appended first.
    """
    return (members + zlib.compress(b"", wbits=31) if members[-1] else members)[:-1]


def _deduplicate_payloads(
    pages: DataFrame, min_revisit_bytes: int, scratch_dir: str
) -> DataFrame:
    """Return all pages, replacing each revisit's payload with a reference to its `original`."""
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select("page_id", col("url").cast("binary"), payload)
    pages = pages.withColumns({"digest": sha1("payload"), "size": length("payload")})
    pages = pages.withColumn(
        "key", md5(concat_ws(" ", "page_id", "digest", F.hex("url")))
    )
    duplicates = pages.select("digest", struct("page_id", "key").alias("page")).groupBy(
        "digest"
    )
    duplicates = duplicates.agg(
        count("*").alias("count"), F.max("page").alias("original")
    )
    duplicates = materialize(duplicates.filter("count > 1"), scratch_dir)
    if duplicates.count() <= MAX_BROADCAST_PAYLOADS:
        pages = pages.join(broadcast(duplicates), "digest", "left")
    else:
        pages = lookup_join(pages, duplicates, ["digest"], duplicates, how="left")
    is_revisit = (col("size") >= min_revisit_bytes) & (
        col("original.key") != col("key")
    )
    return pages.drop("count").withColumns(
        {
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
            "original": when(is_revisit, col("original")),
        }
    )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    pages_per_file: int = 20_000,
) -> None:
    """Write rows of `page_id`, `url` and `html` as `.warc.gz` files in a new directory.

    Each page produces a request, a response and a metadata record with its ID. Identical payloads
    of at least `min_revisit_bytes` are deduplicated: the page with the largest ID keeps the
    response and the others get revisit records. A hash of the URL breaks ties.

    Null `html` is treated as empty, a null or empty URL becomes `about:blank`, and a null ID is
    omitted from the metadata and ranks last. Duplicate rows produce identical record IDs and count
    as one capture. The directory is published atomically.
    """
    spark = pages.sparkSession
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(batch["payload"], _BATCH_BYTES):
                captures = (
                    _encode_capture(page, date) for page in batch[row_slice].to_pylist()
                )
                yield pa.record_batch(
                    {"value": list(map(_strip_trailing_zero, captures))}
                )

    with files.publishing(spark, path) as staging_dir, work_folder(
        spark
    ) as scratch_dir:
        pages = _deduplicate_payloads(pages, min_revisit_bytes, scratch_dir)
        writer = (
            pages.mapInArrow(encode_batches, "value binary")
            .selectExpr("string(value)")
            .write
        )
        writer.option("maxRecordsPerFile", pages_per_file).text(
            staging_dir, "none", lineSep="\0"
        )
        for name in files.list_folder(spark, staging_dir):
            if name.endswith(".txt"):
                archive_path = f"{staging_dir}/{name.removesuffix('.txt')}.warc.gz"
                files.rename(spark, f"{staging_dir}/{name}", archive_path)


def _iter_records(content: bytes) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield each record's WARC header, HTTP header and payload, decompressing incrementally."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        lines = []
        while line.strip():
            lines.append(line)
            line = stream.readline()
        if not lines:
            continue
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError("a record has no WARC header")
        if len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
            raise ValueError("the last record is cut off")
        http, _, payload = block.partition(_BLANK_LINE)
        yield (
            (header, http, payload)
            if _HTTP_CONTENT_TYPE.search(header)
            else (header, b"", block)
        )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(zip(*rows)), names=["file", "warc", "http", "payload"]
        )

    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for record in _iter_records(content.as_py()):
                    rows.append((path, *record))
                    buffered_bytes += sum(map(len, record))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
            except (EOFError, OSError, ValueError, zlib.error) as error:
                raise ValueError(f"{path} is not a sound WARC file: {error}") from error
    if rows:
        yield to_record_batch(rows)


def header_values(header: Column, name: str) -> Column:
    """Extract all values of a field from `Name: value` lines. The name is case-insensitive."""
    return regexp_extract_all(header, lit(rf"(?imd)^{name}:[ \t]*([^\r\n]*)"), 1)


def header_value(header: Column, name: str) -> Column:
    """Return the first value of a header field, or null if it is missing."""
    return get(header_values(header, name), 0)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record. Corrupt files raise an error.

    The columns are `record_id`, `record_type`, `concurrent_to`, `target_uri`, `payload_digest`,
    `refers_to`, `file`, `warc_header`, `http_header` and `payload`. Each task holds the raw bytes
    of its file in memory, and files are limited to 2 GB.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    records = archives.mapInArrow(
        _decode_batches, "file string, warc binary, http binary, payload binary"
    )
    warc, http = (
        make_valid_utf8(col(name).cast("string")) for name in ("warc", "http")
    )
    return records.select(
        header_value(warc, "WARC-Record-ID").alias("record_id"),
        header_value(warc, "WARC-Type").alias("record_type"),
        header_values(warc, "WARC-Concurrent-To").alias("concurrent_to"),
        header_value(warc, "WARC-Target-URI").alias("target_uri"),
        header_value(warc, "WARC-Payload-Digest").alias("payload_digest"),
        header_value(warc, "WARC-Refers-To").alias("refers_to"),
        "file",
        warc.alias("warc_header"),
        null_if_empty(http).alias("http_header"),
        "payload",
    )


def sha1_hex(digest: Column) -> Column:
    """Convert a WARC digest of the form `sha1:<base32>` to unprefixed lowercase hex."""
    digits = translate(
        substring(digest, 6, 32),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    )
    groups = (conv(substring(digits, start, 8), 32, 16) for start in range(1, 32, 8))
    return lower(concat(*(lpad(group, 10, "0") for group in groups)))
