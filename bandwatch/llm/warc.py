"""Build, read and write WARC 1.1 records as DataFrame rows.

A record is stored in three binary columns: the raw `warc_header` and `http_header`, each with its
trailing blank line, and the `payload`. Concatenating them gives the record, so nothing is ever
reformatted. File I/O uses Spark's built-in data sources, so any storage that Spark supports works.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    transform,
    translate,
)

from bandwatch.llm.batches import (
    MAX_CHUNK_BYTES,
    Columns,
    rows_to_columns,
    flat_map_batches,
    map_batches,
)
from bandwatch.sources.files import FileSystemClient
from bandwatch.workspace import eager_shuffle_cleanup

RECORD_COLUMNS = ("warc_header", "http_header", "payload")
PAGE_ID_HEADER = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def build_response_records(
    pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record for each (`page_id`, `url`, `html`) row, ignoring other columns.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Whitespace in a URL is
    percent-encoded, a null URL becomes `about:blank`, and a null id is omitted. Identical rows give
    identical records, empty input gives empty output, and pages are never truncated.
    """
    url = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    captures = pages.select(
        "page_id",
        url.alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    captures = captures.withColumns(
        {
            "sha1": base32_sha1("payload"),
            "http_header": _build_header("HTTP/1.1 200 OK", http_fields),
        }
    )
    record_key = concat_ws(" ", "page_id", "url", "sha1", lit(captured_at))
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _name_based_uuid(record_key),
        "WARC-Date": captured_at,
        "WARC-Target-URI": col("url"),
        PAGE_ID_HEADER: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length("http_header") + length("payload"),
    }
    return captures.withColumn("warc_header", _build_header("WARC/1.1", fields)).select(
        *RECORD_COLUMNS
    )


def field(name: str, header: Column | str = "warc_header") -> Column:
    """Extract the value of the first `name` header field (case-insensitive), or null if absent."""
    text = (col(header) if isinstance(header, str) else header).cast("string")
    return nullif(
        regexp_extract(text, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def base32_sha1(payload: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase Base32. Every ten hex digits map to eight characters."""
    digits = transform(
        regexp_extract_all(sha1(payload), lit(".{10}"), 0),
        lambda group: lpad(conv(group, 16, 32), 8, "0"),
    )
    return translate(
        concat_ws("", digits),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def build_revisit_header(original_header: Column, uuid: Column) -> Column:
    """Rewrite `warc_header` as a revisit header referring to the record with `original_header`."""
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": format_string("<urn:uuid:%s>", uuid),
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": field("WARC-Record-ID", original_header),
        "WARC-Refers-To-Target-URI": field("WARC-Target-URI", original_header),
        "WARC-Refers-To-Date": field("WARC-Date", original_header),
        "Content-Length": length("http_header"),
    }
    stale_line_pattern = (
        rf"(?i)\A[^\n]*\n|(?<=\n)(?:{'|'.join(fields)}|WARC-Block-Digest):[^\n]*\n"
    )
    remaining_lines = regexp_replace(
        col("warc_header").cast("string"), stale_line_pattern, ""
    )
    return concat(_format_header_lines("WARC/1.1", fields), remaining_lines).cast(
        "binary"
    )


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 50_000
) -> None:
    """Write `records` to `*.warc.gz` files in a new `output_dir`, one gzip member per record.

    Uses Spark's text sink so that output from failed tasks is never visible. The sink appends a
    line separator to every row, which here supplies the gzip member's trailing zero byte.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = zlib.compress(record + _DOUBLE_CRLF, level=3, wbits=31)
        # At 16 MiB and above the last byte is nonzero, so append an empty member, which ends in
        # zero and adds no content.
        return (
            compressed + zlib.compress(b"", wbits=31) if compressed[-1] else compressed
        )[:-1]

    parts = (coalesce(name, lit(b"")) for name in RECORD_COLUMNS)
    members = map_batches(
        records.select(concat(*parts).alias("record")),
        lambda batch: [list(map(compress_record, batch["record"].to_pylist()))],
        "member BINARY",
    )
    writer = members.selectExpr("string(member)").write.options(
        maxRecordsPerFile=records_per_file
    )
    with eager_shuffle_cleanup(records.sparkSession):
        writer.text(output_dir, compression="none", lineSep="\0")
    fs = FileSystemClient(records.sparkSession)
    for name in fs.names(output_dir):
        fs.rename(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the `*.warc` and `*.warc.gz` files under `path`. Fails on corrupt files.

    Each task holds one raw file in memory and decodes it one record at a time.
    """

    def parse_files(batch: pa.RecordBatch) -> Iterator[Columns]:
        for name, content in zip(batch["path"].to_pylist(), batch["content"]):
            records, buffered_bytes = [], 0
            for record in _parse_records(name, content.as_buffer()):
                records.append(record)
                buffered_bytes += sum(map(len, record))
                if buffered_bytes >= MAX_CHUNK_BYTES:
                    yield rows_to_columns(records, 3)
                    records, buffered_bytes = [], 0
            yield rows_to_columns(records, 3)

    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(path, "binaryFile")
    schema = ", ".join(f"{name} BINARY" for name in RECORD_COLUMNS)
    return flat_map_batches(files.select("path", "content"), parse_files, schema)


def _parse_records(
    name: str, content: pa.Buffer
) -> Iterator[tuple[bytes, bytes, bytes]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if name.endswith(".gz"):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        lines = [line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            header.startswith(b"WARC/")
            and length_match
            and stream.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF
        ):
            raise ValueError(
                f"{name} has a damaged record that starts with {header[:80]!r}"
            )
        has_http = _HTTP_CONTENT_TYPE_PATTERN.search(header) and _DOUBLE_CRLF in block
        payload_offset = (
            block.index(_DOUBLE_CRLF) + len(_DOUBLE_CRLF) if has_http else 0
        )
        yield header, block[:payload_offset], block[payload_offset:]


def _format_header_lines(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format `start_line` followed by one line per non-null field."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit(""))


def _build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    return concat(_format_header_lines(start_line, fields), lit("\r\n")).cast("binary")


def _name_based_uuid(name: Column) -> Column:
    """Derive a deterministic record id from `name`, formatted as a version 3 UUID."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
