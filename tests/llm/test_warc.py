"""WARC tests using synthetic pages, URLs and corrupt files."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from bandwatch.llm import warc
from bandwatch.llm.content_archive import ContentArchive
from tests.llm.corpora import with_conflicting_columns

PAGES = [
    (5, "http://a.example/", "<p>é</p>"),
    (2, "http://b.example/a b\r\nWARC-Type: forged", "<p>é</p>"),
    (2, "http://b.example/a b\r\nWARC-Type: forged", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (7, "http://c.example/", None),
    (8, "http://c.example/", ""),
    (9, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
]
EXTERNAL_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Odd:  \xff kept \r\ncontent-length:7\r\n\r\n"
    b"a\r\n\r\nb\xfe\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: request\r\nContent-Type: application/http\r\n"
    b"Content-Length: 18\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n\r\n"
)


def records(spark, pages):
    pages_df = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    return warc.build_response_records(with_conflicting_columns(pages_df))


@pytest.fixture
def archive(spark, tmp_path) -> ContentArchive:
    return ContentArchive(spark, str(tmp_path / "archive"))


def test_archive_deduplicates_payloads_and_round_trips_records(spark, archive):
    for _ in range(2):
        archive.add(records(spark, PAGES))
    stored_payloads = archive.table("payloads").collect()
    assert len(stored_payloads) == 3
    assert all(
        hashlib.sha256(row.payload).digest() == row.digest for row in stored_payloads
    )
    assert Counter(archive.records().collect()) == Counter(
        records(spark, PAGES * 2).collect()
    )


@pytest.mark.parametrize("min_bytes, responses", [(0, [2, 7, 9]), (1, [2, 7, 8, 9])])
def test_exports_duplicates_as_revisit_records(
    spark, archive, tmp_path, min_bytes, responses
):
    page_id_col = warc.field(warc.PAGE_ID_HEADER).cast("long")
    archive.add(records(spark, PAGES))
    archive.export(str(tmp_path / "out"), page_id_col, min_bytes)
    header_names = (
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Payload-Digest",
    )
    exported_df = warc.read_warc(spark, str(tmp_path / "out"))
    fields_df = exported_df.select(
        page_id_col, "payload", *map(warc.field, header_names)
    )
    rows = fields_df.toDF(
        "page", "payload", "type", "id", "refers_to", "digest"
    ).collect()

    rows_by_id = {row.id: row for row in rows}
    assert len(rows_by_id) == len(PAGES)
    assert sorted(row.page for row in rows if row.type == "response") == responses
    for row in rows:
        payload = rows_by_id[row.refers_to or row.id].payload
        assert (
            row.digest
            == f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        )
        assert row.type == "response" or (row.type, row.payload) == ("revisit", b"")


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    records_df = records(spark, [(1, "u", "x" * 2**24), *PAGES]).coalesce(1)
    warc.write_warc(records_df, str(tmp_path / "out"))
    (path,) = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [
        b"".join(row) + b"\r\n\r\n" for row in records_df.collect()
    ]
    assert warc.read_warc(spark, str(path)).collect() == records_df.collect()


def test_external_warc_round_trips_byte_for_byte(spark, archive, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(EXTERNAL_WARC)
    archive.add(warc.read_warc(spark, str(tmp_path / "foreign.warc")))
    sorted_df = (
        archive.records()
        .coalesce(1)
        .sortWithinPartitions("warc_header", ascending=False)
    )
    warc.write_warc(sorted_df, str(tmp_path / "out"))
    assert [
        gzip.decompress(p.read_bytes()) for p in (tmp_path / "out").glob("*.gz")
    ] == [EXTERNAL_WARC]


def test_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_WARC[:-9])
    with pytest.raises(PySparkException, match="damaged record"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_raises_on_payload_digest_mismatch(spark, archive, tmp_path):
    archive.add(records(spark, []))
    header = {"warc_header": [b"h"], "digest": [hashlib.sha256(b"right").digest()]}
    pq.write_table(pa.table(header), tmp_path / "archive/headers/planted.parquet")
    corrupt_payloads = pa.table({"digest": header["digest"], "payload": [b"wrong"]})
    pq.write_table(corrupt_payloads, tmp_path / "archive/payloads/planted.parquet")
    with pytest.raises(PySparkException, match="no intact payload"):
        archive.records().collect()


def test_handles_empty_input(spark, archive, tmp_path):
    archive.add(records(spark, []))
    archive.export(str(tmp_path / "out"))
    assert warc.read_warc(spark, str(tmp_path / "out")).collect() == []
