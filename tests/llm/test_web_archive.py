"""Tests for writing and reading WARC archives."""

import gzip
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from gleanery.llm.warc_format import pack_record, scan_records
from gleanery.llm.warc_source import WarcReader, read_warc, write_warc
from gleanery.llm.web_archive import archive_pages, restore_pages
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan

# Two synthetic records, formatted as a third-party tool might write them.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
]


def test_archive_round_trip_preserves_pages(spark, tmp_path, at_scale):
    hot_body = "é" * 50
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    bodies = [
        hot_body,
        "s" * 99,
        "s" * 99,
        None,
        "",
        warc_like_body,
        generate_text(120_000, 1),
        *[hot_body] * 30,
    ]
    urls = {0: None, 1: "http://a.example/x y\r\nWARC-Type: revisit"}
    rows = [
        (index - 1, urls.get(index, "http://é.example/"), html)
        for index, html in enumerate(bodies)
    ]
    dirty_rows = [*rows, rows[2], (None, None, "no id")]
    pages_df = spark.createDataFrame(
        dirty_rows, "page_id bigint, url string, html string"
    )
    archive_pages(with_conflicting_columns(pages_df), str(tmp_path / "a b"))

    escaped_urls = {
        -1: "about:blank",
        0: "http://a.example/x%20y%0D%0AWARC-Type:%20revisit",
    }
    type_and_ref = {
        page_id: ("revisit", -1) if page_id > 5 else ("response", None)
        for page_id, _, _ in rows
    }
    expected = [
        (
            page_id,
            escaped_urls.get(page_id, url),
            *type_and_ref[page_id],
            (html or "").encode(),
        )
        for page_id, url, html in rows
    ]
    assert_rows_equal(restore_pages(spark, f"file:{tmp_path}/a b"), expected)


def test_archive_is_standard_gzip(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(7, "http://a.example/", "hi")], ["page_id", "url", "html"]
    )
    archive_pages(pages_df, str(tmp_path), datetime(2025, 1, 2, tzinfo=UTC))
    (archive_path,) = tmp_path.iterdir()
    record = gzip.decompress(archive_path.read_bytes())
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\n"
    )
    assert b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n" in record
    assert record.endswith(b"Content-Length: 2\r\n\r\nhi\r\n\r\n")


def test_reads_external_archives_and_skips_draft_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    (tmp_path / "lost.warc.gz.draft").write_bytes(b"half a record")
    records_df = read_warc(
        spark, str(tmp_path), ["record_type", "http_head", "payload"]
    )
    assert_rows_equal(
        records_df,
        [("warcinfo", None, b"info"), ("response", "HTTP/1.1 200 OK", b"body")] * 2,
    )
    assert_rows_equal(
        records_df.where("record_type = 'response'").select("payload"), [(b"body",)] * 2
    )


def test_header_filter_pushdown_follows_sql_semantics(spark, tmp_path):
    rows = [
        ("resource", f"http://{n}.example/" if n else None, b"x" * n) for n in range(6)
    ]
    records_df = spark.createDataFrame(
        rows, "record_type string, target_uri string, payload binary"
    )
    write_warc(records_df, str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.iterdir())) == len(rows)
    predicate = "record_type IN ('resource', 'x') AND target_uri NOT LIKE '%//2%' AND content_length < 5"
    filtered_df = read_warc(spark, str(tmp_path), where=predicate)
    assert ") Filter" not in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df.select("content_length"), [(1,), (3,), (4,)])


def test_filter_does_not_leak_between_scans_of_same_table(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    records_df = read_warc(spark, str(tmp_path), ["record_type"])
    union_df = records_df.union(records_df.where("record_type = 'response'"))
    assert_rows_equal(union_df, [("warcinfo",), ("response",), ("response",)])
    assert_rows_equal(records_df, [("warcinfo",), ("response",)])


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    # This record's compressed payload is deliberately corrupted for the test.
    corrupt_record = pack_record(
        {"WARC-Type": "resource"}, generate_text(20_000, 1).encode()
    )
    corrupt_record = corrupt_record[:-2000] + b"\xff" * 2000
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + pack_record({"WARC-Type": "metadata"}, b"fine")
    )
    reader = WarcReader(str(tmp_path), StructType.fromDDL("payload binary"), 1)
    (partition,) = reader.partitions()
    with pytest.raises((zlib.error, EOFError)):
        list(reader.read(partition))

    payload_filter = api.IsNotNull(("payload",))
    unsupported_filters = reader.pushFilters(
        [api.EqualTo(("record_type",), "metadata"), payload_filter]
    )
    assert unsupported_filters == [payload_filter]
    assert [batch.to_pydict() for batch in reader.read(partition)] == [
        {"payload": [b"fine"]}
    ]


def test_small_files_share_partitions(spark, tmp_path):
    for index in range(6):
        (tmp_path / f"{index}.warc").write_bytes(EXTERNAL_WARC_RECORDS[0])
    reader = WarcReader(str(tmp_path), StructType.fromDDL("payload binary"), 2)
    assert [len(partition.value) for partition in reader.partitions()] == [3, 3]


@pytest.mark.parametrize(
    "whole", [EXTERNAL_WARC_RECORDS[1], pack_record({}, b"some payload")]
)
def test_truncated_archive_raises_eof_error(whole):
    with pytest.raises(EOFError):
        list(scan_records(io.BytesIO(whole[:-9])))
