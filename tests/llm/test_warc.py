"""Tests for reading WARC archives back through their index and as plain Zstandard streams."""

import datetime as dt
import io
import random
import re

import pytest
import zstandard

from chartmill.llm.seekable import SeekableReader, SeekableWriter
from chartmill.llm.warc import (
    ARCHIVED_PAGES_SQL,
    BundleFormat,
    archived_pages,
    fetch_records,
    write_archive,
)
from chartmill.llm.warc_records import build_page_record, parse_page_record
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.texts import (
    collect_by_id,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)

NOON = dt.datetime(2025, 1, 6, 12, tzinfo=dt.timezone.utc)


def make_pages_df(spark, rows):
    return make_text_df(spark, rows, "page_id", "url", "html")


def test_sample_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), sample_dir, ARCHIVED_PAGES_SQL
    )


def test_handles_edge_case_pages_and_heavily_duplicated_payload(
    spark, as_if_huge, tmp_path
):
    # Synthetic payload that mimics the end of one record and the start of another.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    html_bodies = [
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        None,
        "",
        fake_boundary,
        generate_text(random.Random(1), 300_000),
    ]
    rows = [
        (i, f"http://a.test/{i}", html)
        for i, html in enumerate(html_bodies + ["é" * 50] * 40)
    ]
    rows += [(50, None, "a"), (51, "http://a.test/é b\r\nPage-ID: 1", "b")]
    null_or_duplicate_id_rows = [
        (None, "http://a.test/", "lost"),
        rows[0],
        (50, None, None),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows + null_or_duplicate_id_rows),
        "digest refers_to payload",
    )
    archive_dir = str(tmp_path / "an archive")
    records = collect_by_id(
        fetch_records(archive_dir, write_archive(pages_df, archive_dir))
    )
    assert len(records) == len(rows)
    for page_id, _, html in rows:
        record = records[page_id]
        payload = (html or "").encode()
        expected = (
            ("revisit", 0, None)
            if page_id and html == html_bodies[0]
            else ("response", None, payload)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert record.payload_bytes == len(payload)
    assert records[50].url == "about:blank"
    assert records[51].url == "http://a.test/%C3%A9%20b%0D%0APage-ID:%201"


def test_bundles_are_standard_warc_files_with_random_frame_access(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, f"http://a.test/{i}", generate_text(rng, 100)) for i in range(200)]
    bundle_format = BundleFormat(frame_bytes=4_000, bundle_bytes=8_000)
    index_df = write_archive(
        make_pages_df(spark, rows), str(tmp_path), NOON, bundle_format
    )
    bundle_paths = list((tmp_path / "bundles").glob("*.warc.zst"))
    record_headers = []
    assert len(bundle_paths) > 3
    for bundle_path in bundle_paths:
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle_path.read_bytes(), read_across_frames=True
        )
        content = reader.read().decode()
        assert content.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        record_headers += re.findall(
            r"response\r\nWARC-Record-ID: (\S+)\r\nWARC-Date: (\S+)", content
        )
    assert_same_rows(
        record_headers, index_df.selectExpr("record_id", "'2025-01-06T12:00:00Z'")
    )

    # Corrupt the first frame of every bundle, which holds none of the requested records.
    for bundle_path in bundle_paths:
        bundle_path.write_bytes(bytes(50) + bundle_path.read_bytes()[50:])
    requested_df = index_df.where("frame = 2")
    expected = [
        (entry.page_id, rows[entry.page_id][2].encode())
        for entry in requested_df.collect()
    ]
    assert expected
    assert_same_rows(
        fetch_records(str(tmp_path), requested_df).select("page_id", "payload"),
        expected,
    )


def test_detects_corruption():
    stream = io.BytesIO()
    record = build_page_record("2025-01-06T12:00:00Z", 1, None, None, b"payload")
    writer = SeekableWriter(stream, frame_bytes=len(record) + 1, level=1)
    assert [writer.append(record) for _ in range(3)] == [
        (0, 0),
        (0, len(record)),
        (1, 0),
    ]
    writer.finish()
    assert stream.getvalue().endswith(b"\x02\0\0\0\0\xb1\xea\x92\x8f")
    assert SeekableReader(stream).frame(1) == record
    # Simulate corruption by truncating the data or changing a byte.
    for length in (3, -1):
        with pytest.raises(ValueError):
            SeekableReader(io.BytesIO(stream.getvalue()[:length]))
    for corrupted_record in (record[:-1], record.replace(b"payload", b"paylord")):
        with pytest.raises(ValueError):
            parse_page_record(corrupted_record)


def test_handles_empty_input(spark, tmp_path):
    index_df = write_archive(make_pages_df(spark, []), str(tmp_path))
    assert fetch_records(str(tmp_path), index_df).collect() == []
    assert not list((tmp_path / "bundles").iterdir())
