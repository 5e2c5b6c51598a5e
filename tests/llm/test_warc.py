"""Tests for WARC round trips and corrupt record reporting. All pages are synthetic."""

import gzip
import random

import duckdb
import pyarrow as pa
import pytest

from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, rows
from trailvec.llm import queries, warc
from trailvec.llm.queries_sql import ARCHIVED_PAGES_SQL
from trailvec.llm.warc_format import (
    MalformedDataError,
    format_record,
    extract_response_payload,
)

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=1\r\n0\r\n\xff\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
)
PAYLOAD = b"0\r\n\xff0123456789"


def pages(spark, page_rows):
    return spark.createDataFrame(
        page_rows, "page_id long, url string, html string"
    ).coalesce(2)


def make_segmented_records(
    name, block=CHUNKED_RESPONSE, total=len(CHUNKED_RESPONSE), **extra_headers
):
    """Split a response into segments of up to seven bytes and yield a WARC record for each."""
    segments = [block[offset : offset + 7] for offset in range(0, len(block), 7)]
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    continuation_headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
    for segment_number, segment in enumerate(segments, 1):
        headers = (
            first_headers | extra_headers
            if segment_number == 1
            else continuation_headers
        )
        headers["WARC-Segment-Total-Length"] = (
            total if segment_number == len(segments) else None
        )
        yield format_record(headers | {"warc-segment-number": segment_number}, segment)


def test_sample_pages_round_trip_matches_reference_sql(spark, data_dir):
    pages_cte = f"WITH pages AS (FROM '{data_dir}/pages.parquet')"
    expected = pa.table(duckdb.sql(f"{pages_cte} FROM ({ARCHIVED_PAGES_SQL})"))
    assert_same_rows(queries.archive_round_trip(spark, data_dir).toArrow(), expected)


def test_edge_case_pages_round_trip_across_segments_and_files(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(warc, "FILE_BYTES", 100_000)
    warc_like_html = "\0é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n" * 30
    cases = [
        (None, None, warc_like_html, 2),
        (-1, "a\r\nWARC-Type: x", None, None),
        (1, "", "", None),
        (2, "same", warc_like_html, None),
        (2, "same", warc_like_html, None),
        (3, "é", warc_like_html, 2),
        *((page_id, "small", "x" * 99, None) for page_id in (4, 5)),
        (6, "just enough", "é" * 50, None),
        (7, "just enough", "é" * 50, 6),
        (8, "long", random_text(0, 200_000), None),
    ]
    pages_df = with_conflicting_columns(pages(spark, [case[:3] for case in cases]))
    warc.write_archives(pages_df, f"{tmp_path}/out", segment_bytes=500)
    records_df = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out"))
    assert rows(records_df, "page_id", "payload", "refers_to", "status") == [
        (page_id, (html or "").encode(), original_id, "ok")
        for page_id, _, html, original_id in cases
    ]
    files = [
        gzip.decompress(part.read_bytes()) for part in (tmp_path / "out").glob("part-*")
    ]
    assert len(files) > 10
    assert all(
        f.startswith(b"WARC/1.1\r\n") and f.endswith(b"\r\n\r\n") for f in files if f
    )


def test_reassembles_out_of_order_segments_and_reports_corrupt_records(spark, tmp_path):
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "r",
        "WARC-Refers-To": "gap",
    }
    # Every record except "sound" is intentionally corrupt.
    records = [
        *make_segmented_records("sound"),
        list(make_segmented_records("sound"))[3],
        *list(make_segmented_records("no first"))[1:],
        *list(make_segmented_records("no last"))[:-1],
        *list(make_segmented_records("gap"))[::2],
        *make_segmented_records("length", total=5),
        *make_segmented_records("conflict"),
        list(make_segmented_records("conflict", CHUNKED_RESPONSE.upper()))[3],
        *make_segmented_records("chunks", CHUNKED_RESPONSE.replace(b"A\r", b"B\r")),
        *make_segmented_records(
            "digest", **{"WARC-Payload-Digest": "sha256:" + "0" * 64}
        ),
        format_record(revisit_headers, b""),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + records[0][:30])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert rows(records_df, "record_id", "status", "payload") == [
        (None, "unreadable", None),
        ("chunks", "bad_chunks", None),
        ("conflict", "conflicting_segments", None),
        ("digest", "wrong_digest", None),
        ("gap", "missing_segment", None),
        ("length", "wrong_length", None),
        ("no first", "missing_segment", None),
        ("no last", "missing_segment", None),
        ("r", "missing_original", None),
        ("sound", "ok", PAYLOAD),
    ]


def test_segments_without_record_id_are_not_reassembled(spark, tmp_path):
    # Record IDs are intentionally omitted.
    records_without_id = list(make_segmented_records(None))
    (tmp_path / "a.warc").write_bytes(b"".join(records_without_id))
    results = rows(warc.read_archives(spark, str(tmp_path)), "status", "payload")
    assert results == [("missing_segment", None)] * len(records_without_id)


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc", b"3\r\nabc\r\n", b"x\r\n", b"f" * 40 + b"\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(MalformedDataError, match="bad_chunks"):
        extract_response_payload(CHUNKED_HEADERS + body)


def test_non_chunked_body_is_returned_unchanged():
    assert extract_response_payload(b"HTTP/1.0 200 OK\n\n3\r\nabc") == b"3\r\nabc"


def test_empty_pages_table_produces_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(queries.archive_round_trip(spark, str(tmp_path))) == []
