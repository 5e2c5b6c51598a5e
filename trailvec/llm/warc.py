"""Write pages to WARC files and read their payloads back.

Oversized records are split into a first segment and continuation records, which may span files.
The reader groups segments by origin id, sorts them by segment number, and validates completeness
and total length before stripping the HTTP framing. Unsegmented records are decoded in the task
that reads them, without a shuffle.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trailvec.llm.batches import ROW_BYTES, SLICE_BYTES, map_batches, text_or_empty
from trailvec.llm.warc_format import (
    MalformedDataError,
    build_chunked_response,
    format_record,
    parse_records,
    extract_response_payload,
)
from trailvec.operators.skew import join_dimension
from trailvec.sources.scratch import materialize

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
FILE_BYTES = 64 << 20

# Smaller payloads are always stored in full, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "content_type": pa.string(),
        "stated_digest": pa.string(),
        "n_segments": pa.int64(),
        "status": pa.string(),
        "payload": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [*_RECORD_SCHEMA, ("number", pa.int64()), ("total_length", pa.int64())]
)
_FIRST_SEGMENT_COLUMNS = _RECORD_SCHEMA.names[1:7]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = SEGMENT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory.

    Identical payloads are deduplicated: the page with the smallest id is stored and the rest become
    revisit records. Null ids sort last, null HTML is treated as empty, and duplicate rows produce
    identical records. Other columns are ignored. Files hold one gzip member per record, as WARC
    tools expect, and at most about `FILE_BYTES` of blocks; Spark names them `part-*.txt`.
    """
    if not 0 < segment_bytes <= 8 << 20:
        raise ValueError("a segment must have between 1 byte and 8 MiB")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    page_key = F.expr("struct(page_id IS NULL AS unnamed, page_id, url)")
    originals = (
        hashed_pages.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = F.col("original").isNotNull() & (F.col("original") != page_key)
    deduplicated = (
        join_dimension(hashed_pages, materialize(originals), ["digest"], "left")
        .withColumn("payload", F.when(~is_revisit, F.col("payload")))
        .withColumn("original", F.when(is_revisit, F.col("original")))
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            r
            for row in _rows(batches)
            for r in _serialize_page(row, segment_bytes, warc_date)
        )
        # A gzip member under 16 MiB ends in a zero byte. Strip it; the line separator restores it.
        members = (
            {"payload": zlib.compress(record, 1, wbits=31)[:-1]} for record in records
        )
        return _to_record_batches(members, pa.schema({"payload": pa.binary()}))

    lines = map_batches(deduplicated, serialize, "payload binary").selectExpr(
        "string(payload)"
    )
    writer = lines.write.option(
        "maxRecordsPerFile", max(1, FILE_BYTES // segment_bytes)
    )
    writer.text(output_dir, compression="none", lineSep="\0")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, reassembling segments.

    `payload` is the HTTP body for responses, null for revisits, and the raw block otherwise.
    `status` is `ok` or an error code: `missing_segment`, `conflicting_segments`, `wrong_length`,
    `bad_http`, `bad_chunks` or `wrong_digest`. The payload is null on error. A truncated file adds
    an `unreadable` row with its path as `url`. Each task holds one file in memory at a time.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for record in _parse_archive_files(batches)
            if record["number"] is None
        )
        return _to_record_batches(map(_decode_record, records), _RECORD_SCHEMA)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (r for r in _parse_archive_files(batches) if r["number"] is not None),
            _SEGMENT_SCHEMA,
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(map(_decode_record, _rows(batches)), _RECORD_SCHEMA)

    schema = from_arrow_schema(_RECORD_SCHEMA)
    reassembled = _reassemble_segments(
        map_batches(files, read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    return map_batches(files, read_unsegmented, schema).union(
        map_batches(reassembled, decode, schema)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the record it references, adding that record's page id as
    `refers_to`. If the original is missing or invalid, set the status to `missing_original`.
    """
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit & (F.col("status") == "ok"))
        .select(
            F.expr("record_id AS refers_to_record"),
            F.struct("page_id", *columns).alias("of"),
        )
        .join(
            records.where(is_revisit).select("refers_to_record").distinct(),
            "refers_to_record",
        )
        .dropDuplicates(["refers_to_record"])
    )
    revisits = join_dimension(
        records.where(is_revisit), originals, ["refers_to_record"], "left"
    )
    column_updates = {name: F.col("of")[name] for name in columns} | {
        "status": F.expr("IF(of IS NULL, 'missing_original', status)"),
        "refers_to": F.col("of.page_id"),
    }
    resolved = revisits.withColumns(column_updates).drop("of")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble one record per first segment, or per origin id if its first segment is missing."""
    segment_counts = segments.groupBy(*segments.columns).agg(
        F.count("*").alias("copies")
    )
    part = F.struct(
        "number", "payload", "total_length", "copies", *_FIRST_SEGMENT_COLUMNS
    )
    return (
        segment_counts.groupBy("record_id")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .withColumn(
            "block",
            F.expr("binary(concat_ws('', CAST(parts.payload AS array<string>)))"),
        )
        .withColumn("copy", F.expr("explode(sequence(1, parts[0].copies))"))
        .selectExpr(
            "record_id",
            *(f"parts[0].{name} AS {name}" for name in _FIRST_SEGMENT_COLUMNS),
            "bigint(size(parts)) AS n_segments",
            """CASE
                WHEN array_distinct(parts.number) != parts.number THEN 'conflicting_segments'
                WHEN parts.number != sequence(1L, size(parts))
                    OR element_at(parts, -1).total_length IS NULL THEN 'missing_segment'
                WHEN element_at(parts, -1).total_length != length(block) THEN 'wrong_length'
                ELSE 'ok'
            END AS status""",
            "block AS payload",
        )
    )


def _serialize_page(page: dict, segment_bytes: int, warc_date: str) -> Iterator[bytes]:
    def make_record_id(target_page: dict, segment_number: int = 1) -> str:
        name = repr(
            (target_page["page_id"], target_page["url"], page["digest"], segment_number)
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original, url = page["original"], page["url"]
    common_headers = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
    }
    first_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        first_headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        first_headers["WARC-Refers-To"] = make_record_id(original)
    block = build_chunked_response(page["payload"], CHUNK_BYTES)
    offsets = range(0, len(block), segment_bytes)
    first_headers["WARC-Segment-Number"] = 1 if len(offsets) > 1 else None
    yield format_record(first_headers | common_headers, block[:segment_bytes])
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page, segment_number),
            "WARC-Segment-Origin-ID": first_headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield format_record(
            continuation_headers | common_headers,
            block[offset : offset + segment_bytes],
        )


def _parse_archive_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the records in each file. Continuation records use their origin id as `record_id`.

    A segment without an id cannot be reassembled, so it is emitted as a standalone invalid record.
    """
    for file in _rows(batches, at_once=1):
        try:
            for headers, block in parse_records(file["content"]):
                get_header = headers.get
                record = {
                    "record_id": get_header("warc-segment-origin-id")
                    or get_header("warc-record-id"),
                    "record_type": get_header("warc-type"),
                    "page_id": _parse_long(get_header("page-id")),
                    "url": get_header("warc-target-uri"),
                    "refers_to_record": get_header("warc-refers-to"),
                    "content_type": get_header("content-type"),
                    "stated_digest": get_header("warc-payload-digest"),
                    "n_segments": 1,
                    "status": "ok",
                    "payload": block,
                    "number": _parse_long(get_header("warc-segment-number")),
                    "total_length": _parse_long(
                        get_header("warc-segment-total-length")
                    ),
                }
                if record["number"] is not None and not record["record_id"]:
                    record |= {"status": "missing_segment", "number": None}
                yield record
        except MalformedDataError as error:
            yield {"url": file["path"], "status": str(error), "number": None}


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text and re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None


def _decode_record(record: dict) -> dict:
    """Return the record with its raw block replaced by the decoded payload."""
    if record["status"] != "ok" or record["record_type"] == "revisit":
        return record | {"payload": None}
    try:
        payload = record["payload"]
        if (record["content_type"] or "").startswith("application/http"):
            payload = extract_response_payload(payload)
        digest_match = re.fullmatch(
            "sha256:([0-9a-f]{64})", (record["stated_digest"] or "").lower()
        )
        if digest_match and digest_match[1] != hashlib.sha256(payload).hexdigest():
            raise MalformedDataError("wrong_digest")
        return record | {"payload": payload}
    except MalformedDataError as error:
        return record | {"payload": None, "status": str(error)}


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 256) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), at_once):
            yield from batch.slice(offset, at_once).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += ROW_BYTES + len(row["payload"] or b"")
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
