"""Daily and streaming jobs match the batch result regardless of arrival order or crashes."""

import json
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_tables, write_part
from tests.support import assert_same_rows, timestamp_at, rows, run_sql
from trailvec.plans.daily import DailyItemViews, DailyReaderSketches, DailySessions
from trailvec.plans.dimensions import SitelinkTable
from trailvec.queries import streams_sql, traffic_sql
from trailvec.rules import MAIN_PAGE_ID
from trailvec.sources import delta_table, files
from trailvec.sources.delta_table import DeltaTable, make_sum_merge
from trailvec.sources.tables import SCHEMAS, read_table
from trailvec.streaming.counts import CorpusVocabulary, HourlyTraffic, ItemReaders
from trailvec.streaming.pageviews import CanonicalViews, ReaderViews
from trailvec.streaming.sessions import ReadingSessions

STREAMS = {
    CanonicalViews: traffic_sql.CANONICAL_PAGEVIEWS_SQL,
    ReaderViews: streams_sql.READER_PAGEVIEWS_SQL,
    HourlyTraffic: streams_sql.HOURLY_TRAFFIC_SQL,
    ItemReaders: streams_sql.ITEM_READERS_SQL,
    ReadingSessions: streams_sql.STREAMED_SESSIONS_SQL,
    CorpusVocabulary: streams_sql.TOKEN_COUNTS_SQL,
}


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping(target, name, should_crash=lambda *args: True, after=False):
    """Patch a function to crash before or after it executes, and expect the run to fail."""
    original = getattr(target, name)

    def crashing_wrapper(*args):
        if after or not should_crash(*args):
            original(*args)
        if should_crash(*args):
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        patch.setattr(target, name, crashing_wrapper)
        yield


def view(log_day, minute, title="A", client="ip", item=None):
    return (
        2024,
        2,
        log_day,
        client,
        None,
        "-",
        timestamp_at(minute),
        "en",
        title,
        item or f"Q{title}",
    )


@pytest.mark.parametrize("kind", STREAMS)
def test_stream_matches_batch_after_crash_and_out_of_order_rows(
    spark, awkward_data_dir, tmp_path, kind
):
    def create_job():
        static_dfs = (
            read_table(spark, awkward_data_dir, table) for table in kind.fixed_tables
        )
        return kind(spark, str(tmp_path / "out"), *static_dfs)

    source_rows = generate_edge_case_tables()[kind.source_table]
    for part in (0, 1):
        source = write_part(tmp_path, kind.source_table, part, source_rows[part::3])
    with stopping(
        kind, "take_in", lambda job, batch_df, batch_id: batch_id == 1, after=True
    ):
        create_job().catch_up(source, files_per_batch=1)
    write_part(tmp_path, kind.source_table, 2, source_rows[2::3])
    create_job().catch_up(source, files_per_batch=1)
    assert_same_rows(
        create_job().read().toArrow(), run_sql(awkward_data_dir, STREAMS[kind])
    )


def count_rows_by_file(directory):
    return {
        part: pq.read_metadata(part).num_rows
        for part in directory.rglob("part-*.parquet")
    }


def assert_few_rows_written(before, after):
    assert before.items() <= after.items() and sum(before.values()) > 20
    assert 0 < sum(after.values()) - sum(before.values()) <= 6


@pytest.mark.parametrize(
    "kind", [HourlyTraffic, ItemReaders, ReadingSessions, CorpusVocabulary]
)
def test_late_row_does_not_rewrite_existing_files(spark, tmp_path, kind):
    source_rows = generate_edge_case_tables()[kind.source_table]
    late_rows = {
        "request_log": (
            *source_rows[0][:3],
            timestamp_at(-(10**6)),
            *source_rows[0][4:],
        ),
        "article_views": (
            *source_rows[0][:6],
            timestamp_at(-(10**6)),
            *source_rows[0][7:],
        ),
        "session_lines": (-1, "all", "Q1 Q2"),
    }
    job = kind(spark, str(tmp_path / "out"))
    job.catch_up(write_part(tmp_path, kind.source_table, 0, source_rows))
    before = count_rows_by_file(tmp_path / "out")
    job.catch_up(
        write_part(tmp_path, kind.source_table, 1, [late_rows[kind.source_table]])
    )
    assert_few_rows_written(before, count_rows_by_file(tmp_path / "out"))
    assert (tmp_path / "out" / "checkpoint" / "state").exists() == (kind is ItemReaders)


def test_late_view_rewrites_only_affected_daily_session(spark, tmp_path):
    views = [view(27, minute) for minute in range(-40_000, 0, 100)] + [
        view(28, -39_999)
    ]
    views = spark.createDataFrame(views, SCHEMAS["article_views"]).coalesce(1)
    table = DailySessions(spark, str(tmp_path))
    table.take_in(views, date(2024, 2, 27))
    before = count_rows_by_file(tmp_path)
    table.take_in(views, date(2024, 2, 28))
    assert_few_rows_written(before, count_rows_by_file(tmp_path))
    assert rows(table.read(), "n_views") == [1] * 399 + [2]


def test_deltas_are_compacted_and_applied_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delta_table, "FAN_IN", 2)
    table = DeltaTable(
        spark, str(tmp_path), "key bigint, n bigint", make_sum_merge("n")
    )
    delta_df = spark.range(1).selectExpr("id AS key", "1L AS n")
    for batch_id in range(1, 8):
        with stopping(
            files, "write_note", lambda _, path: "_change" in Path(path).name
        ):
            table.add(str(batch_id), lambda: delta_df)
        for replayed_id in (batch_id, batch_id, 1):
            table.add(str(replayed_id), lambda: delta_df)
        assert rows(table.read(), "n") == [batch_id]
    assert len(list((tmp_path / "rows").iterdir())) == 3


def test_editor_is_filtered_on_read_and_deleted_at_end_of_run(spark, tmp_path):
    def make_request(client, query=""):
        host = ("en", "encyclopedia")
        return (
            2024,
            2,
            27,
            timestamp_at(0),
            client,
            "ua",
            "-",
            host,
            "/wiki/A",
            query,
            True,
            "text",
            "user",
        )

    def read_stored_clients():
        return rows(spark.read.parquet(f"{tmp_path}/out/views/rows"), "client_ip")

    redirects = spark.createDataFrame([], SCHEMAS["redirects"])
    sitelinks = spark.createDataFrame([("Q1", "en", "A")], SCHEMAS["sitelinks"])
    job = ReaderViews(
        spark, f"{tmp_path}/out", redirects.coalesce(1), sitelinks.coalesce(1)
    )
    job.catch_up(write_part(tmp_path, "request_log", 0, [make_request("editor")]))
    later_requests = [make_request("editor", "?action=edit"), make_request("reader")]
    source = write_part(tmp_path, "request_log", 1, later_requests)
    with stopping(ReaderViews, "finish_run"):
        job.catch_up(source)
    assert rows(job.read(), "client_ip") == ["reader"]
    assert read_stored_clients() == ["editor", "reader"]
    job.catch_up(source)
    assert read_stored_clients() == ["reader"]


def test_late_views_merge_split_and_invalidate_published_sessions(spark, tmp_path):
    job = ReadingSessions(spark, str(tmp_path / "out"))
    steps = [
        ([view(27, 0), view(27, 2), view(27, 60, "C"), view(27, 61, "D")], ["QC QD"]),
        ([view(28, 1, "B"), view(28, 30, "A")], ["QA QB QA QC QD"]),
        ([view(29, -30, "Main", item=MAIN_PAGE_ID)], []),
    ]
    for part, (new_views, expected) in enumerate(steps):
        source = write_part(tmp_path, "article_views", part, new_views)
        assert rows(job.catch_up(source), "line") == expected


@pytest.mark.parametrize(
    "marker", ["_change.json", "2024-02-28"], ids=["while staging", "after copying"]
)
def test_daily_load_is_idempotent_after_crash_or_rerun(spark, tmp_path, marker):
    views = [view(27, 0), view(28, 5), view(28, 1440)]
    views = spark.createDataFrame(views, SCHEMAS["article_views"]).coalesce(1)
    first_day = date(2024, 2, 27)
    second_day = date(2024, 2, 28)
    table = DailyItemViews(spark, str(tmp_path))
    table.take_in(views.limit(0), second_day)
    table.take_in(views, first_day)
    with stopping(files, "write_note", lambda _, path, *text: path.endswith(marker)):
        table.take_in(views, second_day)
    for day in (second_day, second_day, first_day):
        table.take_in(views, day)
    assert rows(table.read()) == [
        (first_day, "QA", 2, 1, second_day),
        (second_day, "QA", 1, 0, second_day),
    ]


def test_late_view_merges_stored_sessions_across_days(spark, tmp_path):
    views = [
        view(27, 1380),
        view(27, 1435),
        view(28, 1410),
        view(28, 1445),
        view(29, 3000),
    ]
    views = spark.createDataFrame(views, SCHEMAS["article_views"]).coalesce(1)
    table = DailySessions(spark, str(tmp_path))
    for day in (27, 28, 28, 29):
        table.take_in(views, date(2024, 2, day))
    spans = rows(table.read(), "start_ts", "end_ts", "n_views")
    assert spans == [
        (timestamp_at(1380), timestamp_at(1445), 4),
        (timestamp_at(3000), timestamp_at(3000), 1),
    ]


def test_daily_sketches_load_incrementally(spark, tmp_path):
    views = [view(27, 0, client="a"), view(29, 0, client="a"), view(29, 0, client="b")]
    views = spark.createDataFrame(views, SCHEMAS["article_views"]).coalesce(1)
    table = DailyReaderSketches(spark, str(tmp_path))
    for day in (27, 29, 27):
        table.take_in(views, date(2024, 2, day))
    assert rows(table.read(), "log_day", "est_clients") == [
        (date(2024, 2, 27), 1),
        (date(2024, 2, 29), 2),
    ]


def test_merge_dump_updates_and_deletes_sitelinks_after_crash(spark, tmp_path):
    initial_rows = [
        ("Q1", "en", "Old"),
        ("Q1", "de", "Alt"),
        ("Q2", "en", "Gone"),
        ("Q3", "en", "Same"),
    ]
    entities = [
        {"id": "Q1", "sitelinks": {"enwiki": {"title": "New name"}}},
        {"id": "Q2"},
    ]
    # The last line is intentionally truncated.
    lines = [(json.dumps(entity) + ",",) for entity in entities] + [
        ('{"id":"Q3","sitel',)
    ]
    dump = spark.createDataFrame(lines, ["body"]).coalesce(1)
    day = date(2024, 3, 4)
    table = SitelinkTable(spark, str(tmp_path))
    table.start_from(spark.createDataFrame(initial_rows, SCHEMAS["sitelinks"]))
    with stopping(files, "write_note", lambda _, path: path.endswith(day.isoformat())):
        table.merge_dump(dump, day)
    table.merge_dump(dump, day)
    assert rows(table.read()) == [
        ("Q1", "en", "New_name", day),
        ("Q3", "en", "Same", None),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "rejected"))) == [(*lines[-1], day)]
    with pytest.raises(ValueError, match="a later dump"):
        table.merge_dump(dump, date(2024, 2, 26))
