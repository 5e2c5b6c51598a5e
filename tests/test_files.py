"""Tests that jobs read and write only the expected files."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, rows
from trailvec.cli import main
from trailvec.plans import corpora, dimensions, request_log
from trailvec.sources import scratch
from trailvec.sources.tables import SCHEMAS, SchemaMismatchError, read_table, table_path


def test_malformed_history_records_are_stored_with_error_status(spark, tmp_path):
    # Intentionally malformed records, mapped to their expected status.
    malformed = {
        "ts|2024-02-05 10:00:00|id|Q1|title|a|b|lang|en": "odd_field_count",
        "ts|2024-02-05 10:00:00|id|Q1|lang|en": "missing_field",
        "ts|2024-02-05T10:00:00|id|Q1|title|a|lang|en": "bad_time",
    }
    lines = spark.createDataFrame([(1, "||".join(malformed))], SCHEMAS["history_lines"])
    assert rows(corpora.store_history_records(lines, str(tmp_path))) == []
    assert (
        dict(rows(spark.read.parquet(f"{tmp_path}/records"), "record", "status"))
        == malformed
    )


def test_store_log_partitions_by_day_and_preserves_rows(
    spark, small_data_dir, tmp_path
):
    for _ in range(2):
        source = table_path(small_data_dir, "request_log")
        main(["store-log", "--source", source, "--data", str(tmp_path)])
    assert (
        tmp_path / "request_log.parquet" / "year=2024" / "month=2" / "day=29"
    ).is_dir()
    log_df = read_table(spark, small_data_dir, "request_log")
    stored_df = read_table(spark, str(tmp_path), "request_log").select(*log_df.columns)
    assert_same_rows(stored_df.toArrow(), log_df.toArrow())


def test_quarantine_contains_exactly_the_invalid_rows(
    spark, awkward_data_dir, tmp_path
):
    counts = request_log.audit(
        spark, table_path(awkward_data_dir, "request_log"), str(tmp_path)
    )
    invalid_df = counts.filter(
        "status IN ('no_time', 'no_host', 'no_path', 'bad_escape')"
    )
    quarantine = rows(
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("status").count()
    )
    assert (
        quarantine == rows(invalid_df.groupBy("status").sum("n_rows"))
        and len(quarantine) == 4
    )


def test_audit_rejects_schema_mismatch(spark, small_data_dir, tmp_path):
    log_df = read_table(spark, small_data_dir, "request_log").drop("uri_query")
    log_df.withColumn("ts", log_df.ts.cast("string")).write.parquet(f"{tmp_path}/log")
    with pytest.raises(
        SchemaMismatchError, match="ts should be timestamp but is string; uri_query"
    ):
        request_log.audit(spark, f"{tmp_path}/log", str(tmp_path))


def test_import_overwrites_only_requested_languages(spark, small_data_dir, tmp_path):
    for table in dimensions.EXPORTED_TABLES:
        source_df = read_table(spark, small_data_dir, table)
        for export_name, langs in (("first", "'en', 'de', 'ja'"), ("second", "'en'")):
            export_df = source_df.filter(f"lang IN ({langs})")
            export_df.write.parquet(
                f"{tmp_path}/{export_name}/{table}", partitionBy="lang"
            )

    def run_import(export_name, langs):
        dimensions.import_languages(
            spark, f"{tmp_path}/{export_name}", langs, str(tmp_path)
        )
        return rows(
            dimensions.summarize_import(spark, str(tmp_path), ["en", "de", "ja"])
        )

    initial_summary = run_import("first", ["en", "de", "ja"])
    assert all(n_rows for _, _, n_rows, _ in initial_summary)
    expected = [(*row[:2], 0, 0) if row[1] == "de" else row for row in initial_summary]
    assert run_import("second", ["en", "de"]) == expected


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with pytest.raises(KeyError), scratch.scratch_scope():
        (part_file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert scratch.get_checkpoint_root(spark).removeprefix("file:") in part_file
        raise KeyError
    assert not Path(part_file.removeprefix("file://")).parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
