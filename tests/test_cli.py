"""Tests that each non-release CLI command writes the result of its query."""

import pytest

from tests.support import rows
from trailvec.cli import main
from trailvec.plans.dimensions import SitelinkTable
from trailvec.queries import articles, sessions, streams, vectors
from trailvec.sources.tables import read_table
from trailvec.streaming.counts import CorpusVocabulary


@pytest.fixture
def run(spark, small_data_dir, tmp_path):
    """Return a CLI runner that expands DATA to the sample data path and OUT to a temp directory."""

    def run_command(command):
        args = (arg.replace("DATA", small_data_dir) for arg in command.split())
        main([arg.replace("OUT", str(tmp_path)) for arg in args])

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda subdir: spark.read.parquet(f"{tmp_path}/{subdir}")


def test_extracts_and_merges_sitelinks_from_dump_files(
    spark, small_data_dir, tmp_path, run, stored
):
    dump_df = read_table(spark, small_data_dir, "entity_json").filter("source = 'dump'")
    for day in ("2024-03-04", "2024-03-11"):
        dump_lines = rows(dump_df.filter(f"as_of = '{day}'"), "body")
        (tmp_path / day).write_text("\n".join(dump_lines), encoding="utf-8")
        run(f"merge-sitelinks --source OUT --day {day} --data DATA --out OUT/merged")
    run("extract-sitelinks --source OUT --day 2024-03-04 --data OUT")
    extracted = stored("sitelinks.parquet")
    merged = SitelinkTable(spark, f"{tmp_path}/merged")
    assert rows(extracted) == rows(articles.extract_sitelinks(spark, small_data_dir))
    assert rows(merged.read()) == rows(
        articles.merge_sitelink_updates(spark, small_data_dir)
    )


def test_language_corpora_overwrites_existing_output(
    spark, small_data_dir, tmp_path, run
):
    (tmp_path / "corpora" / "lang=gone").mkdir(parents=True)
    (tmp_path / "corpora" / "lang=gone" / "part-0.txt").write_text("A B\n")
    run("language-corpora --data DATA --out OUT")
    expected = rows(sessions.language_corpora(spark, small_data_dir), "lang", "line")
    assert rows(spark.read.text(f"{tmp_path}/corpora"), "lang", "value") == expected
    assert {part.suffix for part in tmp_path.rglob("part-*")} == {".gz"}


def test_ingests_single_day(spark, small_data_dir, run, stored):
    run("take-in --table item-views --day 2024-02-13 --data DATA --out OUT")
    views_df = read_table(spark, small_data_dir, "article_views").filter(
        "day = 13 AND ts IS NOT NULL"
    )
    assert sum(rows(stored("rows"), "n_views")) == views_df.count() > 0


def test_stream_rerun_is_idempotent(spark, small_data_dir, tmp_path, run):
    for _ in range(2):
        run("stream --job vocabulary --data DATA --out OUT")
    vocabulary_df = CorpusVocabulary(spark, str(tmp_path)).read()
    assert rows(vocabulary_df) == rows(
        streams.stream_corpus_vocabulary(spark, small_data_dir)
    )


def test_searches_and_maps_text_model_without_truncation(tmp_path, run, stored, capsys):
    long_token_lines = [f"{'x' * 100}{i} 1 {i / 500}" for i in range(150)]
    (tmp_path / "model.txt").write_text(
        "\n".join(["152 2", "a -1 0", *long_token_lines, "a 1 0"])
    )
    model_args = "--source OUT/model.txt --lang en"
    run(f"similar {model_args} --tokens a --top 200")
    assert capsys.readouterr().out.count("x" * 100) == 150
    run(f"similar {model_args} --tokens a --top 120 --out OUT/answers")
    assert rows(stored("answers"), "position") == list(range(1, 121))
    run(f"map-model {model_args} --components 1 --out OUT/map")
    assert stored("map").filter("kept_variance < 1").count() == 152
    with pytest.raises(SystemExit):
        run("similar --lang en --tokens a")


def test_audit_prints_counts_and_writes_quarantine(run, stored, capsys):
    run("audit --source DATA/request_log.parquet --out OUT")
    assert "partial_client" in capsys.readouterr().out
    assert "no_time" in rows(stored("quarantine"), "status")


def test_query_writes_result_and_rejects_unknown_name(run, stored):
    run("query --data DATA --name vectors.top_tokens --out OUT/result")
    assert stored("result").count() == 40
    with pytest.raises(SystemExit):
        run("query --data DATA --name vectors.no_such_query")
