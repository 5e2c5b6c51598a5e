"""A release is written stage by stage, can be resumed, and overwrites only its own outputs."""

import gzip
import re
import shutil
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tests.support import rows, run_sql
from trailvec.cli import main
from trailvec.plans import release as stages
from trailvec.queries import releases_sql
from trailvec.queries.current import RELEASE_DAYS
from trailvec.rules import ReaderRules, SessionRules, TrainingSettings
from trailvec.sources.files import IncompleteOutput
from trailvec.sources.release import Release
from trailvec.sources.scratch import get_checkpoint_root

FAST_TRAINING_SETTINGS = TrainingSettings(epochs=1)


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory):
    """Build a complete release through the CLI and return its directory."""
    root = tmp_path_factory.mktemp("releases")
    options = "--first-day 2024-02-26 --last-day 2024-03-03 --langs all,en --dims 4,8"
    main(f"release --root {root} --release week-9 --data {data_dir} {options}".split())
    return root / "week_9"


@pytest.fixture
def release(spark, finished, tmp_path):
    """Return a copy of the finished release, with a sibling copy named `other`."""
    for name in ("week_9", "other"):
        shutil.copytree(finished, tmp_path / name)
    return Release(spark, str(tmp_path), "week-9")


def parts(directory):
    return {part.relative_to(directory) for part in Path(directory).rglob("part-*")}


def changed_folders(before, after):
    return {str(part.parent) for part in before ^ after}


def test_corpora_are_gzip_text_without_timestamps_or_clients(finished, data_dir):
    for lang, sql in (
        ("all", releases_sql.ITEM_CORPUS_SQL),
        ("en", releases_sql.TITLE_CORPUS_SQL),
    ):
        files = (finished / "corpora" / f"lang={lang}").glob("part-*")
        text = "".join(gzip.decompress(part.read_bytes()).decode() for part in files)
        assert sorted(text.split("\n")[:-1]) == sorted(
            read_release_corpus(data_dir, sql)
        )


def read_release_corpus(data_dir, sql):
    lines_sql = f"SELECT row_number() OVER () AS line_no, * FROM ({releases_sql.READER_HISTORIES_SQL})"
    return run_sql(data_dir, f"WITH history_lines AS ({lines_sql}) FROM ({sql})")[
        "line"
    ].to_pylist()


def test_text_and_binary_models_match(release):
    text_dir = Path(release.path) / "vector_text" / "lang=en" / "dim=8"
    text = "".join(part.read_text() for part in sorted(text_dir.glob("part-*")))
    header, *lines = (line.split(" ") for line in text.split("\n")[:-1])
    binary_rows = rows(release.read_models([("en", 8)]), "rank", "token", "vector")
    assert header == [str(len(binary_rows)), "8"]
    assert [line[0] for line in lines] == [token for _, token, _ in binary_rows]
    text_vectors = np.array([line[1:] for line in lines], float)
    assert np.allclose(
        text_vectors, [vector for _, _, vector in binary_rows], rtol=0, atol=1e-6
    )


def test_rerun_overwrites_only_requested_partitions(release, tmp_path):
    before = parts(tmp_path)
    stages.run_release(
        release,
        ["corpora", "models"],
        langs=["en"],
        dims=[4],
        settings=FAST_TRAINING_SETTINGS,
    )
    assert changed_folders(before, parts(tmp_path)) == {
        "week_9/corpora/lang=en",
        "week_9/vectors/lang=en/dim=4",
        "week_9/vector_text/lang=en/dim=4",
    }
    other_release = Release(release.spark, str(tmp_path), "other")
    assert rows(stages.build_inventory(release)) == rows(
        stages.build_inventory(other_release)
    )


def test_empty_results_overwrite_existing_outputs(release, data_dir):
    stages.build_histories(
        release, data_dir, *RELEASE_DAYS, ReaderRules(min_readers=10**6)
    )
    options = {"langs": ["all", "en"], "dims": [4, 8]}
    stages.run_release(release, ["corpora", "models"], resume=True, **options)
    assert rows(stages.build_inventory(release), "n_rows") == [0] * 7
    text_dir = Path(release.path) / "vector_text" / "lang=all" / "dim=4"
    assert "".join(part.read_text() for part in text_dir.glob("part-*")) == "0 4\n"


def test_incomplete_output_is_rejected_and_rebuilt_on_resume(release, tmp_path):
    expected_inventory = rows(stages.build_inventory(release))
    (Path(release.path) / "corpora" / "lang=en" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteOutput, match="half written; run the corpora stage"):
        stages.build_models(release, ["en"], [4])
    before = parts(tmp_path)
    options = {"langs": ["all", "en"], "dims": [4, 8]}
    stages.run_release(release, ["corpora", "models"], resume=True, **options)
    changed = changed_folders(before, parts(tmp_path))
    assert len(changed) == 5 and all("lang=en" in directory for directory in changed)
    assert rows(stages.build_inventory(release)) == expected_inventory


@pytest.mark.parametrize(
    ("change", "rebuilt"),
    [
        ({}, set()),
        ({"last_day": RELEASE_DAYS[0]}, {"histories", "corpora/lang=en"}),
        (
            {"reader_rules": ReaderRules(min_readers=60)},
            {"histories", "corpora/lang=en"},
        ),
        ({"session_rules": SessionRules(gap_seconds=60)}, {"corpora/lang=en"}),
    ],
    ids=["nothing", "days", "readers", "gap"],
)
def test_resume_rebuilds_outputs_affected_by_changed_arguments(
    release, data_dir, change, rebuilt
):
    before = parts(release.path)
    date_range = dict(zip(("first_day", "last_day"), RELEASE_DAYS))
    options = (
        {"data_dir": data_dir, "langs": ["en"], "resume": True} | date_range | change
    )
    stages.run_release(release, ["histories", "corpora"], **options)
    assert changed_folders(before, parts(release.path)) == rebuilt


def test_resume_trains_only_incomplete_or_stale_models(release, monkeypatch):
    trained = []
    monkeypatch.setattr(
        stages, "build_models", lambda _, *args: trained.extend(product(*args[:2]))
    )
    for partition in ("lang=all/dim=4", "lang=en/dim=8"):
        (Path(release.path) / "vectors" / partition / "_SUCCESS").unlink()
    options = {"langs": ["all", "en"], "dims": [4, 8], "resume": True}
    stages.run_release(release, ["models"], **options)
    assert trained == [("all", 4), ("en", 8)]
    stages.run_release(release, ["models"], settings=FAST_TRAINING_SETTINGS, **options)
    assert len(trained) == 2 + 4


def test_stage_cleans_up_scratch_tables(spark, small_data_dir, tmp_path):
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    before = set(checkpoint_root.glob("trailvec-*"))
    stages.build_histories(
        Release(spark, str(tmp_path), "a"), small_data_dir, *RELEASE_DAYS
    )
    assert set(checkpoint_root.glob("trailvec-*")) <= before
    assert [entry.name for entry in (tmp_path / "a").iterdir()] == ["histories"]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            "histories --release a --data x --first-day 2024-02-26",
            "required: --last-day",
        ),
        ("histories --release a --data x --first-day 2024-02-30", "invalid .* value"),
        (
            "release --release a --stages corpora,models --langs en",
            "models stage needs dims",
        ),
        (
            "release --release a --langs en --dims 5",
            "histories stage needs data_dir, first_day",
        ),
        ("release --release a --stages plots", "no stage 'plots'"),
        ("corpus --release a --lang en", "is missing; run the histories stage"),
        ("corpus --release ../a --lang en", "must be a letter or digit"),
        ("train --release a --lang ../en --dims 5", "must be a letter or digit"),
        ("train --release a --lang en --dims 0", "must be positive"),
    ],
)
def test_cli_rejects_invalid_arguments_before_writing(
    spark, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments.split(), "--root", str(tmp_path)])
    assert exc_info.value.code == 2
    assert re.search(message, capsys.readouterr().err)
    assert not any(tmp_path.iterdir())


def test_release_is_searchable_from_cli(release, tmp_path, data_dir, capsys):
    title = rows(release.read_models([("en", 8)]), "rank", "token")[0][1]
    model_args = f"--root {tmp_path} --release week-9 --lang en --dim 8 --top 3 --min-score -1".split()
    main(["similar", *model_args, "--tokens", title])
    assert capsys.readouterr().out.count(f"{title}|") == 3
    main(["related", *model_args, "--data", data_dir, "--titles", title])
    assert title in capsys.readouterr().out
