"""Release pipeline stages: request log to histories, histories to corpora, corpora to models.

Each stage reads the previous stage's stored output, so stages can run together or separately.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.functions.text import tokenize_line
from trailvec.operators import histories, pageviews, sessions, training
from trailvec.operators.corpus import count_tokens
from trailvec.operators.skew import materialize_for_size_estimate
from trailvec.rules import ReaderRules, SessionRules, TrainingSettings
from trailvec.sources.release import OutputKey, Release
from trailvec.sources.scratch import materialize, scratch_scope
from trailvec.sources.tables import read_date_range, read_table

# Stages in execution order, mapped to their required arguments.
STAGE_REQUIRED_ARGS = {
    "histories": ("data_dir", "first_day", "last_day"),
    "corpora": ("langs",),
    "models": ("langs", "dims"),
}


def read_release_inputs(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date
) -> list[DataFrame]:
    """Read the requests in the date range, plus the redirects, sitelinks and page properties."""
    requests = read_date_range(spark, data_dir, "request_log", first_day, last_day)
    dimension_tables = ("redirects", "sitelinks", "page_props")
    return [
        requests,
        *(read_table(spark, data_dir, table) for table in dimension_tables),
    ]


def _build_publishable_views(
    requests: DataFrame,
    redirects: DataFrame,
    sitelinks: DataFrame,
    page_props: DataFrame,
    rules: ReaderRules,
) -> DataFrame:
    articles = materialize_for_size_estimate(
        pageviews.mark_disambiguation(sitelinks, page_props)
    )
    reader_views = materialize(
        pageviews.build_reader_pageviews(requests, redirects, articles, rules)
    )
    return pageviews.filter_publishable_views(reader_views, rules)


@scratch_scope()
def build_views(
    release: Release,
    data_dir: str,
    first_day: date,
    last_day: date,
    rules: ReaderRules = ReaderRules(),
) -> None:
    """Write eligible readers' views as typed rows for analyses that need clients and timestamps."""
    views = _build_publishable_views(
        *read_release_inputs(release.spark, data_dir, first_day, last_day), rules
    )
    release.write_views(histories.filter_clients_by_activity(views, rules))


@scratch_scope()
def build_histories(
    release: Release,
    data_dir: str,
    first_day: date,
    last_day: date,
    rules: ReaderRules = ReaderRules(),
) -> None:
    """Write one anonymized history per eligible reader in the date range."""
    requests, *dimension_tables = read_release_inputs(
        release.spark, data_dir, first_day, last_day
    )
    requests, fingerprint_rules = pageviews.with_client_fingerprints(requests, rules)
    views = _build_publishable_views(requests, *dimension_tables, fingerprint_rules)
    release.write_histories(
        histories.encode_histories(
            histories.build_client_histories(views, fingerprint_rules)
        )
    )
    release.note_recipe((), (data_dir, first_day, last_day, rules))


def build_corpora(
    release: Release, langs: Sequence[str], rules: SessionRules = SessionRules()
) -> DataFrame:
    """Sessionize the stored histories, write one corpus per language, and return the sessions."""
    langs = list(dict.fromkeys(langs))
    corpora = materialize(
        sessions.build_corpus_lines(release.read_histories(), langs, rules)
    )
    release.write_corpora(corpora, langs)
    for lang in langs:
        release.note_recipe((lang,), rules)
    return corpora


@scratch_scope()
def build_models(
    release: Release,
    langs: Sequence[str],
    dims: Sequence[int],
    settings: TrainingSettings = TrainingSettings(),
) -> None:
    """Train and save one model per stored corpus and embedding dimension."""
    langs = list(dict.fromkeys(langs))
    dims = list(dict.fromkeys(dims))
    if min(dims) < 1:
        raise ValueError(f"dimensions must be positive, not {dims}")
    models = training.train_negative_sampling(
        release.read_corpora(langs), dims, settings
    )
    release.write_models(models, langs, dims)
    for model_key in product(langs, dims):
        release.note_recipe(model_key, settings)


def run_release(
    release: Release,
    stages: Sequence[str] = tuple(STAGE_REQUIRED_ARGS),
    *,
    data_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    langs: Sequence[str] = (),
    dims: Sequence[int] = (),
    resume: bool = False,
    reader_rules: ReaderRules = ReaderRules(),
    session_rules: SessionRules = SessionRules(),
    settings: TrainingSettings = TrainingSettings(),
) -> None:
    """Check that all selected stages have their required arguments, then run them in order.

    Outputs are overwritten by default. With `resume`, complete outputs built from the same
    arguments and input are skipped, so an interrupted run continues where it left off.
    """
    _validate_stages(
        stages,
        data_dir=data_dir,
        first_day=first_day,
        last_day=last_day,
        langs=langs,
        dims=dims,
    )

    def needs_build(output_key: OutputKey, arguments: object) -> bool:
        return not (resume and release.is_current(output_key, arguments))

    if "histories" in stages and needs_build(
        (), (data_dir, first_day, last_day, reader_rules)
    ):
        build_histories(release, data_dir, first_day, last_day, reader_rules)
    if "corpora" in stages and (
        corpus_langs := [lang for lang in langs if needs_build((lang,), session_rules)]
    ):
        with scratch_scope():
            build_corpora(release, corpus_langs, session_rules)
    if "models" in stages:
        langs_by_pending_dims = defaultdict(list)
        for lang in langs:
            langs_by_pending_dims[
                tuple(dim for dim in dims if needs_build((lang, dim), settings))
            ].append(lang)
        langs_by_pending_dims.pop((), None)
        for pending_dims, model_langs in langs_by_pending_dims.items():
            build_models(release, model_langs, pending_dims, settings)


def _validate_stages(stages: Sequence[str], **arguments: object) -> None:
    if not stages:
        raise ValueError(
            f"choose at least one of the stages {', '.join(STAGE_REQUIRED_ARGS)}"
        )
    for stage in stages:
        if stage not in STAGE_REQUIRED_ARGS:
            raise ValueError(
                f"there is no stage {stage!r}; choose from {', '.join(STAGE_REQUIRED_ARGS)}"
            )
        if missing := [
            name for name in STAGE_REQUIRED_ARGS[stage] if not arguments[name]
        ]:
            raise ValueError(f"the {stage} stage needs {', '.join(missing)}")


def build_inventory(release: Release) -> DataFrame:
    """Count the rows and values (records, tokens or vector elements) in each complete output."""
    langs = release.stored_corpora()
    model_keys = release.stored_models()
    output_names = [f"vectors_{lang}_{dim}" for lang, dim in model_keys]
    sizes = release.read_models(model_keys).selectExpr(
        "concat_ws('_', 'vectors', lang, dim) AS output", "size(vector) AS size"
    )
    if langs:
        output_names += [f"corpus_{lang}" for lang in langs]
        lines = release.read_corpora(langs)
        sizes = sizes.union(
            lines.select(F.expr("'corpus_' || lang"), F.size(tokenize_line("line")))
        )
    if release.has_histories():
        output_names.append("histories")
        record_count = F.size(
            F.array_remove(histories.split_history_records("requests"), "")
        )
        sizes = sizes.union(
            release.read_histories().select(F.lit("histories"), record_count)
        )
    output_placeholders = release.spark.tvf.explode(
        F.lit(output_names).cast("array<string>")
    )
    return (
        sizes.union(output_placeholders.selectExpr("col", "int(NULL)"))
        .groupBy("output")
        .agg(
            F.expr("count(size) AS n_rows"),
            F.expr("coalesce(sum(size), 0) AS n_values"),
        )
    )


def list_tokens(
    release: Release, langs: Sequence[str], dims: Sequence[int]
) -> DataFrame:
    """List every corpus token per dimension, with its rank and vector if it is in the model."""
    join_keys = ["lang", "dim", "token"]
    return (
        count_tokens(release.read_corpora(langs))
        .withColumn("dim", F.explode(F.lit(list(dims))))
        .join(
            release.read_models(list(product(langs, dims))).drop("n"), join_keys, "left"
        )
        .select(*join_keys, "n", "rank", "vector")
    )
