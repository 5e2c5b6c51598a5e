"""Build reading sessions and article vectors from an encyclopedia's request log."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.operators import neighbours, published, recommendations
from trailvec.operators.index import search_index
from trailvec.operators.linear import DEFAULT_COMPONENTS
from trailvec.operators.ranking import top_n_per_group
from trailvec.plans import corpora, daily, dimensions, models, request_log
from trailvec.plans import release as stages
from trailvec.rules import (
    ALL_LANGUAGES,
    HIGH_SIMILARITY_THRESHOLD,
    NUM_NEIGHBOURS,
    SIMILARITY_THRESHOLD,
    ReaderRules,
    TrainingSettings,
)
from trailvec.session import get_session
from trailvec.sources.files import IncompleteOutput
from trailvec.sources.index_files import read_index
from trailvec.sources.release import Release
from trailvec.sources.scratch import materialize
from trailvec.sources.tables import read_table, table_path
from trailvec.streaming.counts import CorpusVocabulary, HourlyTraffic, ItemReaders
from trailvec.streaming.pageviews import CanonicalViews, ReaderViews
from trailvec.streaming.sessions import ReadingSessions

MAX_DISPLAY_ROWS = 100

# Options that identify a model: either text files, or a release and a dimension.
MODEL_OPTIONS = "source root release dim"

DAILY_TABLES = {
    "item-views": daily.DailyItemViews,
    "sessions": daily.DailySessions,
    "reader-sketches": daily.DailyReaderSketches,
}

STREAM_JOBS = {
    "canonical-views": CanonicalViews,
    "reader-views": ReaderViews,
    "hourly-traffic": HourlyTraffic,
    "item-readers": ItemReaders,
    "sessions": ReadingSessions,
    "vocabulary": CorpusVocabulary,
}


def names(text: str) -> list[str]:
    """Parse a comma-separated list of strings."""
    return text.split(",")


def numbers(text: str) -> list[int]:
    """Parse a comma-separated list of integers."""
    return [int(number) for number in names(text)]


# An option without a default is required, unless a command lists it as optional.
OPTIONS = {
    "data": {"help": "the data folder, with one <table>.parquet per input table"},
    "root": {"help": "the folder that holds the releases"},
    "release": {"help": "the name of the release"},
    "source": {"help": "the file or folder to read"},
    "out": {"help": "the folder to write"},
    "first-day": {"type": date.fromisoformat, "help": "the first log day, YYYY-MM-DD"},
    "last-day": {"type": date.fromisoformat, "help": "the last log day, included"},
    "day": {"type": date.fromisoformat, "help": "the day, YYYY-MM-DD"},
    "lang": {"help": f"a language, or '{ALL_LANGUAGES}' for items over all languages"},
    "langs": {"type": names, "help": "comma-separated languages"},
    "dim": {"type": int, "help": "the model's number of dimensions"},
    "dims": {"type": numbers, "help": "comma-separated numbers of dimensions"},
    "stages": {
        "type": names,
        "default": list(stages.STAGE_REQUIRED_ARGS),
        "help": "the stages to run",
    },
    "resume": {
        "action": "store_true",
        "default": False,
        "help": "keep completed outputs",
    },
    "min-readers": {
        "type": int,
        "default": ReaderRules.min_readers,
        "help": "needed per item",
    },
    "min-count": {
        "type": int,
        "default": TrainingSettings.min_count,
        "help": "needed per token",
    },
    "tokens": {"nargs": "+", "help": "item ids or titles, as the model spells them"},
    "titles": {"nargs": "+", "help": "titles of articles"},
    "top": {
        "type": int,
        "default": NUM_NEIGHBOURS,
        "help": "how many neighbours to find",
    },
    "min-score": {
        "type": float,
        "default": None,
        "help": "the cosine that they must exceed",
    },
    "components": {
        "type": int,
        "default": DEFAULT_COMPONENTS,
        "help": "principal axes to map from",
    },
    "table": {"choices": list(DAILY_TABLES), "help": "the table to keep"},
    "job": {"choices": list(STREAM_JOBS), "help": "the job to run"},
    "files-per-batch": {
        "type": int,
        "default": None,
        "help": "by default, 256 GB of them",
    },
    "name": {"help": "a function in trailvec.queries, such as traffic.request_funnel"},
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: list[tuple[Command, list[str], list[str]]] = []


def command(options: str, optional: str = "") -> Callable[[Command], Command]:
    """Register a subcommand with the given `OPTIONS`. Any DataFrame it returns is previewed."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, options.split(), optional.split()))
        return handler

    return register


@command(
    "root release stages resume min-readers min-count",
    "data first-day last-day langs dims",
)
def release(spark: SparkSession, args: Namespace) -> None:
    """Run the selected stages of a release: histories, corpora and models."""
    stages.run_release(
        _get_release(spark, args),
        args.stages,
        data_dir=args.data,
        first_day=args.first_day,
        last_day=args.last_day,
        langs=args.langs or (),
        dims=args.dims or (),
        resume=args.resume,
        reader_rules=ReaderRules(min_readers=args.min_readers),
        settings=TrainingSettings(min_count=args.min_count),
    )


@command("root release data first-day last-day min-readers")
def views(spark: SparkSession, args: Namespace) -> None:
    """Write a release's eligible reader views as typed rows."""
    rules = ReaderRules(min_readers=args.min_readers)
    stages.build_views(
        _get_release(spark, args), args.data, args.first_day, args.last_day, rules
    )


@command("root release data first-day last-day min-readers")
def histories(spark: SparkSession, args: Namespace) -> None:
    """Build a release's anonymized histories from a date range of the request log."""
    rules = ReaderRules(min_readers=args.min_readers)
    stages.build_histories(
        _get_release(spark, args), args.data, args.first_day, args.last_day, rules
    )


@command("root release lang")
def corpus(spark: SparkSession, args: Namespace) -> None:
    """Sessionize a release's histories into the corpus for one language."""
    stages.build_corpora(_get_release(spark, args), [args.lang])


@command("root release lang dims min-count")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train models on one corpus of a release."""
    settings = TrainingSettings(min_count=args.min_count)
    stages.build_models(_get_release(spark, args), [args.lang], args.dims, settings)


@command("root release")
def inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a release's outputs."""
    return stages.build_inventory(_get_release(spark, args)).orderBy("output")


@command("lang tokens top min-score", f"{MODEL_OPTIONS} out")
def similar(spark: SparkSession, args: Namespace) -> None:
    """Find the nearest neighbours of the given tokens in a text model or a release's model."""
    model = _deduplicate_tokens(_load_model_rows(spark, args, args.lang))
    queries = spark.createDataFrame(
        [(args.lang, token) for token in args.tokens], ["lang", "token"]
    )
    min_score = SIMILARITY_THRESHOLD if args.min_score is None else args.min_score
    results = neighbours.search_by_token(queries, model, args.top, min_score)
    _write_or_show_results(
        results.drop("lang").orderBy("token", "position"),
        len(args.tokens) * args.top,
        args,
    )


@command("data lang titles top min-score", f"{MODEL_OPTIONS} out")
def related(spark: SparkSession, args: Namespace) -> None:
    """Find articles related to the given titles in any language, using an item model."""
    model = _deduplicate_tokens(_load_model_rows(spark, args, ALL_LANGUAGES))
    rows = [(title, args.lang, title) for title in args.titles]
    queries = spark.createDataFrame(rows, ["lookup_id", "lang", "title"])
    sitelinks = read_table(spark, args.data, "sitelinks")
    min_score = HIGH_SIMILARITY_THRESHOLD if args.min_score is None else args.min_score
    results = recommendations.find_similar_titles(
        queries, sitelinks, model, args.top, min_score
    )
    ordered = results.withColumnRenamed("lookup_id", "search").orderBy(
        "search", "position"
    )
    _write_or_show_results(ordered, len(args.titles) * args.top, args)


@command("source lang data top min-score out")
def search_files(spark: SparkSession, args: Namespace) -> None:
    """Run the item and title queries in the lookups table against the text models in --source."""
    tables = (read_table(spark, args.data, name) for name in ("lookups", "sitelinks"))
    model_rows = _load_model_rows(spark, args, args.lang)
    published.search_models(
        model_rows, *tables, args.top, args.min_score
    ).write.parquet(args.out)


@command("lang components out", MODEL_OPTIONS)
def map_model(spark: SparkSession, args: Namespace) -> None:
    """Compute a map layout of text models or a release's model from their principal components."""
    model_rows = _load_model_rows(spark, args, args.lang)
    published.compute_model_layouts(model_rows, args.components).write.parquet(args.out)


@command("lang out", MODEL_OPTIONS)
def build_index(spark: SparkSession, args: Namespace) -> None:
    """Build and write a search index for a text model or a release's model."""
    models.store_index(
        _deduplicate_tokens(_load_model_rows(spark, args, args.lang)), args.out
    )


@command("source data out")
def search(spark: SparkSession, args: Namespace) -> None:
    """Run the vector queries in the lookups table against the index in --source."""
    queries = read_table(spark, args.data, "lookups").select("lookup_id", "vector")
    search_index(read_index(spark, args.source), queries, ["lookup_id"]).write.parquet(
        args.out
    )


@command("data out")
def export_vectors(spark: SparkSession, args: Namespace) -> None:
    """Export a data folder's models in text format."""
    models.export_text(read_table(spark, args.data, "token_vectors"), args.out)


@command("source out")
def load_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load text models as a validated table of unit vectors."""
    return models.load_text(spark, args.source, args.out)


@command("source out")
def compact_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write binary copies of text models."""
    return models.load_text(spark, args.source, args.out, normalize=False)


@command("data out")
def language_corpora(spark: SparkSession, args: Namespace) -> None:
    """Build a title corpus for each language from a data folder's article views."""
    corpora.store_language_corpora(
        read_table(spark, args.data, "article_views"), args.out
    )


@command("source data")
def store_log(spark: SparkSession, args: Namespace) -> None:
    """Write raw requests to a data folder, partitioned by log day."""
    request_log.store_by_day(spark.read.parquet(args.source), args.data)


@command("source out")
def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a request log and quarantine invalid rows."""
    return request_log.audit(spark, args.source, args.out).orderBy("log_day", "status")


@command("source day data")
def extract_sitelinks(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a data folder's sitelinks with those from the entity dump in <source>/<day>."""
    dimensions.extract_sitelinks(spark, args.source, args.day, args.data)


@command("source day data out")
def merge_sitelinks(spark: SparkSession, args: Namespace) -> None:
    """Merge the dump in <source>/<day> into a table initialized from a data folder's sitelinks."""
    table = dimensions.SitelinkTable(spark, args.out)
    table.start_from(read_table(spark, args.data, "sitelinks"))
    table.merge_dump(dimensions.read_dump(spark, args.source, args.day), args.day)


@command("source langs data")
def import_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import the page, redirect and page-property exports for the given languages."""
    dimensions.import_languages(spark, args.source, args.langs, args.data)
    return dimensions.summarize_import(spark, args.data, args.langs).orderBy(
        "table_name", "lang"
    )


@command("table day data out")
def take_in(spark: SparkSession, args: Namespace) -> None:
    """Ingest one log day of article views into a daily table."""
    table = DAILY_TABLES[args.table](spark, args.out)
    table.take_in(read_table(spark, args.data, "article_views"), args.day)


@command("job data out files-per-batch")
def stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files added to a data folder since the streaming job's last run."""
    job_cls = STREAM_JOBS[args.job]
    static_tables = (
        read_table(spark, args.data, table) for table in job_cls.fixed_tables
    )
    source_path = table_path(args.data, job_cls.source_table)
    job_cls(spark, args.out, *static_tables).catch_up(source_path, args.files_per_batch)


@command("name data", "out")
def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a built-in query on a data folder; show the result or write it to a new --out folder."""
    module_name, _, function_name = args.name.partition(".")
    try:
        query_fn = getattr(
            import_module(f"trailvec.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(f"there is no query {args.name!r}") from None
    result = query_fn(spark, args.data)
    return result.write.parquet(args.out) if args.out else result


def _get_release(spark: SparkSession, args: Namespace) -> Release:
    return Release(spark, args.root, args.release)


def _load_model_rows(spark: SparkSession, args: Namespace, lang: str) -> DataFrame:
    """Load the model specified by `MODEL_OPTIONS`, using the schema of loaded vector files."""
    if args.source:
        return materialize(models.read_text(spark, args.source)).withColumn(
            "lang", F.lit(lang)
        )
    if not (args.root and args.release and args.dim):
        raise ValueError(
            "name a model with --source, or with --root, --release and --dim"
        )
    model = _get_release(spark, args).read_models([(lang, args.dim)])
    return model.select(
        F.lit(args.release).alias("file_name"), "rank", "token", "vector", "lang"
    )


def _deduplicate_tokens(df: DataFrame) -> DataFrame:
    """Keep the last row for each token. All vectors must have the same dimension."""
    if df.select(F.size("vector")).distinct().count() > 1:
        raise ValueError("the files hold models of several widths; name those of one")
    return top_n_per_group(
        df, ["token"], [F.desc("file_name"), F.desc("rank")], 1
    ).drop("position")


def _write_or_show_results(results: DataFrame, max_rows: int, args: Namespace) -> None:
    """Write search results to a new --out folder if given; otherwise show them untruncated."""
    if args.out:
        results.write.parquet(args.out)
    else:
        results.show(max_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="trailvec", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for handler, options, optional in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        for option in options + optional:
            required = option not in optional and "default" not in OPTIONS[option]
            subparser.add_argument(f"--{option}", required=required, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a message and status 2 on invalid arguments or missing inputs."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.run(get_session(), args)
    except (ValueError, FileNotFoundError, IncompleteOutput) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=80)
