"""Storage layout for the output of each stage of a release."""

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.operators.vector_text import format_lines
from trailvec.sources import files, text
from trailvec.sources.tables import SCHEMAS

MODEL_SCHEMA = (
    "token string, n bigint, rank bigint, vector array<double>, lang string, dim int"
)
_MODEL_KEYS = ["lang", "dim"]
_RECIPE_FILE = "_recipe.json"

# Identifies an output: () for the histories, (lang,) for a corpus, (lang, dim) for a model.
OutputKey = tuple[()] | tuple[str] | tuple[str, int]


class Release:
    """A release stored under `<root>/<name>`, with each `-` in the name replaced by `_`.

    views/                      eligible reader views, Parquet; not for publication
    histories/                  one anonymous history per line of text
    corpora/lang=L/             one session per line of gzip text
    vectors/lang=L/dim=D/       a model as Parquet
    vector_text/lang=L/dim=D/   the same model as text

    Each write overwrites only its own output. Every folder's `_SUCCESS` marker is written last,
    and reading a folder without one raises `IncompleteOutput`. A lineage file next to the
    marker, `_recipe.json`, records the stage's arguments and the run that produced its input.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        if not root or not name:
            raise ValueError("a release needs a root folder and a name")
        self.spark = spark
        self.path = (
            f"{root.rstrip('/')}/{files.validate_folder_name(name).replace('-', '_')}"
        )

    def write_views(self, views: DataFrame) -> None:
        """Write the eligible reader views."""
        files.replace_table(views, f"{self.path}/views")

    def read_views(self) -> DataFrame:
        """Read the stored reader views."""
        folder = self._require(f"{self.path}/views", "views")
        return self.spark.read.schema(SCHEMAS["article_views"]).parquet(folder)

    def write_histories(self, histories: DataFrame) -> None:
        """Write the encoded histories in `requests`, dropping all other columns."""
        text.replace_text(histories.select("requests"), f"{self.path}/histories")

    def read_histories(self) -> DataFrame:
        """Read the stored histories into a `requests` column."""
        folder = self._require(f"{self.path}/histories", "histories")
        return text.read_lines(self.spark, folder, "requests").drop("line_no")

    def has_histories(self) -> bool:
        """Return whether the histories have been fully written."""
        return files.is_complete(self.spark, f"{self.path}/histories")

    def write_corpora(self, corpora: DataFrame, langs: Sequence[str]) -> None:
        """Write the corpus for each of `langs`. A corpus with no lines is stored as empty."""
        lines = corpora.filter(F.col("lang").isin(*langs)).select("lang", "line")
        partitions = [[lang] for lang in langs]
        path = f"{self.path}/corpora"
        files.replace_partitions(
            lines, path, ["lang"], partitions, "text", compression="gzip"
        )
        for lang in langs:
            self._mark_complete(self._corpus_folder(lang))

    def read_corpora(self, langs: Sequence[str]) -> DataFrame:
        """Read the corpora for `langs` as `line_no`, `line` and `lang` columns."""

        def read_corpus(lang: str) -> DataFrame:
            folder = self._require(self._corpus_folder(lang), "corpora")
            return text.read_lines(self.spark, folder).withColumn("lang", F.lit(lang))

        return reduce(DataFrame.union, map(read_corpus, langs))

    def stored_corpora(self) -> list[str]:
        """Return the languages whose corpus has been fully written."""
        langs = self._partition_values(f"{self.path}/corpora")
        return [
            lang
            for lang in langs
            if files.is_complete(self.spark, self._corpus_folder(lang))
        ]

    def write_models(
        self, models: DataFrame, langs: Sequence[str], dims: Sequence[int]
    ) -> None:
        """Write each (lang, dim) model as Parquet and text, even if it has no tokens."""
        keys = list(product(langs, dims))
        files.replace_partitions(models, f"{self.path}/vectors", _MODEL_KEYS, keys)
        stored_df = self._load_models(keys)
        lines = format_lines(stored_df, _MODEL_KEYS)
        files.replace_partitions(
            lines, f"{self.path}/vector_text", _MODEL_KEYS, keys, "text"
        )
        nonempty_keys = {
            tuple(row) for row in stored_df.select(*_MODEL_KEYS).distinct().collect()
        }
        for lang, dim in keys:
            text_folder = self._model_folder("vector_text", lang, dim)
            if (lang, dim) not in nonempty_keys:
                files.write_note(
                    self.spark, f"{text_folder}/part-00000.txt", f"0 {dim}\n"
                )
            self._mark_complete(text_folder)
            self._mark_complete(self._model_folder("vectors", lang, dim))

    def read_models(self, keys: Sequence[tuple[str, int]]) -> DataFrame:
        """Read the models for the given (lang, dim) keys."""
        for lang, dim in keys:
            self._require(self._model_folder("vectors", lang, dim), "models")
        return self._load_models(keys)

    def stored_models(self) -> list[tuple[str, int]]:
        """Return the (lang, dim) keys of the models that have been fully written."""
        return [
            (lang, int(dim))
            for lang in self._partition_values(f"{self.path}/vectors")
            for dim in self._partition_values(f"{self.path}/vectors/lang={lang}")
            if files.is_complete(self.spark, self._model_folder("vectors", lang, dim))
        ]

    def note_recipe(self, key: OutputKey, arguments: object) -> None:
        """Record the lineage of a newly written output: its run ID, arguments and upstream run."""
        lineage = {
            "run": uuid.uuid4().hex,
            "made_with": self._made_with(key, arguments),
        }
        files.write_note(
            self.spark, f"{self._folder(key)}/{_RECIPE_FILE}", json.dumps(lineage)
        )

    def is_current(self, key: OutputKey, arguments: object) -> bool:
        """Return whether an output is complete and matches the current input and `arguments`."""
        lineage_matches = self._recipe(key).get("made_with") == self._made_with(
            key, arguments
        )
        return lineage_matches and files.is_complete(self.spark, self._folder(key))

    def _made_with(self, key: OutputKey, arguments: object) -> dict:
        upstream_run_id = self._recipe(key[:-1]).get("run") if key else None
        return {"arguments": repr(arguments), "input_run": upstream_run_id}

    def _recipe(self, key: OutputKey) -> dict:
        path = f"{self._folder(key)}/{_RECIPE_FILE}"
        if not files.exists(self.spark, path):
            return {}
        try:
            return json.loads(files.read_text_file(self.spark, path))
        except json.JSONDecodeError:
            # The run was interrupted while writing the lineage file.
            return {}

    def _folder(self, key: OutputKey) -> str:
        if len(key) == 2:
            return self._model_folder("vectors", *key)
        return self._corpus_folder(*key) if key else f"{self.path}/histories"

    def _load_models(self, keys: Sequence[tuple[str, int]]) -> DataFrame:
        folders = (self._model_folder("vectors", lang, dim) for lang, dim in keys)
        existing = [folder for folder in folders if files.exists(self.spark, folder)]
        options = {"basePath": f"{self.path}/vectors"} if existing else {}
        return (
            self.spark.read.schema(MODEL_SCHEMA).options(**options).parquet(*existing)
        )

    def _corpus_folder(self, lang: str) -> str:
        return files.partition_path(f"{self.path}/corpora", ["lang"], [lang])

    def _model_folder(self, dataset: str, lang: str, dim: int | str) -> str:
        return files.partition_path(f"{self.path}/{dataset}", _MODEL_KEYS, [lang, dim])

    def _partition_values(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, folder)
        return [name.partition("=")[2] for name in names if "=" in name]

    def _mark_complete(self, folder: str) -> None:
        files.write_note(self.spark, f"{folder}/{files.SUCCESS_MARKER}")

    def _require(self, folder: str, stage: str) -> str:
        return files.require_complete(
            self.spark, folder, f"run the {stage} stage first"
        )
