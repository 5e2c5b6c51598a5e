"""Settings and helpers for the current release, shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailvec.rules import ALL_LANGUAGES
from trailvec.sources.release import Release
from trailvec.sources.scratch import create_scratch_folder
from trailvec.sources.tables import read_language

# The release's first and last log day, entity dump date, and published corpora and dimensions.
RELEASE_DAYS = (date(2024, 2, 26), date(2024, 3, 3))
DUMP_DAY = date(2024, 3, 4)
RELEASE_LANGS = (ALL_LANGUAGES, "en")
RELEASE_DIMS = (50, 100, 300)


def create_temp_release(spark: SparkSession) -> Release:
    """Create an empty release for `RELEASE_DAYS` in a scratch directory."""
    return Release(
        spark, create_scratch_folder(spark), "_".join(map(date.isoformat, RELEASE_DAYS))
    )


def read_item_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored corpus of item ids."""
    return read_language(spark, data_dir, "session_lines", ALL_LANGUAGES)


def read_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored item embeddings."""
    return read_language(spark, data_dir, "token_vectors", ALL_LANGUAGES)
