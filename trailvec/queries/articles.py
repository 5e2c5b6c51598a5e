"""Queries on the article and item dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.operators import entities, redirects, sitelinks
from trailvec.plans import dimensions
from trailvec.queries.current import DUMP_DAY
from trailvec.rules import MAIN_LANGUAGES
from trailvec.sources.files import replace_table
from trailvec.sources.scratch import create_scratch_folder
from trailvec.sources.tables import read_table
from trailvec.sources.text import replace_text


def extract_sitelinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sitelinks from the entity dump for `DUMP_DAY`."""
    scratch_dir = create_scratch_folder(spark)
    dump = _read_dumps(spark, data_dir).filter(F.col("as_of") == DUMP_DAY)
    replace_text(dump.select("body"), f"{scratch_dir}/dumps/{DUMP_DAY}")
    dimensions.extract_sitelinks(spark, f"{scratch_dir}/dumps", DUMP_DAY, scratch_dir)
    return read_table(spark, scratch_dir, "sitelinks")


def merge_sitelink_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sitelinks with each later dump's renames, inserts and deletes applied."""
    table = dimensions.SitelinkTable(spark, create_scratch_folder(spark))
    table.start_from(read_table(spark, data_dir, "sitelinks"))
    dumps = _read_dumps(spark, data_dir)
    for day in sorted(row.as_of for row in dumps.select("as_of").distinct().collect()):
        table.merge_dump(dumps.filter(F.col("as_of") == day), day)
    return table.read()


def import_language_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the main languages' exports and count rows and titles per table and language."""
    scratch_dir = create_scratch_folder(spark)
    for table in dimensions.EXPORTED_TABLES:
        replace_table(
            read_table(spark, data_dir, table),
            f"{scratch_dir}/exports/{table}",
            ["lang"],
        )
    dimensions.import_languages(
        spark, f"{scratch_dir}/exports", MAIN_LANGUAGES, scratch_dir
    )
    return dimensions.summarize_import(spark, scratch_dir, MAIN_LANGUAGES)


def parse_entity_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract item ids and English titles from stored entity API responses."""
    responses = read_table(spark, data_dir, "entity_json").filter("source = 'api'")
    return entities.extract_response_titles(responses, "en")


def titles_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the titles in `lookups` to item ids."""
    lookups = read_table(spark, data_dir, "lookups").select(
        "lookup_id", "lang", "title"
    )
    matches = sitelinks.titles_to_items(
        lookups, read_table(spark, data_dir, "sitelinks")
    )
    return matches.select("lookup_id", "id", "lang", "title")


def items_to_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the item ids in `lookups` to titles in the requested language."""
    lookups = read_table(spark, data_dir, "lookups").select("lookup_id", "lang", "id")
    matches = sitelinks.items_to_titles(
        lookups, read_table(spark, data_dir, "sitelinks")
    )
    return matches.select("lookup_id", "title", "id", "lang")


def excluded_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapped articles excluded from all corpora, with the exclusion reasons."""
    page_props = read_table(spark, data_dir, "page_props")
    return sitelinks.find_excluded_articles(
        read_table(spark, data_dir, "sitelinks"), page_props
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the redirects and sitelinks tables."""
    sitelinks_df = read_table(spark, data_dir, "sitelinks")
    return sitelinks.find_duplicate_keys(
        read_table(spark, data_dir, "redirects"), sitelinks_df
    )


def resolve_redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging chains that lead to a cycle."""
    return redirects.resolve_chains(read_table(spark, data_dir, "redirects"))


def _read_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_json").filter("source = 'dump'")
