"""Load the article dimension tables: sitelinks, pages, redirects and page properties."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.operators.entities import entity_sitelinks, parse_dump
from trailvec.operators.skew import join_dimension
from trailvec.sources import files
from trailvec.sources.delta_table import DeltaTable
from trailvec.sources.scratch import materialize, scratch_scope
from trailvec.sources.tables import SCHEMAS, read_table, table_path
from trailvec.sources.text import read_lines

# Tables exported for each language, mapped to their title column.
EXPORTED_TABLES = {
    "site_pages": "page_title",
    "redirects": "rd_from_page_title",
    "page_props": "page_title",
}


def read_dump(spark: SparkSession, dump_dir: str, day: date) -> DataFrame:
    """Read the lines of the entity dump at `<dump_dir>/<day>` into a `body` column."""
    return read_lines(spark, f"{dump_dir}/{day.isoformat()}", "body").drop("line_no")


@scratch_scope()
def extract_sitelinks(
    spark: SparkSession, dump_dir: str, day: date, data_dir: str
) -> None:
    """Overwrite the sitelinks table from one day's dump and quarantine rejected lines."""
    entities = _parse_and_quarantine(
        read_dump(spark, dump_dir, day), table_path(data_dir, "rejected_entities")
    )
    files.replace_table(entity_sitelinks(entities), table_path(data_dir, "sitelinks"))


class SitelinkTable:
    """Sitelinks updated incrementally from dumps. `as_of` is the dump date, null for initial rows.

    Each merge writes only that dump's sitelinks, plus a null-title marker row for each item in
    the dump. The marker supersedes the item's earlier rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._table = DeltaTable(
            spark, path, f"{SCHEMAS['sitelinks']}, as_of date", _get_latest_rows
        )

    def read(self) -> DataFrame:
        """Return the current sitelinks."""
        return self._table.read().filter("title IS NOT NULL")

    def start_from(self, sitelinks: DataFrame) -> None:
        """Initialize a new table from previously loaded sitelinks."""
        initial_rows = sitelinks.distinct().withColumn("as_of", F.expr("date(NULL)"))
        self._table.add(date.min.isoformat(), lambda: initial_rows)

    @scratch_scope()
    def merge_dump(self, lines: DataFrame, day: date) -> None:
        """Merge one day's dump, replacing all sitelinks of each item it contains.

        Dumps must be merged in chronological order. Merging the same dump again is a no-op.
        """

        def build_changes() -> DataFrame:
            if self._table.last_change() > day.isoformat():
                raise ValueError(
                    f"a later dump than that of {day} has already been merged"
                )
            entities = _parse_and_quarantine(
                lines, f"{self._path}/rejected/as_of={day}"
            )
            item_markers = entities.select("id").distinct()
            rows = entity_sitelinks(entities).unionByName(
                item_markers, allowMissingColumns=True
            )
            return rows.withColumn("as_of", F.lit(day))

        self._table.add(day.isoformat(), build_changes)


def _get_latest_rows(changes: DataFrame) -> DataFrame:
    latest_dates = (
        changes.filter("title IS NULL")
        .groupBy("id")
        .agg(F.expr("max(as_of) AS latest"))
    )
    joined = join_dimension(changes, latest_dates, ["id"], "left")
    return joined.filter("as_of <=> latest").drop("latest")


def _parse_and_quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse a dump once, quarantine the rejected lines, and return the valid entities."""
    rejected_body = F.expr("if(id IS NULL, body, NULL) AS body")
    parsed = materialize(parse_dump(lines).select("id", "sitelinks", rejected_body))
    files.replace_table(parsed.filter("id IS NULL").select("body"), quarantine_path)
    return parsed.filter("id IS NOT NULL")


def import_languages(
    spark: SparkSession, export_dir: str, langs: Sequence[str], data_dir: str
) -> None:
    """Import the Parquet exports at `<export_dir>/<table>/lang=<lang>` into a data directory.

    Each partition in `langs` is overwritten, or cleared if it has no export. Others are unchanged.
    """
    partitions = [[lang] for lang in dict.fromkeys(langs)]
    if not partitions:
        raise ValueError("name at least one language to import")
    for table in EXPORTED_TABLES:
        if not files.exists(spark, f"{export_dir}/{table}"):
            raise FileNotFoundError(f"{export_dir} has no exports of {table}")
    for table in EXPORTED_TABLES:
        base_path = f"{export_dir}/{table}"
        export_paths = (
            files.partition_path(base_path, ["lang"], values) for values in partitions
        )
        existing_paths = [path for path in export_paths if files.exists(spark, path)]
        df = (
            spark.read.schema(SCHEMAS[table])
            .option("basePath", base_path)
            .parquet(*existing_paths)
        )
        files.replace_partitions(df, table_path(data_dir, table), ["lang"], partitions)


def summarize_import(
    spark: SparkSession, data_dir: str, langs: Sequence[str]
) -> DataFrame:
    """Count the rows and distinct titles per imported table and language."""
    langs_df = spark.tvf.explode(F.lit(list(dict.fromkeys(langs)))).toDF("lang")

    def summarize_table(table: str) -> DataFrame:
        title_count = F.count_distinct(EXPORTED_TABLES[table]).alias("n_titles")
        df = read_table(spark, data_dir, table)
        counts = df.groupBy("lang").agg(F.expr("count(*) AS n_rows"), title_count)
        return langs_df.join(counts, "lang", "left").select(
            F.lit(table).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map(summarize_table, EXPORTED_TABLES)).fillna(0)
