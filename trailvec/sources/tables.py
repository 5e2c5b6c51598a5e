"""Schemas and readers for the input tables.

A data folder holds one Parquet file or folder per table, named `<table>.parquet`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailvec.functions.times import logged_between

_LOG_DAY_SCHEMA = "year int, month int, day int"
CLIENT_SCHEMA = "client_ip string, user_agent string, x_forwarded_for string"

SCHEMAS = {
    "request_log": f"""{_LOG_DAY_SCHEMA}, ts timestamp, {CLIENT_SCHEMA},
        normalized_host struct<project: string, project_class: string>,
        uri_path string, uri_query string,
        is_pageview boolean, webrequest_source string, agent_type string""",
    "article_views": f"""{_LOG_DAY_SCHEMA}, {CLIENT_SCHEMA},
        ts timestamp, lang string, title string, id string""",
    "history_lines": "line_no bigint, requests string",
    "session_lines": "line_no bigint, lang string, line string",
    "sitelinks": "id string, lang string, title string",
    "redirects": """lang string, rd_from_page_title string, rd_from_page_namespace int,
        rd_to_page_title string, rd_to_page_namespace int""",
    "page_props": "lang string, page_title string, page_namespace int, propname string",
    "site_pages": """page_id bigint, lang string, page_namespace int, page_title string,
        lead_text string, links array<string>""",
    "entity_json": "source string, as_of date, body string",
    "token_vectors": "token string, lang string, rank bigint, vector array<double>",
    "vector_lines": "line_no bigint, file_name string, lang string, line string",
    "lookups": """lookup_id bigint, lang string, title string, target_lang string, id string,
        vector array<double>""",
}

# The embedding dimension of the models in `token_vectors`.
EMBEDDING_DIM = 50


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `table` from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_date_range(
    spark: SparkSession, data_dir: str, table: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the rows logged between `start_date` and `end_date`, inclusive."""
    return read_table(spark, data_dir, table).filter(
        logged_between(start_date, end_date)
    )


def read_language(
    spark: SparkSession, data_dir: str, table: str, lang: str
) -> DataFrame:
    """Read the rows of `table` for one language, corpus or model."""
    return read_table(spark, data_dir, table).filter(F.col("lang") == lang)


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `df`, or raise `SchemaMismatchError` listing each mismatch."""
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)
