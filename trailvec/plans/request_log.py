"""Ingest and audit the raw request log."""

from pyspark.sql import DataFrame, SparkSession

from trailvec.operators import traffic
from trailvec.rules import LOG_DAY_COLUMNS
from trailvec.sources.files import replace_partitions, replace_table
from trailvec.sources.tables import validate_schema, table_path

MAX_OPEN_WRITERS = 16
ROW_GROUP_BYTES = 16 << 20

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def store_by_day(requests: DataFrame, data_dir: str) -> None:
    """Write requests partitioned by log day, overwriting only the partitions in the input.

    Each task keeps one writer open per day to avoid a shuffle or sort. A task falls back to
    sorting its remaining rows only if it sees more than `MAX_OPEN_WRITERS` days.
    """
    validated_requests = validate_schema(requests, "request_log")
    conf = requests.sparkSession.conf
    write_options = {"parquet.block.size": str(ROW_GROUP_BYTES)}
    original_max_writers = conf.get(_MAX_WRITERS_CONF)
    conf.set(_MAX_WRITERS_CONF, max(int(original_max_writers), MAX_OPEN_WRITERS + 1))
    try:
        replace_partitions(
            validated_requests,
            table_path(data_dir, "request_log"),
            LOG_DAY_COLUMNS,
            **write_options,
        )
    finally:
        conf.set(_MAX_WRITERS_CONF, original_max_writers)


def audit(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Validate the schema, write invalid rows to `<output_dir>/quarantine`, and count by status."""
    requests = validate_schema(spark.read.parquet(log_path), "request_log")
    replace_table(traffic.find_invalid_requests(requests), f"{output_dir}/quarantine")
    return traffic.count_requests_by_status(requests)
