"""Queries that read a table as a file stream and return the result once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from trailvec.sources.scratch import create_scratch_folder
from trailvec.sources.tables import read_table, table_path
from trailvec.streaming.counts import CorpusVocabulary, HourlyTraffic, ItemReaders
from trailvec.streaming.job import StreamJob
from trailvec.streaming.pageviews import CanonicalViews, ReaderViews
from trailvec.streaming.sessions import ReadingSessions


def stream_canonical_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build human article views with item ids from the request log stream."""
    return _run_stream_to_completion(CanonicalViews, spark, data_dir)


def stream_reader_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reader views, retracting a client's views as soon as it makes an edit request."""
    return _run_stream_to_completion(ReaderViews, spark, data_dir)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated requests, human views and edits per hour and language."""
    return _run_stream_to_completion(HourlyTraffic, spark, data_dir)


def stream_item_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each item's running distinct client count and the time it reached 50."""
    return _run_stream_to_completion(ItemReaders, spark, data_dir)


def stream_reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of views into anonymized corpus lines."""
    return _run_stream_to_completion(ReadingSessions, spark, data_dir)


def stream_corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running token counts for each corpus."""
    return _run_stream_to_completion(CorpusVocabulary, spark, data_dir)


def _run_stream_to_completion(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    static_tables = (
        read_table(spark, data_dir, table) for table in job_class.fixed_tables
    )
    job = job_class(spark, create_scratch_folder(spark), *static_tables)
    return job.catch_up(table_path(data_dir, job_class.source_table))
