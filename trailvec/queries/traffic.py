"""Queries on the raw request log."""

from pyspark.sql import DataFrame, SparkSession

from trailvec.functions.times import log_day
from trailvec.operators import pageviews, sketches, traffic
from trailvec.plans import request_log
from trailvec.plans.release import build_views, read_release_inputs
from trailvec.queries.current import RELEASE_DAYS, create_temp_release
from trailvec.sources.scratch import create_scratch_folder
from trailvec.sources.tables import read_date_range, read_table, table_path


def scan_request_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by day and return daily volumes for the release date range."""
    output_dir = create_scratch_folder(spark)
    request_log.store_by_day(read_table(spark, data_dir, "request_log"), output_dir)
    return traffic.compute_daily_volumes(
        read_date_range(spark, output_dir, "request_log", *RELEASE_DAYS)
    )


def audit_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate rows per day, and quarantine the unusable rows."""
    return request_log.audit(
        spark, table_path(data_dir, "request_log"), create_scratch_folder(spark)
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (gateways and crawlers) that send more than 0.2% of all requests."""
    return sketches.find_heavy_clients(read_table(spark, data_dir, "request_log"))


def daily_title_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human views per log day and requested title, without resolving redirects."""
    requests = read_table(spark, data_dir, "request_log")
    return traffic.count_title_views(requests, log_day().alias("log_day"))


def unmapped_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 100 most viewed titles that have no item id and so enter no corpus."""
    table_names = ("request_log", "redirects", "sitelinks")
    return traffic.find_unmapped_titles(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def redirect_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each article's views that arrive through redirects."""
    requests = read_table(spark, data_dir, "request_log")
    return traffic.compute_redirect_traffic(
        requests, read_table(spark, data_dir, "redirects")
    )


def canonical_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all human article views, with redirects resolved and item ids attached."""
    table_names = ("request_log", "redirects", "sitelinks")
    return pageviews.build_canonical_pageviews(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def editor_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients that opened an edit form within the release date range."""
    return pageviews.find_editor_clients(
        read_date_range(spark, data_dir, "request_log", *RELEASE_DAYS)
    )


def clients_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct readers per item in the release date range and check for minimum support."""
    requests, redirects, sitelinks, _ = read_release_inputs(
        spark, data_dir, *RELEASE_DAYS
    )
    return pageviews.count_clients_per_item(
        pageviews.build_reader_pageviews(requests, redirects, sitelinks)
    )


def eligible_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release's views after applying all cleaning rules."""
    release = create_temp_release(spark)
    build_views(release, data_dir, *RELEASE_DAYS)
    return release.read_views()


def request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and clients remaining after each of the release's cleaning rules."""
    return traffic.request_funnel(*read_release_inputs(spark, data_dir, *RELEASE_DAYS))
