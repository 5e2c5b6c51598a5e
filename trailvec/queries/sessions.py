"""Queries on article views: histories, sessions and readership."""

from pyspark.sql import DataFrame, SparkSession

from trailvec.operators import (
    histories,
    pageviews,
    readership,
    sessions,
    spans,
    timelines,
)
from trailvec.plans import corpora, daily
from trailvec.rules import ALL_LANGUAGES
from trailvec.sources.scratch import create_scratch_folder
from trailvec.sources.tables import read_language, read_table


def client_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each eligible client's views into one ordered history."""
    return histories.build_client_histories(
        read_table(spark, data_dir, "article_views")
    )


def encode_view_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build anonymized, encoded histories from mapped views when the raw log is unavailable."""
    views = read_table(spark, data_dir, "article_views")
    flagged_views = pageviews.mark_disambiguation(
        views, read_table(spark, data_dir, "page_props")
    )
    publishable_views = pageviews.filter_publishable_views(flagged_views)
    return histories.encode_histories(
        histories.build_client_histories(publishable_views)
    )


def history_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored history records and lines affected by each type of parse error."""
    return histories.count_records_by_status(
        read_table(spark, data_dir, "history_lines")
    )


def parse_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored history lines into typed request rows and quarantine malformed records."""
    lines = read_table(spark, data_dir, "history_lines")
    return corpora.store_history_records(lines, create_scratch_folder(spark))


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse a client's consecutive views of a title into the first view and a run length."""
    return timelines.collapse_repeats(read_table(spark, data_dir, "article_views"))


def sessionize_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each client's views into sessions at inactivity gaps of more than 30 minutes."""
    return timelines.sessionize(read_table(spark, data_dir, "article_views"))


def reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishable sessions as ordered article records, without timestamps or client ids."""
    return sessions.anonymize_sessions(
        sessions.build_reading_sessions(client_histories(spark, data_dir))
    )


def language_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the title corpus for every language in one run."""
    views = read_table(spark, data_dir, "article_views")
    return corpora.store_language_corpora(views, create_scratch_folder(spark))


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and usable sizes across inactivity gap thresholds."""
    return spans.sweep_session_gaps(read_table(spark, data_dir, "article_views"))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the time between a client's views, per language."""
    return timelines.compute_gap_quantiles(read_table(spark, data_dir, "article_views"))


def blocklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure corpus loss from dropping the sessions, or entire clients, with a front page view."""
    return timelines.compute_blocklist_impact(
        read_table(spark, data_dir, "article_views")
    )


def language_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often readers switch to the same item in another language."""
    return timelines.count_language_switches(
        read_table(spark, data_dir, "article_views")
    )


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 items by readership growth."""
    return readership.find_trending_items(read_table(spark, data_dir, "article_views"))


def missing_article_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language, return the top 100 items by readership that have no article in it."""
    views = read_table(spark, data_dir, "article_views")
    return readership.rank_missing_articles(
        views, read_table(spark, data_dir, "sitelinks")
    )


def language_vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item model's coverage of each language's articles and views."""
    return readership.compute_vector_coverage(
        read_table(spark, data_dir, "sitelinks"),
        read_table(spark, data_dir, "article_views"),
        read_language(spark, data_dir, "token_vectors", ALL_LANGUAGES),
    )


def approx_item_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per item over a rolling three-day window from daily sketches."""
    sketches = daily.DailyReaderSketches(spark, create_scratch_folder(spark))
    sketches.take_in(read_table(spark, data_dir, "article_views"))
    return sketches.read()


def upsert_daily_item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert view counts per item and day, one log day at a time."""
    return _load_incrementally(
        daily.DailyItemViews(spark, create_scratch_folder(spark)), spark, data_dir
    )


def extend_sessions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's sessions incrementally, one log day at a time."""
    return _load_incrementally(
        daily.DailySessions(spark, create_scratch_folder(spark)), spark, data_dir
    )


def _load_incrementally(
    table: daily.DailyItemViews | daily.DailySessions,
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    views = read_table(spark, data_dir, "article_views")
    for day in daily.list_log_days(views):
        table.take_in(views, day)
    return table.read()
