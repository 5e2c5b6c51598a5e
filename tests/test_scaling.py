"""Physical plans and partitioning scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from trailvec.operators import pageviews, sessions, timelines
from trailvec.operators.ranking import number_rows
from trailvec.operators.skew import join_dimension
from trailvec.plans import request_log
from trailvec.queries import articles, corpus, traffic, vectors
from trailvec.sources.tables import read_table

ROWS = 90_000


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def shuffled_widely(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "20")


def max_partition_fraction(df):
    partition_sizes = rows(df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == ROWS
    return max(partition_sizes) / ROWS


def test_skewed_join_spreads_duplicate_rows_across_partitions(spark, shuffled_widely):
    facts = spark.range(ROWS, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    dimension = spark.range(ROWS).toDF("key")
    assert max_partition_fraction(facts.join(dimension, "key")) > 0.33
    assert max_partition_fraction(join_dimension(facts, dimension, ["key"])) < 0.12


def test_hot_client_key_is_spread_across_partitions(spark, shuffled_widely):
    views = spark.range(ROWS).selectExpr(
        "if(id % 3 = 0, 0, id) AS who", "timestamp_seconds(id) ts"
    )
    lagged_views = timelines.summarize_timelines(views, ["who"], ["ts"], lambda df: df)
    assert (
        max_partition_fraction(
            lagged_views.filter("previous IS NULL OR previous.ts < ts")
        )
        < 0.06
    )
    assert (
        lagged_views.filter("who = 0 AND ts - previous.ts = INTERVAL 3 SECONDS").count()
        == ROWS / 3 - 1
    )


def test_large_group_is_numbered_without_gaps(spark, shuffled_widely):
    numbered = number_rows(spark.range(ROWS), [], [F.desc("id")], "place")
    assert numbered.filter(f"place = {ROWS} - id").count() == ROWS


def test_date_filters_use_partition_pruning_and_predicate_pushdown(
    spark, small_data_dir, plan
):
    partitioned_plan = plan(traffic.scan_request_days(spark, small_data_dir))
    assert re.search(r"PartitionFilters: \[[^]]*day", partitioned_plan)
    assert "ReadSchema: struct<ts:timestamp,is_pageview:boolean>" in partitioned_plan
    unpartitioned_plan = plan(traffic.editor_clients(spark, small_data_dir))
    assert (
        "GreaterThanOrEqual(day,26)" in unpartitioned_plan
        and "StringContains(uri_query" in unpartitioned_plan
    )


def test_paths_are_decoded_once_and_small_tables_cause_no_shuffle(
    spark, small_data_dir, plan
):
    plan_text = plan(traffic.canonical_pageviews(spark, small_data_dir))
    assert plan_text.count("UrlCodec") == 1
    assert "hashpartitioning" not in plan_text


def test_request_log_is_shuffled_once_without_broadcast_joins(
    spark, small_data_dir, plan, as_if_large
):
    table_names = ("request_log", "redirects", "sitelinks")
    views = pageviews.build_canonical_pageviews(
        *(read_table(spark, small_data_dir, name) for name in table_names)
    )
    plan_above_scan = plan(views).partition("request_log.parquet")[0]
    assert plan_above_scan.count("Exchange") == 1 and "Broadcast" not in plan(views)


def count_file_scans(spark, name, job):
    """Run a job and count scans of files matching `name` in the initial plans of its queries."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.range(1).count()
    listener_bus.waitUntilEmpty()
    first_id = status_store.executionsList().last().executionId() + 1
    job()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        first_id, status_store.executionsList().last().executionId() + 1
    )
    plans = (
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    )
    initial_plans = (
        plan_text.rpartition("== Initial Plan ==")[2] for plan_text in plans
    )
    return sum(
        len(re.findall(f"FileScan.*Location: [^]]*{name}", plan_text))
        for plan_text in initial_plans
    )


@pytest.mark.parametrize(
    ("query", "name", "scans"),
    [
        (traffic.eligible_pageviews, "request_log", 2),
    ],
)
def test_jobs_avoid_redundant_input_scans(
    spark, small_data_dir, configure, as_if_large, query, name, scans
):
    configure("spark.sql.maxMetadataStringLength", "10000")
    configure("spark.sql.ui.explainMode", "simple")
    assert (
        count_file_scans(spark, name, lambda: query(spark, small_data_dir).collect())
        == scans
    )


@pytest.mark.parametrize("query", [articles.titles_to_items, articles.items_to_titles])
def test_lookups_semi_join_sitelinks_before_shuffle(spark, small_data_dir, plan, query):
    plan_text = plan(query(spark, small_data_dir))
    assert plan_text.count("hashpartitioning") == 1
    assert "LeftSemi" in plan_text.partition("hashpartitioning")[2]


def test_negative_samples_share_one_join(spark, small_data_dir, plan):
    assert plan(corpus.negative_samples(spark, small_data_dir)).count("Join [slot") == 1


def test_corpus_lines_are_built_without_shuffle_or_python_udfs(
    spark, small_data_dir, plan
):
    lines = read_table(spark, small_data_dir, "history_lines")
    plan_text = plan(sessions.build_corpus_lines(lines, ["all", "en"]))
    assert not re.search("Exchange|Python|Arrow", plan_text)
    assert plan_text.count("split(requests") == 1


@pytest.mark.parametrize("operator", [timelines.sessionize, timelines.collapse_repeats])
def test_non_skewed_clients_require_one_shuffle(spark, small_data_dir, plan, operator):
    assert (
        plan(operator(read_table(spark, small_data_dir, "article_views"))).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [vectors.neighbour_table, vectors.similar_to_tokens, vectors.similar_to_vectors],
)
def test_similarity_search_avoids_cross_join(spark, small_data_dir, plan, query):
    plan_text = plan(query(spark, small_data_dir))
    assert not re.search("CartesianProduct|NestedLoop", plan_text)
    assert re.search("WindowGroupLimit .* Partial", plan_text)


def test_negative_samples_are_not_shuffled(spark, small_data_dir, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    plan_text = plan(corpus.negative_samples(spark, small_data_dir))
    plan_above_join, join_node, _ = plan_text.partition("BroadcastHashJoin [slot")
    assert join_node and "Exchange" not in plan_above_join


def test_request_log_is_partitioned_by_day_without_sort(
    spark, small_data_dir, tmp_path
):
    request_log.store_by_day(
        read_table(spark, small_data_dir, "request_log"), str(tmp_path)
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    assert "WriteFiles" in write_execution.physicalPlanDescription()
    assert "Sort" not in write_execution.physicalPlanDescription()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
