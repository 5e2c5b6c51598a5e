"""Sketch estimates stay within their documented error bounds."""

import pytest

from tests.support import rows, run_sql
from trailvec.operators.sketches import (
    find_heavy_clients,
    reader_sketches,
    estimate_rolling_readers,
)
from trailvec.queries import sessions, traffic
from trailvec.queries.traffic_sql import CLIENT_COLUMNS


def test_heavy_clients_against_exact_counts(spark, any_data_dir):
    exact = run_sql(
        any_data_dir,
        f"SELECT {CLIENT_COLUMNS}, count(*) AS n FROM request_log GROUP BY ALL",
    )
    exact_counts = {tuple(row.values())[:3]: row["n"] for row in exact.to_pylist()}
    total = sum(exact_counts.values())
    estimates = {
        row[:3]: row[3]
        for row in rows(traffic.approx_heavy_clients(spark, any_data_dir))
    }
    assert {client for client, n in exact_counts.items() if n > 0.002 * total} <= set(
        estimates
    )
    for client, estimate in estimates.items():
        assert exact_counts[client] >= 0.001 * total
        assert abs(estimate - exact_counts[client]) <= 0.001 * total


def test_heavy_clients_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 3 = 0 THEN 'gate' WHEN id % 450 = 1 THEN 'bot' ELSE string(id) END"
    requests = spark.range(300_000, numPartitions=5).selectExpr(
        f"{ip_expr} AS client_ip", "string(NULL) AS user_agent", "'' AS x_forwarded_for"
    )
    estimates = dict(rows(find_heavy_clients(requests), "client_ip", "est_requests"))
    assert estimates == {
        "gate": pytest.approx(100_000, abs=300),
        "bot": pytest.approx(667, abs=300),
    }


def test_rolling_readers_against_exact_counts(spark, any_data_dir):
    exact = run_sql(
        any_data_dir,
        f"""WITH visits AS (
                SELECT DISTINCT id, make_date(year, month, day) AS log_day, {CLIENT_COLUMNS}
                FROM article_views)
            SELECT d.id, d.log_day, count(DISTINCT ({CLIENT_COLUMNS})) AS n
            FROM (SELECT DISTINCT id, log_day FROM visits) d
            JOIN visits v ON v.id = d.id AND v.log_day BETWEEN d.log_day - 2 AND d.log_day
            GROUP BY ALL""",
    )
    exact_counts = {(row["id"], row["log_day"]): row["n"] for row in exact.to_pylist()}
    estimates = {
        row[:2]: row[2]
        for row in rows(sessions.approx_item_readers(spark, any_data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=1)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    views = spark.range(200_000).selectExpr(
        "2024 AS year",
        "2 AS month",
        "int(1 + id % 2) AS day",
        "'Q1' AS item",
        "id DIV 2 AS who",
    )
    sketches = reader_sketches(views.withColumnRenamed("item", "id"), ["who"])
    assert max(map(len, rows(sketches, "sketch"))) < 10_000
    assert (
        rows(estimate_rolling_readers(sketches), "est_clients")
        == [pytest.approx(100_000, rel=0.05)] * 2
    )


@pytest.mark.parametrize(
    "query", [traffic.approx_heavy_clients, sessions.approx_item_readers]
)
def test_empty_tables_return_no_estimates(spark, empty_data_dir, query):
    assert rows(query(spark, empty_data_dir)) == []
