"""DuckDB reference SQL that computes the final results of the `streams` queries in batch."""

from trailvec.queries.corpus_sql import TOKENS_CTES
from trailvec.queries.sessions_sql import TIMED_VIEWS_CTE
from trailvec.queries.traffic_sql import (
    CANONICAL_VIEWS_CTES,
    CLIENT_COLUMNS,
    IS_HUMAN_VIEW,
)

READER_PAGEVIEWS_SQL = f"""WITH {CANONICAL_VIEWS_CTES}
SELECT * FROM canonical
ANTI JOIN (SELECT * FROM request_log WHERE contains(uri_query, 'action=edit')) USING ({CLIENT_COLUMNS})"""

HOURLY_TRAFFIC_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, normalized_host.project AS lang,
       count(*) AS n_requests, count(*) FILTER ({IS_HUMAN_VIEW}) AS n_human_views,
       count(*) FILTER (contains(uri_query, 'action=edit')) AS n_edit_requests
FROM (SELECT DISTINCT * FROM request_log WHERE ts IS NOT NULL) GROUP BY ALL"""

ITEM_READERS_SQL = f"""
SELECT id, count(*) AS n_clients, count(*) >= 50 AS supported,
       list(first_ts ORDER BY first_ts NULLS LAST)[50] AS supported_at
FROM (SELECT id, min(ts) AS first_ts FROM article_views GROUP BY id, {CLIENT_COLUMNS})
GROUP BY id"""

STREAMED_SESSIONS_SQL = f"""WITH {TIMED_VIEWS_CTE},
paused AS (
    SELECT *, at_second - lag(at_second) OVER (PARTITION BY who ORDER BY place) AS pause
    FROM timed),
cut AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY who ORDER BY place) AS cuts
    FROM paused),
screened AS (
    SELECT * FROM cut
    QUALIFY NOT bool_or(id = 'Q5296') OVER (PARTITION BY who, cuts)
        AND title IS DISTINCT FROM lag(title) OVER (PARTITION BY who, cuts ORDER BY place))
SELECT string_agg(id, ' ' ORDER BY place) AS line, count(*)::INT AS n_tokens
FROM screened GROUP BY who, cuts HAVING count(*) BETWEEN 2 AND 29"""

TOKEN_COUNTS_SQL = f"WITH {TOKENS_CTES} SELECT * FROM counts WHERE n >= 50"
