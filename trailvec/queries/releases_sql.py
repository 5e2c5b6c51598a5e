"""DuckDB reference SQL for the queries in `releases`."""

from trailvec.queries.sessions_sql import (
    ENCODED_HISTORIES_SELECT,
    HISTORY_RECORDS_CTES,
    PUBLISHED_SESSIONS_CTES,
)
from trailvec.queries.traffic_sql import CLEANED_VIEWS_CTES

_HISTORY_SELECT = """
SELECT line_no AS who, id, lang, title, CASE WHEN is_timed THEN epoch(ts) END AS at_second,
       row_number() OVER (ORDER BY written, id, lang, title) AS place
FROM records"""

READER_HISTORIES_SQL = f"WITH {CLEANED_VIEWS_CTES} {ENCODED_HISTORIES_SELECT}"

ITEM_CORPUS_SQL = f"""WITH {HISTORY_RECORDS_CTES}, history AS ({_HISTORY_SELECT}), {PUBLISHED_SESSIONS_CTES}
SELECT ids AS line, n AS n_tokens FROM published"""

TITLE_CORPUS_SQL = f"""WITH {HISTORY_RECORDS_CTES}, history AS ({_HISTORY_SELECT} WHERE lang = 'en'),
{PUBLISHED_SESSIONS_CTES}
SELECT titles AS line, n AS n_tokens FROM published"""

RELEASE_INVENTORY_SQL = f"""
WITH history_lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, requests FROM ({READER_HISTORIES_SQL})),
corpora AS (
    SELECT 'all' AS lang, * FROM ({ITEM_CORPUS_SQL})
    UNION ALL SELECT 'en', * FROM ({TITLE_CORPUS_SQL})),
frequent AS (
    SELECT * FROM (SELECT lang, unnest(split(line, ' ')) AS token FROM corpora)
    GROUP BY ALL HAVING count(*) >= 50),
langs AS (SELECT unnest(['all', 'en']) AS lang)
SELECT 'histories' AS output, count(*) AS n_rows,
       coalesce(sum(len(split(nullif(requests, ''), '||'))), 0)::BIGINT AS n_values
FROM history_lines
UNION ALL
SELECT 'corpus_' || lang, count(line), coalesce(sum(n_tokens), 0)::BIGINT
FROM langs LEFT JOIN corpora USING (lang) GROUP BY lang
UNION ALL
SELECT 'vectors_' || lang || '_' || dim, count(token), count(token) * dim
FROM (SELECT lang, unnest([10, 20]) AS dim FROM langs) LEFT JOIN frequent USING (lang)
GROUP BY lang, dim"""
