"""DuckDB reference SQL for the queries in `traffic`."""

CLIENT_COLUMNS = "client_ip, user_agent, x_forwarded_for"

IS_HUMAN_VIEW = """is_pageview AND webrequest_source = 'text' AND agent_type = 'user'
    AND normalized_host.project_class = 'encyclopedia'"""

_IN_RELEASE_RANGE = (
    "make_date(year, month, day) BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'"
)

# `url_decode` fails on invalid UTF-8, so split the path into plain text and percent-encoded
# characters (possibly truncated), and replace each chunk that cannot be decoded with U+FFFD.
_UTF8_CONTINUATION_PATTERN = "(?:%[89AB][0-9A-F])"
_PATH_CHUNK_PATTERN = (
    f"(?i)[^%]+|%(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_PATTERN}|%E(?:0%[AB].|[1-9A-F]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}?"
    f"|%F(?:0%[9AB].|[1-3]{_UTF8_CONTINUATION_PATTERN}|4%8.){_UTF8_CONTINUATION_PATTERN}{{0,2}}|%.."
)

_TITLED_VIEWS_CTES = f"""
decoded AS (
    SELECT *, normalized_host.project AS lang,
           array_to_string(list_transform(
               regexp_extract_all(replace(uri_path, '+', ' '), '{_PATH_CHUNK_PATTERN}'),
               lambda piece: coalesce(try(url_decode(piece)), chr(65533))), '') AS path
    FROM request_log
    WHERE {IS_HUMAN_VIEW} AND regexp_full_match(uri_path, '(?:[^%]|%[0-9A-Fa-f]{{2}})*')),
titled AS (
    SELECT *, regexp_extract(path, '/wiki/(.*)', 1) AS raw_title FROM decoded
    WHERE raw_title <> ''),
hops AS (
    SELECT lang, rd_from_page_title AS raw_title, rd_to_page_title AS target FROM redirects
    WHERE rd_from_page_namespace = 0 AND rd_to_page_namespace = 0)"""

CANONICAL_VIEWS_CTES = f"""{_TITLED_VIEWS_CTES},
canonical AS (
    SELECT year, month, day, {CLIENT_COLUMNS}, ts, lang, title, id
    FROM (SELECT *, coalesce(target, raw_title) AS title
          FROM titled LEFT JOIN hops USING (lang, raw_title))
    JOIN sitelinks USING (lang, title))"""

# Filters `readers` down to the views that are eligible for publication.
PUBLISHABLE_VIEWS_CTES = f"""
items AS (
    SELECT id, count(DISTINCT ({CLIENT_COLUMNS})) AS n_clients, count(*) AS n_views,
           n_clients >= 50 AS supported
    FROM readers GROUP BY id),
supported AS (SELECT * FROM readers WHERE id IN (SELECT id FROM items WHERE supported)),
unambiguous AS (
    SELECT * FROM supported v WHERE NOT EXISTS (
        SELECT 1 FROM page_props p
        WHERE p.lang = v.lang AND page_title = title
          AND page_namespace = 0 AND propname = 'disambiguation')),
clean_titles AS (
    SELECT * FROM unambiguous WHERE NOT contains(title, 'disambig') AND NOT contains(title, ':')),
bounded AS (
    SELECT * FROM clean_titles QUALIFY count(*) OVER (PARTITION BY {CLIENT_COLUMNS}) BETWEEN 2 AND 1000)"""

CLEANED_VIEWS_CTES = f"""{CANONICAL_VIEWS_CTES},
in_range AS (SELECT * FROM request_log WHERE {_IN_RELEASE_RANGE}),
mapped AS (SELECT * FROM canonical WHERE {_IN_RELEASE_RANGE}),
readers AS (
    SELECT * FROM mapped
    ANTI JOIN (SELECT * FROM in_range WHERE contains(uri_query, 'action=edit')) USING ({CLIENT_COLUMNS})),
{PUBLISHABLE_VIEWS_CTES}"""

DAILY_VOLUMES_SQL = f"""
SELECT make_date(year, month, day) AS log_day, count(*) AS n_requests,
       count(*) FILTER (is_pageview) AS n_pageviews, min(ts) AS first_ts, max(ts) AS last_ts
FROM request_log WHERE {_IN_RELEASE_RANGE} GROUP BY ALL"""

REQUEST_STATUS_COUNTS_SQL = """
SELECT make_date(year, month, day) AS log_day,
       CASE WHEN ts IS NULL THEN 'no_time'
            WHEN normalized_host.project IS NULL OR normalized_host.project_class IS NULL
                THEN 'no_host'
            WHEN uri_path IS NULL THEN 'no_path'
            WHEN NOT regexp_full_match(uri_path, '(?:[^%]|%[0-9A-Fa-f]{2})*') THEN 'bad_escape'
            WHEN client_ip IS NULL OR user_agent IS NULL OR x_forwarded_for IS NULL
                THEN 'partial_client'
            WHEN make_timestamp(epoch_us(ts))::DATE < make_date(year, month, day) THEN 'late'
            ELSE 'ok' END AS status,
       sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats
FROM (SELECT *, count(*) AS copies FROM request_log GROUP BY ALL)
GROUP BY ALL"""

DAILY_TITLE_VIEWS_SQL = f"""WITH {_TITLED_VIEWS_CTES}
SELECT make_date(year, month, day) AS log_day, lang, raw_title, count(*) AS n_views
FROM titled GROUP BY ALL"""

UNMAPPED_TITLES_SQL = f"""WITH {_TITLED_VIEWS_CTES},
counted AS (
    SELECT lang, coalesce(target, raw_title) AS title, count(*) AS n_views
    FROM titled
    LEFT JOIN (SELECT lang, raw_title, min(target) AS target FROM hops GROUP BY ALL)
        USING (lang, raw_title)
    WHERE lang IS NOT NULL GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY n_views DESC, title)::INT AS position,
       title, n_views
FROM counted ANTI JOIN sitelinks USING (lang, title)
QUALIFY position <= 100"""

REDIRECT_TRAFFIC_SQL = f"""WITH {_TITLED_VIEWS_CTES}
SELECT lang, coalesce(target, raw_title) AS title,
       count(*) - count(target) AS n_direct, count(target) AS n_redirected,
       count(DISTINCT raw_title) FILTER (target IS NOT NULL) AS n_aliases,
       count(target) / count(*) AS redirected_share
FROM titled
LEFT JOIN (SELECT lang, raw_title, min(target) AS target FROM hops
           WHERE target <> raw_title GROUP BY ALL) USING (lang, raw_title)
GROUP BY ALL HAVING count(target) > 0"""

CANONICAL_PAGEVIEWS_SQL = f"WITH {CANONICAL_VIEWS_CTES} SELECT * FROM canonical"

EDITOR_CLIENTS_SQL = f"""
SELECT {CLIENT_COLUMNS}, count(*) AS n_edit_requests FROM request_log
WHERE {_IN_RELEASE_RANGE} AND contains(uri_query, 'action=edit') GROUP BY ALL"""

CLIENTS_PER_ITEM_SQL = f"WITH {CLEANED_VIEWS_CTES} SELECT * FROM items"

ELIGIBLE_PAGEVIEWS_SQL = f"WITH {CLEANED_VIEWS_CTES} SELECT * FROM bounded"

_STAGE_COUNT_EXPRS = (
    f"count(*) AS n_rows, count(DISTINCT ({CLIENT_COLUMNS})) AS n_clients"
)

REQUEST_FUNNEL_SQL = f"""WITH {CLEANED_VIEWS_CTES}
SELECT 1 AS stage_no, 'in_range' AS stage, {_STAGE_COUNT_EXPRS} FROM in_range
UNION ALL SELECT 2, 'human', {_STAGE_COUNT_EXPRS} FROM in_range WHERE {IS_HUMAN_VIEW}
UNION ALL SELECT 3, 'titled', {_STAGE_COUNT_EXPRS} FROM titled WHERE {_IN_RELEASE_RANGE}
UNION ALL SELECT 4, 'mapped', {_STAGE_COUNT_EXPRS} FROM mapped
UNION ALL SELECT 5, 'readers', {_STAGE_COUNT_EXPRS} FROM readers
UNION ALL SELECT 6, 'supported', {_STAGE_COUNT_EXPRS} FROM supported
UNION ALL SELECT 7, 'unambiguous', {_STAGE_COUNT_EXPRS} FROM unambiguous
UNION ALL SELECT 8, 'clean_titles', {_STAGE_COUNT_EXPRS} FROM clean_titles
UNION ALL SELECT 9, 'bounded', {_STAGE_COUNT_EXPRS} FROM bounded"""
