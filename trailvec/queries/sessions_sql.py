"""DuckDB reference SQL for the queries in `sessions`."""

from trailvec.queries.traffic_sql import CLIENT_COLUMNS, PUBLISHABLE_VIEWS_CTES

# `who` is the composite client key as a struct, and `place` is the sort key for a client's views.
TIMED_VIEWS_CTE = f"""
timed AS (
    SELECT *, struct_pack({CLIENT_COLUMNS}) AS who, epoch_ms(ts) // 1000 AS at_second,
           make_timestamp(epoch_us(ts))::DATE AS view_day,
           row_number() OVER (ORDER BY ts, id, lang, title) AS place
    FROM article_views WHERE ts IS NOT NULL)"""

HISTORY_RECORDS_CTES = r"""
pieces AS (
    SELECT line_no, generate_subscripts(split(requests, '||'), 1)::INT AS record_no,
           split(unnest(split(requests, '||')), '|') AS fields
    FROM history_lines),
named AS (
    SELECT line_no, record_no,
           arg_max(fields[i + 1], i) FILTER (fields[i] = 'ts') AS written,
           arg_max(fields[i + 1], i) FILTER (fields[i] = 'id') AS id,
           arg_max(fields[i + 1], i) FILTER (fields[i] = 'lang') AS lang,
           arg_max(fields[i + 1], i) FILTER (fields[i] = 'title') AS title
    FROM (SELECT *, unnest(range(1, len(fields), 2)) AS i FROM pieces WHERE len(fields) % 2 = 0)
    GROUP BY ALL),
records AS (
    SELECT *, try_strptime(written, '%Y-%m-%d %H:%M:%S') AS ts,
           (strftime(ts, '%Y-%m-%d %H:%M:%S') = written AND year(ts) > 0) IS TRUE AS is_timed
    FROM named WHERE written || id || lang || title IS NOT NULL)"""

# Builds the published sessions from `history` (who, place, at_second, id, lang, title).
PUBLISHED_SESSIONS_CTES = """
screened AS (
    SELECT * FROM history
    QUALIFY NOT bool_or(id = 'Q5296') OVER (PARTITION BY who)
        AND title IS DISTINCT FROM lag(title) OVER (PARTITION BY who ORDER BY place)),
paused AS (
    SELECT *, at_second - lag(at_second) OVER (PARTITION BY who ORDER BY place) AS pause
    FROM screened WHERE at_second IS NOT NULL),
published AS (
    SELECT list(struct_pack(lang, title, id) ORDER BY place) AS requests,
           string_agg(id, ' ' ORDER BY place) AS ids,
           string_agg(title, ' ' ORDER BY place) AS titles, count(*)::INT AS n
    FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY who ORDER BY place) AS cuts
          FROM paused)
    GROUP BY who, cuts HAVING n BETWEEN 2 AND 29)"""

ENCODED_HISTORIES_SELECT = f"""
SELECT coalesce(string_agg(
           'ts|' || strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S')
           || '|id|' || id || '|title|' || title || '|lang|' || lang,
           '||' ORDER BY ts, id, lang, title), '') AS requests
FROM bounded GROUP BY {CLIENT_COLUMNS}"""

_ELIGIBLE_CLIENTS_CTE = f"""ordinary AS (
    SELECT struct_pack({CLIENT_COLUMNS}) AS who FROM article_views
    GROUP BY ALL HAVING count(*) BETWEEN 2 AND 1000)"""

_SESSIONS_CTES = f"""{TIMED_VIEWS_CTE},
paused AS (
    SELECT *, unnest([5, 15, 30, 60, 1440]) AS gap_minutes
    FROM (SELECT *, at_second - lag(at_second) OVER (PARTITION BY who ORDER BY place) AS pause
          FROM timed)),
sessions AS (
    SELECT gap_minutes, who, {CLIENT_COLUMNS}, session_no, min(ts) AS start_ts, max(ts) AS end_ts,
           count(*) AS n_views, list(DISTINCT id) AS ids
    FROM (SELECT *, 1 + count(*) FILTER (pause > 60 * gap_minutes)
                        OVER (PARTITION BY gap_minutes, who ORDER BY place) AS session_no
          FROM paused)
    GROUP BY ALL)"""

CLIENT_HISTORIES_SQL = f"""
SELECT {CLIENT_COLUMNS}, count(*) AS n_views,
       coalesce(list(struct_pack(ts, id, lang, title) ORDER BY ts, id, lang, title)
                FILTER (ts IS NOT NULL), []) AS requests
FROM article_views GROUP BY ALL HAVING count(*) BETWEEN 2 AND 1000"""

VIEW_HISTORIES_SQL = f"WITH readers AS (FROM article_views),{PUBLISHABLE_VIEWS_CTES} {ENCODED_HISTORIES_SELECT}"

HISTORY_STATUS_COUNTS_SQL = f"""WITH {HISTORY_RECORDS_CTES}
SELECT CASE WHEN len(fields) % 2 = 1 THEN 'odd_field_count' WHEN id IS NULL THEN 'missing_field'
            WHEN is_timed THEN 'accepted' ELSE 'bad_time' END AS status,
       count(*) AS n_records, count(DISTINCT line_no) AS n_lines
FROM pieces LEFT JOIN records USING (line_no, record_no) GROUP BY ALL"""

HISTORY_RECORDS_SQL = f"""WITH {HISTORY_RECORDS_CTES}
SELECT line_no, record_no, ts AT TIME ZONE 'UTC' AS ts, id, lang, title
FROM records WHERE is_timed"""

TITLE_RUNS_SQL = f"""WITH {TIMED_VIEWS_CTE},
firsts AS (
    SELECT *, row_number() OVER history AS view_no, count(*) OVER (PARTITION BY who) AS n_views
    FROM timed WINDOW history AS (PARTITION BY who ORDER BY place)
    QUALIFY title IS DISTINCT FROM lag(title) OVER history)
SELECT {CLIENT_COLUMNS}, row_number() OVER history AS run_no, ts, id, lang, title,
       coalesce(lead(view_no) OVER history, n_views + 1) - view_no AS run_length
FROM firsts WINDOW history AS (PARTITION BY who ORDER BY place)"""

NUMBERED_SESSIONS_SQL = f"""WITH {_SESSIONS_CTES}
SELECT {CLIENT_COLUMNS}, session_no, start_ts, end_ts, n_views, len(ids) AS n_items
FROM sessions WHERE gap_minutes = 30"""

SESSION_SPANS_SQL = f"""WITH {_SESSIONS_CTES}
SELECT {CLIENT_COLUMNS}, start_ts, end_ts, n_views FROM sessions WHERE gap_minutes = 30"""

READING_SESSIONS_SQL = f"""WITH {TIMED_VIEWS_CTE}, {_ELIGIBLE_CLIENTS_CTE},
history AS (SELECT * FROM timed SEMI JOIN ordinary o ON timed.who IS NOT DISTINCT FROM o.who),
{PUBLISHED_SESSIONS_CTES}
SELECT requests, n AS n_views FROM published"""

LANGUAGE_CORPORA_SQL = f"""WITH {TIMED_VIEWS_CTE}, {_ELIGIBLE_CLIENTS_CTE},
history AS (
    SELECT * REPLACE ((who, lang) AS who)
    FROM timed SEMI JOIN ordinary o ON timed.who IS NOT DISTINCT FROM o.who),
{PUBLISHED_SESSIONS_CTES}
SELECT requests[1].lang AS lang, titles AS line, n AS n_tokens FROM published"""

GAP_SWEEP_SQL = f"""WITH {_SESSIONS_CTES}
SELECT gap_minutes, count(n_views) AS n_sessions, count(*) FILTER (n_views = 1) AS n_single,
       count(*) FILTER (n_views BETWEEN 2 AND 29) AS n_usable,
       count(*) FILTER (n_views >= 30) AS n_too_long,
       coalesce(sum(n_views) FILTER (n_views BETWEEN 2 AND 29), 0)::BIGINT AS usable_views
FROM unnest([5, 15, 30, 60, 1440]) g(gap_minutes) LEFT JOIN sessions USING (gap_minutes)
GROUP BY ALL"""

GAP_QUANTILES_SQL = f"""WITH {TIMED_VIEWS_CTE}
SELECT lang, count(*) AS n_gaps, count(*) FILTER (gap > 1800) AS n_over_limit,
       quantile_disc(gap, 0.5) AS p50, quantile_disc(gap, 0.75) AS p75,
       quantile_disc(gap, 0.9) AS p90, quantile_disc(gap, 0.99) AS p99
FROM (SELECT lang, at_second - lag(at_second) OVER (PARTITION BY who, lang ORDER BY place) AS gap
      FROM timed)
WHERE gap IS NOT NULL GROUP BY lang"""

BLOCKLIST_IMPACT_SQL = f"""WITH {_SESSIONS_CTES},
flagged AS (
    SELECT *, list_contains(ids, 'Q5296') AS in_session,
           bool_or(in_session) OVER (PARTITION BY who) AS in_client
    FROM sessions WHERE gap_minutes = 30)
SELECT policy, count(n_views) AS n_sessions, coalesce(sum(n_views), 0)::BIGINT AS n_views,
       count(DISTINCT who) AS n_clients, len(list_distinct(flatten(list(ids)))) AS n_items
FROM unnest(['none', 'session', 'client']) p(policy)
LEFT JOIN flagged ON n_views BETWEEN 2 AND 29
    AND NOT CASE policy WHEN 'none' THEN false WHEN 'session' THEN in_session ELSE in_client END
GROUP BY policy"""

LANGUAGE_SWITCHES_SQL = f"""WITH {TIMED_VIEWS_CTE},
switches AS (
    SELECT *, lag(lang) OVER history AS from_lang
    FROM timed WINDOW history AS (PARTITION BY who ORDER BY place)
    QUALIFY id = lag(id) OVER history AND lang <> from_lang
        AND at_second - lag(at_second) OVER history <= 1800)
SELECT from_lang, lang AS to_lang, count(*) AS n_switches, count(DISTINCT who) AS n_clients,
       count(DISTINCT id) AS n_items
FROM switches GROUP BY ALL"""

TRENDING_ITEMS_SQL = f"""WITH {TIMED_VIEWS_CTE},
daily AS (SELECT view_day, id, count(DISTINCT who) AS n_clients FROM timed GROUP BY ALL),
gains AS (
    SELECT d.*, coalesce(p.n_clients, 0) AS previous_clients, d.n_clients - previous_clients AS gain
    FROM daily d LEFT JOIN daily p ON p.id = d.id AND p.view_day = d.view_day - 1)
SELECT view_day, row_number() OVER (PARTITION BY view_day ORDER BY gain DESC, id)::INT AS position,
       id, n_clients, previous_clients, gain
FROM gains WHERE gain > 0 AND view_day > (SELECT min(view_day) FROM daily)
QUALIFY position <= 20"""

MISSING_ARTICLE_DEMAND_SQL = f"""
WITH items AS (
    SELECT id, count(DISTINCT ({CLIENT_COLUMNS})) AS n_clients,
           (SELECT count(DISTINCT lang) FROM sitelinks s WHERE s.id = v.id) AS n_langs
    FROM article_views v GROUP BY id),
wanted AS (SELECT *, unnest((SELECT list(DISTINCT lang) FROM sitelinks)) AS lang FROM items)
SELECT lang AS target_lang,
       row_number() OVER (PARTITION BY lang ORDER BY n_clients DESC, id)::INT AS position,
       id, n_clients, n_langs
FROM wanted ANTI JOIN sitelinks USING (lang, id)
QUALIFY position <= 100"""

VECTOR_COVERAGE_SQL = """
WITH covered AS (
    SELECT token FROM token_vectors WHERE lang = 'all' AND list_dot_product(vector, vector) > 0),
marked AS (
    SELECT *, id IN (SELECT token FROM covered) AS is_covered
    FROM (SELECT lang, title, id, false AS is_view FROM sitelinks
          UNION ALL SELECT lang, NULL, id, true FROM article_views))
SELECT lang, count(DISTINCT title) AS n_articles,
       count(DISTINCT title) FILTER (is_covered) AS n_covered_articles,
       count(*) FILTER (is_view) AS n_views,
       count(*) FILTER (is_view AND is_covered) AS n_covered_views,
       n_covered_views / nullif(n_views, 0) AS view_coverage
FROM marked GROUP BY lang"""

DAILY_ITEM_VIEWS_SQL = f"""WITH {TIMED_VIEWS_CTE}
SELECT view_day, id, count(*) AS n_views,
       count(*) FILTER (make_date(year, month, day) > view_day) AS n_late,
       max(make_date(year, month, day)) AS last_log_day
FROM timed GROUP BY view_day, id"""
