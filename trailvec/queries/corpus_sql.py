"""DuckDB reference SQL for the queries in `corpus`."""

from trailvec.queries.vectors_sql import NEIGHBOURS_CTE, UNIT_VECTORS_CTE

TOKENS_CTES = r"""
tokens AS (
    SELECT lang, line_no, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS token
    FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS pieces FROM session_lines)),
counts AS (SELECT lang, token, count(*) AS n, count(DISTINCT line_no) AS n_lines
           FROM tokens GROUP BY ALL),
steps AS (
    SELECT lang, line_no, token AS from_token,
           lead(token) OVER (PARTITION BY line_no ORDER BY place) AS to_token
    FROM tokens QUALIFY to_token IS NOT NULL)"""

VOCABULARY_SQL = f"""WITH {TOKENS_CTES}
SELECT lang, token, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, token) AS rank,
       pow(n, 0.75) / sum(pow(n, 0.75)) OVER (PARTITION BY lang) AS noise_prob
FROM counts WHERE n >= 50"""

VOCABULARY_COVERAGE_SQL = f"""WITH {TOKENS_CTES},
levels AS (
    SELECT lang, unnest([1, 5, 10, 50, 100, 500]) AS min_count
    FROM (SELECT DISTINCT lang FROM session_lines)),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY min_count, line_no) AS in_line
    FROM tokens JOIN counts USING (lang, token) JOIN levels USING (lang) WHERE n >= min_count)
SELECT lang, min_count, count(DISTINCT token) AS n_tokens, count(token) AS n_occurrences,
       count(DISTINCT line_no) FILTER (in_line >= 2) AS n_trainable_lines
FROM levels LEFT JOIN kept USING (lang, min_count) GROUP BY ALL"""

TITLES_AS_ITEMS_SQL = f"""WITH {TOKENS_CTES}
SELECT line_no, string_agg(id, ' ' ORDER BY place) AS line, count(id)::INT AS n_tokens,
       (count(*) - count(id))::INT AS n_unmapped
FROM tokens
LEFT JOIN (SELECT lang, title AS token, min(id) AS id FROM sitelinks GROUP BY ALL)
    USING (lang, token)
WHERE lang = 'en' GROUP BY line_no HAVING count(id) >= 2"""

TOKEN_TRANSITIONS_SQL = f"""WITH {TOKENS_CTES}
SELECT lang, from_token, to_token, count(*) AS n_steps,
       count(*) / sum(count(*)) OVER (PARTITION BY lang, from_token) AS probability
FROM steps WHERE from_token <> to_token GROUP BY lang, from_token, to_token"""

COREAD_ITEMS_SQL = f"""WITH {TOKENS_CTES},
members AS (
    SELECT DISTINCT line_no, token, n_lines FROM tokens JOIN counts USING (lang, token)
    WHERE lang = 'all')
SELECT a.token,
       row_number() OVER (PARTITION BY a.token ORDER BY count(*) DESC, b.token)::INT AS position,
       b.token AS neighbour, count(*) AS n_shared,
       count(*) * (SELECT count(DISTINCT line_no) FROM members) / (a.n_lines * b.n_lines) AS lift
FROM members a JOIN members b ON a.line_no = b.line_no AND a.token <> b.token
GROUP BY a.token, b.token, a.n_lines, b.n_lines QUALIFY position <= 10"""

ITEM_PAGERANK_SQL = f"""WITH RECURSIVE {TOKENS_CTES},
nodes AS (SELECT token, count(*) OVER () AS n_nodes FROM counts WHERE lang = 'all'),
edges AS (
    SELECT from_token, to_token, count(*) / sum(count(*)) OVER (PARTITION BY from_token) AS share
    FROM steps WHERE lang = 'all' AND from_token <> to_token GROUP BY from_token, to_token),
ranks AS (
    SELECT 0 AS iteration, token, n_nodes, 1 / n_nodes AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, token, n_nodes,
           0.15::DOUBLE / n_nodes + 0.85::DOUBLE * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM ranks
               WHERE token NOT IN (SELECT from_token FROM edges)) / n_nodes)
    FROM ranks
    LEFT JOIN (SELECT to_token AS token, sum(share * score) AS received
               FROM ranks JOIN edges ON token = from_token GROUP BY to_token) USING (token)
    WHERE iteration < 20)
SELECT token, score FROM ranks WHERE iteration = 20"""

SKIPGRAM_PAIR_COUNTS_SQL = f"""WITH {TOKENS_CTES},
frequent AS (
    SELECT line_no, token, row_number() OVER (PARTITION BY line_no ORDER BY place) AS position
    FROM tokens JOIN counts USING (lang, token) WHERE lang = 'all' AND n >= 50)
SELECT a.token AS center, b.token AS context, count(*) AS n_pairs,
       sum(7 - abs(a.position - b.position)) / 6 AS weight
FROM frequent a
JOIN frequent b ON a.line_no = b.line_no AND abs(a.position - b.position) BETWEEN 1 AND 6
GROUP BY ALL"""

SESSION_COHERENCE_SQL = f"""WITH {TOKENS_CTES}, {UNIT_VECTORS_CTE}
SELECT line_no, s.lang, count(*)::INT AS n_steps,
       avg(list_dot_product(a.unit, b.unit)) AS mean_cosine,
       min(list_dot_product(a.unit, b.unit)) AS min_cosine
FROM steps s
JOIN units a ON a.lang = s.lang AND a.token = from_token AND a.norm > 0
JOIN units b ON b.lang = s.lang AND b.token = to_token AND b.norm > 0
GROUP BY ALL"""

NEXT_READ_HITS_SQL = f"""WITH {TOKENS_CTES}, {NEIGHBOURS_CTE}
SELECT c.lang, count(from_token) AS n_steps, count(a.token || b.token) AS n_scored,
       count(*) FILTER (position <= 1) AS hits_at_1, count(*) FILTER (position <= 3) AS hits_at_3,
       count(*) FILTER (position <= 10) AS hits_at_10
FROM (SELECT DISTINCT lang FROM session_lines) c
LEFT JOIN steps s ON s.lang = c.lang AND from_token <> to_token
LEFT JOIN units a ON a.lang = s.lang AND a.token = from_token
LEFT JOIN units b ON b.lang = s.lang AND b.token = to_token
LEFT JOIN neighbours n ON n.lang = s.lang AND n.token = from_token AND neighbour = to_token
GROUP BY c.lang"""
