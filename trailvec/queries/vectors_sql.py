"""DuckDB reference SQL for the queries in `vectors`.

The searches score all pairs by brute force, so they only suit correctness checks on small tables.
"""


def _unit_vector_sql(vector_col: str) -> str:
    """Return SQL for a vector's `norm` and `unit`, prescaled to avoid overflow and underflow."""
    return f"""
        greatest(list_max({vector_col}), -list_min({vector_col}), 1e-300) AS largest,
        list_transform({vector_col}, lambda x: x / 2 ** least(floor(log2(largest)), 1000)) AS scaled,
        sqrt(list_sum(list_transform(scaled, lambda x: x * x))) AS size,
        size * 2 ** least(floor(log2(largest)), 1000) AS norm,
        list_transform(scaled, lambda x: CASE WHEN size = 0 THEN 0 ELSE x / size END) AS unit"""


UNIT_VECTORS_CTE = f"units AS (SELECT lang, token, rank, {_unit_vector_sql('vector')} FROM token_vectors)"

NEIGHBOURS_CTE = f"""{UNIT_VECTORS_CTE},
scores AS (
    SELECT a.lang, a.token, b.token AS neighbour, list_dot_product(a.unit, b.unit) AS score
    FROM units a JOIN units b ON a.lang = b.lang AND a.token <> b.token),
neighbours AS (
    SELECT lang, token,
           row_number() OVER (PARTITION BY lang, token
                              ORDER BY round(score, 9) DESC, neighbour)::INT AS position,
           neighbour, score
    FROM scores QUALIFY position <= 10)"""

_SITELINKS_CTE = """
article_items AS (SELECT lang, title, min(id) AS id FROM sitelinks GROUP BY ALL),
item_titles AS (SELECT lang, id, min(title) AS title FROM sitelinks GROUP BY ALL)"""

_PARSED_LINES_CTE = r"""
lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS rank,
           trim(line, E' \t\r\n') AS stripped, split(stripped, ' ') AS fields
    FROM vector_lines),
headers AS (
    SELECT file_name, try_cast(fields[1] AS BIGINT) AS declared_rows,
           try_cast(fields[2] AS INT) AS width
    FROM lines WHERE rank = 0 AND regexp_full_match(stripped, '\d+ \d+')),
checked AS (
    SELECT *, fields[1] AS token,
           list_transform(fields[2:], lambda x: try_cast(x AS DOUBLE)) AS numbers,
           len(numbers) = width AND len(list_filter(numbers, lambda x: isfinite(x))) = width
           AND regexp_full_match(stripped, '[^ ]+( [+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)*')
               AS is_valid
    FROM lines JOIN headers USING (file_name) WHERE rank > 0)"""

_LOADED_VECTORS_CTE = f"{_PARSED_LINES_CTE}, loaded AS (SELECT *, {_unit_vector_sql('numbers')} FROM checked WHERE is_valid)"

VECTOR_TEXT_SQL = """
SELECT lang, 0::BIGINT AS line_no, count(*) || ' ' || max(len(vector)) AS line
FROM token_vectors GROUP BY lang
UNION ALL
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY rank),
       token || ' ' || array_to_string(list_transform(vector, lambda x: printf('%.6f', x)), ' ')
FROM token_vectors"""

LOADED_VECTORS_SQL = f"""WITH {_LOADED_VECTORS_CTE}
SELECT file_name, rank, lang, token, unit AS vector FROM loaded"""

FILE_SEARCH_SQL = f"""WITH {_LOADED_VECTORS_CTE}, {_SITELINKS_CTE},
spelled AS (SELECT * REPLACE (replace(title, ' ', '_') AS title) FROM lookups),
routes AS (
    SELECT lookup_id, lang, 'id' AS route, 'all' AS model, id AS token FROM spelled
    UNION ALL SELECT lookup_id, lang, 'title', lang, title FROM spelled
    UNION ALL SELECT lookup_id, lang, 'item', 'all', a.id
              FROM spelled JOIN article_items a USING (lang, title)),
last_rows AS (
    FROM loaded
    QUALIFY row_number() OVER (PARTITION BY lang, width, token
                               ORDER BY file_name DESC, rank DESC) = 1),
found AS (
    SELECT lookup_id, r.lang, route, model, a.width AS dim, b.token AS neighbour,
           list_dot_product(a.unit, b.unit) AS score,
           row_number() OVER (PARTITION BY lookup_id, route, dim
                              ORDER BY round(score, 9) DESC, neighbour)::INT AS position
    FROM routes r JOIN last_rows a ON a.lang = model AND a.token = r.token
    JOIN loaded b ON b.lang = model AND b.width = a.width
    WHERE (a.file_name, a.rank) <> (b.file_name, b.rank))
SELECT lookup_id, route, model, dim, position, neighbour, t.title AS neighbour_title, score
FROM found f LEFT JOIN item_titles t ON route = 'item' AND t.lang = f.lang AND t.id = neighbour
WHERE position <= 10 AND score > 0.5
  AND (route <> 'item' OR score > 0.7 AND t.title IS NOT NULL)"""

VECTOR_FILE_REPORT_SQL = f"""WITH {_LOADED_VECTORS_CTE}
SELECT file_name, h.declared_rows, h.width, count(*) FILTER (NOT is_valid) AS n_rejected,
       count(*) FILTER (is_valid) AS n_stored, count(DISTINCT token) FILTER (is_valid) AS n_tokens,
       coalesce(sum(list_sum(list_transform(numbers, lambda x: abs(x)))) FILTER (is_valid), 0)
           AS abs_sum,
       n_stored = h.declared_rows AS complete
FROM headers h LEFT JOIN checked USING (file_name)
GROUP BY file_name, h.declared_rows, h.width"""

UNIT_VECTORS_SQL = (
    f"WITH {UNIT_VECTORS_CTE} SELECT lang, token, rank, norm, unit AS vector FROM units"
)

TOP_TOKENS_SQL = """
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY rank)::INT AS position, token,
       CASE WHEN lang <> 'all' THEN token
            ELSE (SELECT min(title) FROM sitelinks s WHERE s.lang = 'en' AND id = token)
       END AS label,
       vector
FROM token_vectors QUALIFY position <= 20"""

ARTICLE_VECTORS_SQL = """
SELECT lang, title, id, row_number() OVER (PARTITION BY lang ORDER BY item_rank, title) AS rank,
       vector
FROM (SELECT s.*, v.rank AS item_rank, vector
      FROM sitelinks s JOIN token_vectors v ON v.lang = 'all' AND token = id
      QUALIFY row_number() OVER (PARTITION BY s.lang, title ORDER BY v.rank) = 1)"""

NEIGHBOUR_TABLE_SQL = (
    f"WITH {NEIGHBOURS_CTE} SELECT * FROM neighbours WHERE score > 0.5"
)

SIMILAR_TO_TOKENS_SQL = f"""WITH {NEIGHBOURS_CTE},
searches AS (
    SELECT lookup_id, 'all' AS lang, id AS token FROM lookups
    UNION ALL SELECT lookup_id, lang, replace(title, ' ', '_') FROM lookups WHERE lang = 'en')
SELECT lookup_id, lang AS model, position, neighbour, score
FROM searches JOIN neighbours USING (lang, token) WHERE score > 0.5"""

SIMILAR_TO_VECTORS_SQL = f"""WITH {UNIT_VECTORS_CTE},
searches AS MATERIALIZED (
    SELECT lookup_id, 'all' AS lang, vector FROM lookups
    WHERE len(vector) = 50 AND len(list_filter(vector, lambda x: isfinite(x))) = 50),
scores AS (
    SELECT lookup_id, token AS neighbour, list_dot_product(unit, vector) AS score
    FROM searches JOIN units USING (lang))
SELECT lookup_id,
       row_number() OVER (PARTITION BY lookup_id
                          ORDER BY round(score, 9) DESC, neighbour)::INT - 1 AS position,
       neighbour, score
FROM scores WHERE score > 0.5 QUALIFY position BETWEEN 1 AND 10"""

SIMILAR_TITLES_SQL = f"""WITH {NEIGHBOURS_CTE}, {_SITELINKS_CTE}
SELECT lookup_id, position, t.id, t.title, score
FROM lookups l
JOIN article_items a ON a.lang = l.lang AND a.title = replace(l.title, ' ', '_')
JOIN neighbours n ON n.lang = 'all' AND n.token = a.id AND score > 0.7
JOIN item_titles t ON t.lang = l.lang AND t.id = neighbour"""

RELATED_READING_SQL = f"""WITH {NEIGHBOURS_CTE}, {_SITELINKS_CTE}
SELECT a.lang, a.title,
       row_number() OVER (PARTITION BY a.lang, a.title
                          ORDER BY round(score, 9) DESC, neighbour)::INT AS position,
       t.id AS related_id, t.title AS related_title, score
FROM article_items a
JOIN scores s ON s.lang = 'all' AND s.token = a.id AND score > 0.5
JOIN item_titles t ON t.lang = a.lang AND t.id = neighbour
QUALIFY position <= 3"""

TRANSLATION_SUGGESTIONS_SQL = f"""WITH {NEIGHBOURS_CTE}, {_SITELINKS_CTE}
SELECT lookup_id,
       row_number() OVER (PARTITION BY lookup_id
                          ORDER BY round(score, 9) DESC, neighbour)::INT AS position,
       t.id, t.title AS source_title, score
FROM lookups l
JOIN article_items a ON a.lang = l.lang AND a.title = replace(l.title, ' ', '_')
JOIN units seed ON seed.lang = 'all' AND seed.token = a.id AND norm > 0
JOIN scores s ON s.lang = 'all' AND s.token = a.id
JOIN item_titles t ON t.lang = l.lang AND t.id = neighbour
ANTI JOIN sitelinks present ON present.lang = target_lang AND present.id = neighbour
WHERE target_lang IS NOT NULL
QUALIFY position <= 10"""

LINK_SUGGESTIONS_SQL = f"""WITH {NEIGHBOURS_CTE}, {_SITELINKS_CTE},
articles AS (SELECT DISTINCT * FROM site_pages WHERE page_namespace = 0),
links AS (SELECT lang, page_title, unnest(links) AS title FROM articles),
reached AS (
    SELECT * FROM links
    UNION ALL
    SELECT l.lang, page_title, rd_to_page_title
    FROM links l JOIN redirects r ON r.lang = l.lang AND rd_from_page_title = title
    WHERE rd_from_page_namespace = 0 AND rd_to_page_namespace = 0)
SELECT p.lang, p.page_title, t.id AS target_id, t.title AS target_title, score
FROM articles p
JOIN article_items a ON a.lang = p.lang AND a.title = p.page_title
JOIN neighbours n ON n.lang = 'all' AND n.token = a.id AND score > 0.5
JOIN item_titles t ON t.lang = p.lang AND t.id = neighbour
ANTI JOIN reached r ON r.lang = p.lang AND r.page_title = p.page_title AND r.title = t.title
WHERE t.title <> p.page_title AND contains(lead_text, replace(t.title, '_', ' '))"""

NEIGHBOUR_OVERLAP_SQL = f"""WITH {NEIGHBOURS_CTE}, {_SITELINKS_CTE},
english AS (SELECT title, id FROM article_items WHERE lang = 'en'),
by_title AS (
    SELECT token AS title, list(DISTINCT id) AS a FROM neighbours JOIN english ON title = neighbour
    WHERE lang = 'en' AND score > 0.5 GROUP BY token),
by_item AS (
    SELECT token AS id, list(neighbour) AS b FROM neighbours
    WHERE lang = 'all' AND score > 0.5 GROUP BY token)
SELECT title, id, coalesce(len(a), 0)::INT AS n_title_model,
       coalesce(len(b), 0)::INT AS n_item_model,
       coalesce(len(list_intersect(a, b)), 0)::INT AS n_shared,
       n_shared / nullif(n_title_model + n_item_model - n_shared, 0) AS jaccard
FROM english LEFT JOIN by_title USING (title) LEFT JOIN by_item USING (id)
WHERE title IN (SELECT token FROM units WHERE lang = 'en')
  AND id IN (SELECT token FROM units WHERE lang = 'all')"""

SIMILARITY_COMPONENTS_SQL = f"""WITH RECURSIVE {NEIGHBOURS_CTE},
near AS (SELECT token, neighbour FROM neighbours WHERE lang = 'all' AND score > 0.7),
mutual AS (FROM (FROM near INTERSECT SELECT neighbour, token FROM near)),
reachable AS (
    SELECT token, token AS reached FROM units WHERE lang = 'all'
    UNION
    SELECT r.token, neighbour FROM reachable r JOIN mutual m ON m.token = reached)
SELECT token, min(reached) AS component, count(*) AS component_size FROM reachable GROUP BY token"""

NEIGHBOUR_DRIFT_SQL = f"""WITH {UNIT_VECTORS_CTE}, {_LOADED_VECTORS_CTE},
older AS (
    SELECT * FROM loaded WHERE lang = 'all' AND width = 50
    QUALIFY line_no = max(line_no) OVER (PARTITION BY token)),
shared AS MATERIALIZED (
    SELECT lang, token, o.unit AS was, u.unit AS is_now
    FROM older o JOIN units u USING (lang, token) WHERE o.norm > 0 AND u.norm > 0),
ranked AS (
    SELECT a.token, b.token AS neighbour,
           row_number() OVER (PARTITION BY a.token
               ORDER BY round(list_dot_product(a.was, b.was), 9) DESC, b.token) AS old_place,
           row_number() OVER (PARTITION BY a.token
               ORDER BY round(list_dot_product(a.is_now, b.is_now), 9) DESC, b.token) AS new_place
    FROM shared a LEFT JOIN shared b ON a.lang = b.lang AND a.token <> b.token)
SELECT token, max(neighbour) FILTER (old_place = 1) AS old_nearest,
       max(neighbour) FILTER (new_place = 1) AS new_nearest,
       count(neighbour) FILTER (old_place <= 10 AND new_place <= 10)::INT AS n_shared
FROM ranked GROUP BY token"""
