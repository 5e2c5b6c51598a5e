"""DuckDB reference SQL for the queries in `articles`."""

_DUMP_SITELINKS_CTES = r"""
documents AS (
    SELECT as_of, try_cast(regexp_replace(body, ',\s*$', '') AS JSON) AS entity
    FROM entity_json WHERE source = 'dump'),
accepted AS (
    SELECT as_of, entity ->> '$.id' AS id, entity -> '$.sitelinks' AS sites FROM documents
    WHERE json_type(entity) = 'OBJECT' AND json_type(entity, '$.id') = 'VARCHAR'),
dump_links AS (
    SELECT DISTINCT a.id, site.key[:-5] AS lang,
           replace(site.value ->> '$.title', ' ', '_') AS title, as_of
    FROM accepted a, json_each(sites) site
    WHERE site.key LIKE '_%wiki' AND json_type(site.value, '$.title') = 'VARCHAR'
      AND (site.value ->> '$.title') <> '')"""

DUMP_SITELINKS_SQL = f"""WITH {_DUMP_SITELINKS_CTES}
SELECT id, lang, title FROM dump_links WHERE as_of = DATE '2024-03-04'"""

MERGED_SITELINKS_SQL = f"""WITH {_DUMP_SITELINKS_CTES},
latest AS (SELECT id, max(as_of) AS as_of FROM accepted GROUP BY id)
SELECT * FROM dump_links SEMI JOIN latest USING (id, as_of)
UNION SELECT id, lang, title, NULL FROM sitelinks ANTI JOIN latest USING (id)"""

IMPORTED_LANGUAGES_SQL = """
WITH titles AS (
    SELECT 'site_pages' AS table_name, lang, page_title AS title FROM site_pages
    UNION ALL SELECT 'redirects', lang, rd_from_page_title FROM redirects
    UNION ALL SELECT 'page_props', lang, page_title FROM page_props),
listed AS (
    SELECT unnest(['site_pages', 'redirects', 'page_props']) AS table_name, lang
    FROM unnest(split('en ja de es ru fr it zh pt pl tr ar nl id sv ko cs fa fi vi', ' ')) l(lang))
SELECT table_name, lang, count(titles.lang) AS n_rows, count(DISTINCT title) AS n_titles
FROM listed LEFT JOIN titles USING (table_name, lang) GROUP BY ALL"""

RESPONSE_TITLES_SQL = """
WITH responses AS (
    SELECT row_number() OVER () AS response_no, as_of,
           try_cast(body AS JSON) -> '$.entities' AS entities
    FROM entity_json WHERE source = 'api')
SELECT entity.key AS id, replace(entity.value ->> '$.sitelinks.enwiki.title', ' ', '_') AS title,
       count(DISTINCT response_no) AS n_responses, max(as_of) AS last_seen
FROM responses, json_each(entities) entity
WHERE json_type(entities) = 'OBJECT'
  AND json_type(entity.value, '$.sitelinks.enwiki.title') = 'VARCHAR'
GROUP BY ALL"""

TITLES_TO_ITEMS_SQL = """
SELECT DISTINCT lookup_id, s.id, s.lang, s.title
FROM lookups l JOIN sitelinks s ON s.lang = l.lang AND s.title = replace(l.title, ' ', '_')"""

ITEMS_TO_TITLES_SQL = """
SELECT DISTINCT lookup_id, s.title, id, lang FROM lookups JOIN sitelinks s USING (id, lang)"""

EXCLUDED_ARTICLES_SQL = """
SELECT * FROM (
    SELECT DISTINCT lang, title,
           EXISTS (SELECT 1 FROM page_props p
                   WHERE p.lang = s.lang AND page_title = title
                     AND page_namespace = 0 AND propname = 'disambiguation') AS by_property,
           contains(title, 'disambig') AS by_word, contains(title, ':') AS by_colon
    FROM sitelinks s)
WHERE by_property OR by_word OR by_colon"""

KEY_CONFLICTS_SQL = """
SELECT check_name, lang, key_text, count(*) AS n_rows, count(DISTINCT [held]) AS n_values,
       min(held) AS min_value, max(held) AS max_value
FROM (
    SELECT 'redirect_source' AS check_name, lang, rd_from_page_title AS key_text,
           rd_to_page_title AS held
    FROM redirects WHERE rd_from_page_namespace = 0 AND rd_to_page_namespace = 0
    UNION ALL SELECT 'sitelink_title', lang, title, id FROM sitelinks
    UNION ALL SELECT 'sitelink_item', lang, id, title FROM sitelinks)
GROUP BY ALL HAVING count(*) > 1"""

REDIRECT_CHAINS_SQL = """
WITH RECURSIVE steps AS (
    SELECT lang, rd_from_page_title AS title, min(rd_to_page_title) AS target FROM redirects
    WHERE rd_from_page_namespace = 0 AND rd_to_page_namespace = 0 AND rd_to_page_title IS NOT NULL
    GROUP BY ALL),
walks AS (
    SELECT lang, title, target, [title] AS seen FROM steps
    UNION ALL
    SELECT w.lang, w.title, s.target, list_append(seen, s.title)
    FROM walks w JOIN steps s ON s.lang = w.lang AND s.title = w.target
    WHERE NOT list_contains(seen, s.title)),
ends AS (SELECT * FROM walks w ANTI JOIN steps s ON s.lang = w.lang AND s.title = w.target)
SELECT lang, title, ends.target AS final_title, len(seen)::INT AS hops, seen IS NULL AS endless
FROM steps LEFT JOIN ends USING (lang, title)"""
