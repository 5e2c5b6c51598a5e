"""Query tests with hand-computed expected results, using one small synthetic dataset per query."""

import json
from datetime import date

import pytest

from tests.awkward_tables import write_tables
from tests.support import timestamp_at, rows
from trailvec.queries import articles, corpus, sessions, traffic, vectors
from trailvec.rules import MAIN_PAGE_ID

# Cosine similarities: 0.96 for B-C, 0.8 for A-B and C-D, and 0.6 for A-C and B-D.
COMPASS_VECTORS = {"A": (1, 0), "B": (4, 3), "C": (3, 4), "D": (0, 5), "Z": (0, 0)}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables):
        result_rows = rows(query(spark, write_tables(tmp_path, tables, parts=1)))
        return [tuple(map(rounded, row)) for row in result_rows]

    return run_query


def rounded(value):
    if isinstance(value, list):
        return list(map(rounded, value))
    return float(f"{value:.6g}") if isinstance(value, float) else value


def model(embeddings=COMPASS_VECTORS, lang="all"):
    return [
        (token, lang, rank, [*embeddings[token], *[0] * 48])
        for rank, token in enumerate(embeddings)
    ]


def links(lang, items):
    return [(item, lang, f"{lang}_{item}") for item in items]


def lines(*texts, lang="all"):
    return [(line_no, lang, text) for line_no, text in enumerate(texts)]


def views(client, *visits):
    return [
        (
            2024,
            2,
            27,
            client,
            None,
            "-",
            None if minute is None else timestamp_at(minute),
            lang,
            item,
            item,
        )
        for minute, item, lang in (
            visit + ("en",) * (len(visit) < 3) for visit in visits
        )
    ]


def make_vector_lines(file_name, lang, *texts, first=0):
    return [
        (line_no, file_name, lang, text) for line_no, text in enumerate(texts, first)
    ]


def test_related_reading_skips_missing_items_and_uses_min_item_and_title(answer):
    sitelinks = links("de", "ACZ") + links("fr", "BB")
    sitelinks += [("C", "de", "Also_C"), ("Z", "de", "de_A")]
    assert answer(
        vectors.related_reading, token_vectors=model(), sitelinks=sitelinks
    ) == [
        ("de", "Also_C", 1, "A", "de_A", 0.6),
        ("de", "de_A", 1, "C", "Also_C", 0.6),
        ("de", "de_C", 1, "A", "de_A", 0.6),
    ]


def test_translation_suggestions_have_no_threshold_and_require_nonzero_seed_vector(
    answer,
):
    requests = [("en A", "de"), ("en_A", "en"), ("en_Z", "de"), ("en_A", None)]
    lookups = [
        (i, "en", title, target, None, None)
        for i, (title, target) in enumerate(requests)
    ]
    tables = {"sitelinks": links("en", "ABCZ") + links("de", "B"), "lookups": lookups}
    actual = answer(vectors.translation_suggestions, token_vectors=model(), **tables)
    assert actual == [(0, 1, "C", "en_C", 0.6), (0, 2, "Z", "en_Z", 0)]


def test_link_suggestions_skip_existing_links_redirects_and_case_mismatches(answer):
    site_pages = [
        (
            1,
            "en",
            0,
            "en_B",
            "en A, en C and en D",
            ["en_A", "Alias_C", "Talk_D", None],
        ),
        *[(2, "en", 0, "en_A", "often Bees, EN C and en D", None)] * 2,
        (3, "en", 0, "en_C", None, []),
        (4, "en", 1, "en_D", "en C", []),
    ]
    redirects = [("en", "Alias_C", 0, "en_C", 0), ("en", "Talk_D", 1, "en_D", 0)]
    tables = {
        "site_pages": site_pages,
        "redirects": redirects,
        "sitelinks": links("en", "ABCD"),
    }
    actual = answer(vectors.link_suggestions, token_vectors=model(), **tables)
    assert actual == [
        ("en", "en_A", "B", "en_B", 0.8),
        ("en", "en_B", "D", "en_D", 0.6),
    ]


def test_neighbour_overlap_drops_titles_without_an_item(answer):
    titles = {"en_A": (1, 0), "en_B": (2, 0), "Unmapped": (3, 0), "en_Z": (0, 1)}
    tables = {
        "token_vectors": model() + model(titles, "en"),
        "sitelinks": links("en", "ABZ"),
    }
    assert answer(vectors.model_neighbour_overlap, **tables) == [
        ("en_A", "A", 1, 2, 1, 0.5),
        ("en_B", "B", 1, 3, 1, 0.333333),
        ("en_Z", "Z", 0, 0, 0, None),
    ]


def test_neighbour_drift_keeps_last_duplicate_and_requires_nonzero_vectors_in_both_models(
    answer,
):
    old_lines = [
        f"{prefix}{' 0' * 48}"
        for prefix in ("A 0 1", "B 0 1", "C 4 3", "D 0 0", "A 1 0")
    ]
    tables = {
        "vector_lines": make_vector_lines("f", "all", "5 50", *old_lines),
        "token_vectors": model(),
    }
    actual = answer(vectors.release_neighbour_drift, **tables)
    assert actual == [("A", "C", "B", 2), ("B", "C", "C", 2), ("C", "A", "B", 2)]


def test_search_vector_files_uses_last_duplicate_and_supports_all_lookup_routes(answer):
    vector_lines = [
        *make_vector_lines("b", "all", "2 2", "A 1 0", "C 24 7"),
        *make_vector_lines("a", "all", "3 2", "A 3 4", "B 4 3", "Z 0 0", first=10),
        *make_vector_lines("c", "de", "2 1", "de_A 2", "Other 5", first=20),
    ]
    tables = {
        "sitelinks": links("de", "AB"),
        "lookups": [(1, "de", "de A", None, "A", None)],
    }
    assert answer(vectors.search_vector_files, vector_lines=vector_lines, **tables) == [
        (1, "id", "all", 2, 1, "C", None, 0.96),
        (1, "id", "all", 2, 2, "B", None, 0.8),
        (1, "id", "all", 2, 3, "A", None, 0.6),
        (1, "item", "all", 2, 2, "B", "de_B", 0.8),
        (1, "title", "de", 1, 1, "Other", None, 1),
    ]


def test_normalization_avoids_overflow_and_underflow(answer):
    embeddings = {"huge": [3e160, 4e160], "tiny": [3e-170, 4e-170]}
    token_vectors = [(token, "all", 1, vector) for token, vector in embeddings.items()]
    actual = answer(vectors.normalize_vectors, token_vectors=token_vectors)
    assert [row[3:] for row in actual] == [(5e160, [0.6, 0.8]), (5e-170, [0.6, 0.8])]
    vector_lines = make_vector_lines("f", "de", "2 2", "a 1.2e308 1.6e308") + [
        (9, "f", "ja", "b 0 -5e-324")
    ]
    actual = answer(vectors.load_vector_files, vector_lines=vector_lines)
    assert actual == [("f", 1, "de", "a", [0.6, 0.8]), ("f", 2, "ja", "b", [0, -1])]


def test_entity_parsing_ignores_double_encoded_json_objects(answer):
    link = {"title": 'The "X"'}
    entities = {
        "Q1": {"sitelinks": json.dumps({"enwiki": link})},
        "Q2": {"sitelinks": {"enwiki": json.dumps(link), "dewiki": link}},
        "Q3": {"sitelinks": {"enwiki": link}},
    }
    first_day = date(2024, 3, 4)
    last_day = date(2024, 3, 11)
    response = json.dumps({"entities": entities | {"Q4": json.dumps(entities["Q3"])}})
    entity_json = [
        *(
            ("dump", first_day, json.dumps({"id": item} | entities[item]) + ",")
            for item in entities
        ),
        *(("api", day, response) for day in (first_day, first_day, last_day)),
        ("api", last_day, response[:-1]),
        ("api", last_day, json.dumps({"entities": json.dumps(entities)})),
    ]
    actual = answer(articles.extract_sitelinks, entity_json=entity_json)
    assert actual == [("Q2", "de", 'The_"X"'), ("Q3", "en", 'The_"X"')]
    actual = answer(articles.parse_entity_responses, entity_json=entity_json)
    assert actual == [("Q3", 'The_"X"', 3, last_day)]


def test_redirect_chains_use_min_target_and_detect_cycles(answer):
    edges = ["ab", "az", "bc", "dd", "ed"]
    redirects = [("en", source, 0, target, 0) for source, target in edges]
    redirects += [
        ("en", "c", 0, None, 0),
        ("en", "c", 1, "a", 0),
        ("de", "c", 0, "a", 0),
    ]
    assert answer(articles.resolve_redirect_chains, redirects=redirects) == [
        ("de", "c", "a", 1, False),
        ("en", "a", "c", 2, False),
        ("en", "b", "c", 1, False),
        ("en", "d", None, None, True),
        ("en", "e", None, None, True),
    ]


def test_pagerank_redistributes_dangling_node_score_to_all_nodes(answer):
    # The scores converge to the solution of a = 0.075 + 0.425 b and a + b = 1.
    actual = answer(corpus.item_pagerank, session_lines=lines("a a b"))
    assert actual == [("a", 0.350877), ("b", 0.649123)]


def test_coread_items_deduplicate_tokens_per_line_but_count_duplicate_lines(answer):
    assert answer(
        corpus.coread_items, session_lines=lines("a b a", "a b a", "c a", "d", " ")
    ) == [
        ("a", 1, "b", 2, 1.33333),
        ("a", 2, "c", 1, 1.33333),
        ("b", 1, "a", 2, 1.33333),
        ("c", 1, "a", 1, 1.33333),
    ]


def test_coherence_does_not_pair_tokens_across_missing_or_zero_vectors(answer):
    tables = {"session_lines": lines("A A B ? C", "A Z B"), "token_vectors": model()}
    assert answer(corpus.session_coherence, **tables) == [(0, "all", 2, 0.9, 0.8)]


def test_next_read_hit_rate_has_no_threshold_and_breaks_ties_by_token(answer):
    session_lines = [*lines("A A B ?", "A D", "A Z"), (9, "de", "alone")]
    actual = answer(
        corpus.next_read_hit_rate, session_lines=session_lines, token_vectors=model()
    )
    assert actual == [("all", 4, 3, 1, 2, 3), ("de", 0, 0, 0, 0, 0)]


def test_request_funnel_drops_rows_at_every_stage(answer):
    def make_request(client, path, day=27, query="", agent="user"):
        host = ("en", "encyclopedia")
        return (
            2024,
            2,
            day,
            timestamp_at(0),
            str(client),
            "ua",
            "-",
            host,
            path,
            query,
            True,
            "text",
            agent,
        )

    titles = ["A", "A:b", "Many", "Rare", "Unknown", ""]
    request_log = [
        *(make_request(client, "/wiki/A") for client in range(50)),
        *(make_request(0, f"/wiki/{title}") for title in titles),
        make_request("editor", "/wiki/A", query="?action=edit"),
        make_request("robot", "/wiki/A", agent="spider"),
        make_request(0, "/wiki/A", day=25, query="?action=edit"),
    ]
    sitelinks = [("Q1", "en", title) for title in titles[:3]] + [("Q2", "en", "Rare")]
    tables = {
        "sitelinks": sitelinks,
        "page_props": [("en", "Many", 0, "disambiguation")],
    }
    actual = answer(traffic.request_funnel, request_log=request_log, **tables)
    assert [row[2] for row in actual] == [58, 57, 56, 55, 54, 53, 52, 51, 2]
    assert [row[3] for row in actual] == [52, 51, 51, 51, 50, 50, 50, 50, 1]


def test_demand_counts_distinct_clients_and_includes_items_without_sitelinks(answer):
    view_rows = views("x", (0, "A"), (1, "A"), (2, "B")) + views("y", (None, "B"))
    tables = {
        "article_views": view_rows,
        "sitelinks": links("en", "AA") + links("de", "C"),
    }
    actual = answer(sessions.missing_article_demand, **tables)
    assert actual == [("de", 1, "B", 2, 0), ("de", 2, "A", 1, 1), ("en", 1, "B", 2, 0)]


def test_trending_items_compare_with_previous_calendar_day(answer):
    view_rows = views("x", (0, "A"), (1439, "B"), (1440, "A"), (1441, "B"), (4320, "A"))
    assert answer(
        sessions.trending_items, article_views=view_rows + views("y", (1500, "A")) * 2
    ) == [
        (date(2024, 2, 28), 1, "A", 2, 1, 1),
        (date(2024, 3, 1), 1, "A", 1, 0, 1),
    ]


def test_isolated_main_page_view_drops_other_sessions_only_with_client_level_blocklist(
    answer,
):
    view_rows = [
        *views("x", (0, "A"), (30, "A")),
        *views("y", (0, "B"), (1, "C"), (99, MAIN_PAGE_ID)),
        *views("z", (0, "D"), (1, MAIN_PAGE_ID)),
    ]
    actual = answer(sessions.blocklist_impact, article_views=view_rows)
    assert actual == [
        ("client", 1, 2, 1, 1),
        ("none", 3, 6, 3, 5),
        ("session", 2, 4, 2, 3),
    ]


def test_language_switch_requires_same_item_within_30_minutes(answer):
    view_rows = views(
        "x", (0, "A", "en"), (0, "A", "de"), (30, "A", "fr"), (61, "A"), (62, "B", "de")
    )
    actual = answer(sessions.language_switches, article_views=view_rows * 2)
    assert actual == [("de", "en", 1, 1, 1), ("en", "fr", 1, 1, 1)]


def test_gap_equal_to_timeout_does_not_split_session(answer):
    view_rows = views("x", (0, "A"), (15, "A"), *[(75, "A")] * 28, (None, "A"))
    assert answer(sessions.session_gap_sweep, article_views=view_rows) == [
        (5, 3, 2, 1, 0, 28),
        (15, 2, 0, 2, 0, 30),
        (30, 2, 0, 2, 0, 30),
        (60, 1, 0, 0, 1, 0),
        (1440, 1, 0, 0, 1, 0),
    ]
