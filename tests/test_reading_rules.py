"""Edge cases for each cleaning and sessionization rule, using handcrafted rows."""

from datetime import date, timedelta

import pytest

from tests.support import timestamp_at, rows
from trailvec.functions.times import logged_between
from trailvec.operators import histories, pageviews, sessions
from trailvec.rules import MAIN_PAGE_ID, ReaderRules
from trailvec.sources.tables import SCHEMAS


def request(path, client=("ip", "agent", "-"), query="", is_pageview=True):
    host = ("en", "encyclopedia")
    return (
        2024,
        2,
        27,
        timestamp_at(0),
        *client,
        host,
        path,
        query,
        is_pageview,
        "text",
        "user",
    )


def view(title, minute=0, client="ip", lang="en", item=None):
    return (
        2024,
        2,
        27,
        client,
        "agent",
        None,
        timestamp_at(minute),
        lang,
        title,
        item or f"Q{title}",
    )


@pytest.fixture
def table(spark):
    return lambda name, data: spark.createDataFrame(data, SCHEMAS[name]).coalesce(1)


@pytest.fixture
def corpus(table):
    """Return a function that converts views to corpus lines via encoded histories."""

    def build_lines(views, lang="en"):
        encoded = histories.encode_histories(
            histories.build_client_histories(table("article_views", views))
        )
        return rows(sessions.build_corpus_lines(encoded, [lang]), "line")

    return build_lines


def test_paths_are_decoded_once_as_form_data(table):
    expected_titles = {
        "/wiki/Caf%C3%A9": "Café",
        "/wiki/AC/DC": "AC/DC",
        "/wiki/C%2B%2B": "C++",
        "/wiki/A+B": "A B",
        "/wiki/%2541": "%41",
        "/wiki/a%FF": "a�",
        "/m/wiki/x/wiki/y": "x/wiki/y",
    }
    invalid_paths = ["/wiki/", "/w/index.php", "/wiki/100%", "/wiki/%+1", None]
    requests = table(
        "request_log", [request(path) for path in [*expected_titles, *invalid_paths]]
    )
    assert (
        dict(rows(pageviews.extract_article(requests), "uri_path", "raw_title"))
        == expected_titles
    )


def test_only_one_redirect_is_followed(table):
    redirects = table("redirects", [("en", "A", 0, "B", 0), ("en", "B", 0, "C", 0)])
    sitelinks = table("sitelinks", [("Q2", "en", "B"), ("Q3", "en", "C")])
    requests = table("request_log", [request("/wiki/A")])
    assert rows(
        pageviews.build_canonical_pageviews(requests, redirects, sitelinks), "id"
    ) == ["Q2"]


def test_editors_are_excluded_unless_client_key_has_null_field(table):
    editor = ("editor", "agent", "-")
    null_key_editor = ("vague", "agent", None)
    log = [
        request("/wiki/A", client)
        for client in (editor, null_key_editor, ("reader", "agent", "-"))
    ]
    log += [
        request("/w/api", client, "?veaction=edit", False)
        for client in (editor, null_key_editor)
    ]
    dimensions = table("redirects", []), table("sitelinks", [("Q1", "en", "A")])
    reader_views = pageviews.build_reader_pageviews(
        table("request_log", log), *dimensions
    )
    assert rows(reader_views, "client_ip") == ["reader", "vague"]


def test_item_requires_fifty_distinct_clients(table):
    views = [view("Few", client=str(i)) for i in range(49)]
    views += [view("Enough", client=str(i)) for i in range(50)] + [
        view("Reloaded")
    ] * 60
    views = table("article_views", views)
    filtered_views = pageviews.keep_supported_items(
        views, pageviews.find_supported_items(views)
    )
    assert rows(filtered_views, "title") == ["Enough"] * 50


def test_title_markers_are_case_sensitive_and_configurable(table):
    titles = ["Disambiguation", "Trek:_Voyage", "X_(disambiguation)"]
    views = table("article_views", [view(title) for title in titles])
    assert rows(pageviews.filter_titles(views), "title") == titles[:1]
    assert (
        rows(pageviews.filter_titles(views, ReaderRules(title_markers=())), "title")
        == titles
    )


def test_client_requires_two_to_one_thousand_views(table):
    views = [
        view("A", client=str(n_views))
        for n_views in (1, 2, 1000, 1001)
        for _ in range(n_views)
    ]
    filtered_views = histories.filter_clients_by_activity(table("article_views", views))
    assert rows(filtered_views.groupBy("client_ip").count()) == [
        ("1000", 1000),
        ("2", 2),
    ]


@pytest.mark.parametrize(
    ("reading", "expected"),
    [
        ("A@0 A@1 B@2 A@3", ["A B A"]),
        ("A@0 A@20 B@40", []),
        ("A@0 B@1 B@100 C@101", ["A B"]),
        ("A@0 B@30 C@60.05", ["A B"]),
        ("A@1430 B@1450", ["A B"]),
        ("B@0 A@0", ["A B"]),
    ],
)
def test_reloads_are_deduplicated_before_sessionization(corpus, reading, expected):
    events = (event.split("@") for event in reading.split())
    assert corpus([view(title, float(minute)) for title, minute in events]) == expected


def test_sessions_of_two_to_twenty_nine_views_are_kept(corpus):
    views = [
        view(str(i), i, str(n_views))
        for n_views in (1, 2, 29, 30)
        for i in range(n_views)
    ]
    assert [len(line.split()) for line in corpus(views)] == [2, 29]


def test_main_page_view_excludes_entire_history_per_corpus(corpus):
    en_views = [view("A", 0), view("B", 1)]
    multilingual_views = [
        *en_views,
        view("Hauptseite", 500, lang="de", item=MAIN_PAGE_ID),
    ]
    assert corpus([*en_views, view("Main_Page", 500, item=MAIN_PAGE_ID)]) == []
    assert corpus(multilingual_views) == ["A B"]
    assert corpus(multilingual_views, "all") == []


def test_same_item_with_different_titles_is_not_deduplicated(corpus):
    views = [view("Universe", 0, item="Q1"), view("Universum", 1, lang="de", item="Q1")]
    assert corpus(views, "all") == ["Q1 Q1"]


def test_record_with_invalid_timestamp_still_separates_reloads(table):
    records = [("00:00:00", "A"), ("00:01:00.5", "B"), ("00:02:00", "A")]
    line = "||".join(
        f"ts|2024-02-05 {time}|id|Q|title|{title}|lang|en" for time, title in records
    )
    lines = table("history_lines", [(1, line)])
    assert rows(sessions.build_corpus_lines(lines, ["en"]), "line") == ["A A"]


def test_date_range_can_cross_month_and_year_boundaries(spark):
    days = [date(2022, 11, 1) + timedelta(days=offset) for offset in range(500)]
    log = spark.createDataFrame(
        [day.timetuple()[:3] for day in days], ["year", "month", "day"]
    )
    selected_days = rows(log.filter(logged_between(days[45], days[460])))
    assert [date(*day) for day in selected_days] == days[45:461]
    with pytest.raises(ValueError, match="after the last day"):
        logged_between(days[1], days[0])
