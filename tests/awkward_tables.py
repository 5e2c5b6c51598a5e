"""Small, schema-valid test tables that cover edge cases.

All data is synthetic, including IP addresses and malformed text. Each table is skewed: one hot key
or duplicated row accounts for about a third of its rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailvec.sources.tables import SCHEMAS

LANGS = ["en", "de", "ja", "all", "EN", "01", ""]
TITLES = [
    *(f"Page_{i}" for i in range(14)),
    *["AC/DC", "C++", "100%", "Café", "Café", "A B", "～", "\U0001d11e", "Two words"],
    *[
        "Trek:_Voyage",
        "Mars_(disambiguation)",
        "Disambiguation",
        '"Quoted"',
        "Main_Page",
    ],
]
IDS = [f"Q{i}" for i in range(1, len(TITLES))] + ["Q5296"]
ARTICLES = [
    (lang, title, item_id) for lang in LANGS for title, item_id in zip(TITLES, IDS)
]
GATEWAY_CLIENT = ("192.0.2.1", "gateway", None)
AMBIGUOUS_CLIENTS = [
    (None,) * 3,
    ("",) * 3,
    ("a", None, "-"),
    (None, "a", "-"),
    ("a", "", "-"),
]
CLIENTS = AMBIGUOUS_CLIENTS + [(f"192.0.2.{i}", "browser", "-") for i in range(2, 120)]
GAP_SECONDS = [0, 0, 1, 40, 299, 300, 301, 1799, 1800, 1801, 3600, 50_000, 86_401]
BAD_PATHS = [
    *[
        None,
        "",
        "/wiki/",
        "/w/index.php",
        "/wiki/100%",
        "/wiki/%+1",
        "/wiki/%zz",
        "/wiki/%FF",
    ],
    *[
        "/wiki/%E3%82b",
        "/wiki/Two+words",
        "/wiki/Caf%25C3",
        "/x/wiki/Page_1",
        "%2Fwiki%2FPage_2",
    ],
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]], parts: int = 3) -> str:
    """Write each table as `parts` Parquet files. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        for part in range(parts):
            write_part(data_dir, name, part, tables.get(name, [])[part::parts])
    return str(data_dir)


def write_part(data_dir: Path, name: str, part: int, rows: list[tuple]) -> str:
    """Write one Parquet part file for a table and return the table's path."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir / f"{name}.parquet")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of each table in random order, keyed by table name."""
    generators = {
        "request_log": _generate_request_log,
        "article_views": _generate_article_views,
        "history_lines": _generate_history_lines,
        "session_lines": _generate_session_lines,
        "sitelinks": _generate_sitelinks,
        "redirects": _generate_redirects,
        "page_props": _generate_page_props,
        "site_pages": _generate_site_pages,
        "entity_json": _generate_entity_json,
        "token_vectors": _generate_token_vectors,
        "vector_lines": _generate_vector_lines,
        "lookups": _generate_lookups,
    }
    rng = random.Random(seed)
    tables = {name: generate(rng) for name, generate in generators.items()}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_skew(rows, hot_row):
    return rows + [hot_row] * (len(rows) // 2)


def _random_article(rng):
    idx = -1 if rng.random() < 0.01 else int(rng.random() ** 2 * (len(TITLES) - 1))
    return rng.choice(["en"] * 6 + LANGS), TITLES[idx], IDS[idx]


def _generate_visits(rng):
    """Yield (log date, client, timestamp), including late-arriving events and null timestamps."""
    for client in [*CLIENTS, *[GATEWAY_CLIENT] * 50]:
        ts = datetime(2024, 2, 25, 20, tzinfo=UTC) + timedelta(
            minutes=30 * rng.randrange(99)
        )
        for _ in range(rng.choice([1, 2, 30, 45, 60])):
            ts += timedelta(
                seconds=rng.choice(GAP_SECONDS[: rng.choice([4, 4, 10, 13])])
            )
            logged_at = ts + timedelta(days=rng.choice([0] * 20 + [1, 3, -1]))
            logged_at = min(logged_at, datetime(2024, 3, 4, tzinfo=UTC))
            yield logged_at.timetuple()[:3], client, None if rng.random() < 0.03 else ts


def _generate_request_log(rng):
    def with_noise(default, *alternatives):
        return default if rng.random() < 0.96 else rng.choice(alternatives)

    rows = []
    for day, client, ts in _generate_visits(rng):
        lang, title, _ = _random_article(rng)
        host = with_noise(
            (lang, "encyclopedia"), None, (None, "encyclopedia"), (None, None)
        )
        path = f"/wiki/{quote(with_noise(title, f'Alias_{title}', 'Chain_1', 'Twice', 'Nowhere'))}"
        query = with_noise(
            "", *[None, "?action=history", "?Action=Edit"] * 6, "?veaction=edit"
        )
        request_type = with_noise(True, False, None), with_noise("text", "upload")
        agent = with_noise("user", "spider", None)
        rows.append(
            (
                *day,
                ts,
                *client,
                host,
                with_noise(path, *BAD_PATHS),
                query,
                *request_type,
                agent,
            )
        )
    ts = datetime(2024, 2, 28, tzinfo=UTC)
    reload_row = (
        2024,
        2,
        28,
        ts,
        *GATEWAY_CLIENT,
        ("en", "encyclopedia"),
        "/wiki/Page_0",
        "",
        True,
    )
    return _add_skew(rows + rows[::50], (*reload_row, "text", "user"))


def _generate_article_views(rng):
    rows = [
        (*day, *client, ts, *_random_article(rng))
        for day, client, ts in _generate_visits(rng)
    ]
    null_ts_row = (2024, 2, 27, "192.0.2.200", "clockless", "-", None, *ARTICLES[0])
    reload_row = (
        2024,
        2,
        27,
        *GATEWAY_CLIENT,
        datetime(2024, 2, 27, tzinfo=UTC),
        *ARTICLES[0],
    )
    return _add_skew(rows + rows[::50] + [null_ts_row] * 2, reload_row)


def _generate_history_lines(rng):
    malformed_templates = [
        "",
        "ts|{ts}|id|{id}|title|a|b|lang|{lang}",
        "ts|{ts}|id|{id}|title|a|b|c|lang|{lang}",
        "ts|{ts}|id|{id}|title||lang|{lang}",
        "ts|{ts}|id|{id}|lang|{lang}|title|",
        "ts|{ts}|id|{id}|title|{title}",
        "lang|{lang}|title|{title}|id|Q0|ts|{ts}|id|{id}|extra|id",
        "ts|{ts}.5|id|{id}|title|{title}|lang|{lang}",
        "ts| {ts}|id|{id}|title|{title}|lang|{lang}\r",
        *(
            f"ts|{bad_ts}|id|{{id}}|title|{{title}}|lang|{{lang}}"
            for bad_ts in [
                "2024-02-30 10:00:00",
                "2024-02-05 24:00:00",
                "2024-2-5 1:00:00",
                "-",
            ]
        ),
    ]
    lines = []
    for _ in range(80):
        ts, records = datetime(2024, 3, 10, 1), []
        for _ in range(rng.choice([0, 1, 2, 8, 40, 70])):
            ts += timedelta(
                seconds=rng.choice(GAP_SECONDS[: rng.choice([4, 4, 4, 11])])
            )
            lang, title, item_id = _random_article(rng)
            template = "ts|{ts}|id|{id}|title|{title}|lang|{lang}"
            template = (
                rng.choice(malformed_templates) if rng.random() < 0.15 else template
            )
            records.append(template.format(ts=ts, id=item_id, title=title, lang=lang))
        rng.shuffle(records)
        lines.append("||".join(records))
    return list(enumerate(_add_skew(lines, max(lines, key=len))))


def _generate_session_lines(rng):
    lines = [
        ("de", " \t "),
        ("all", ""),
        ("all", "Q900"),
        ("all", "Q1 Q901"),
        ("", "a b"),
    ]
    for _ in range(900):
        lang, vocabulary = rng.choice([("all", IDS), ("all", IDS), ("en", TITLES)])
        topic_tokens = vocabulary[rng.randrange(3) :: 3]
        tokens = rng.choices(topic_tokens, k=rng.choice([1, 2, 3, 4, 9, 20]))
        lines.append(
            (lang, "".join(token + rng.choice([" ", "\t", "  "]) for token in tokens))
        )
    lines.append(("all", " ".join(f"Q{i}" for i in range(300))))
    lines = _add_skew(lines, ("all", " Q1 Q2 Q2 q1"))
    return [(7 * i - 50, *line) for i, line in enumerate(lines)]


def _generate_sitelinks(rng):
    rows = [
        (item_id, lang, title)
        for lang, title, item_id in ARTICLES
        if rng.random() < (0.95 if lang == "en" else 0.6)
    ]
    rows += [
        ("Q10", "en", "Page_1"),
        ("Q2", "en", "Also_Page_1"),
        ("Q999", "xx", "Unread"),
    ]
    rows += [rows[3]] + [(f"Q{i}", "en", f"Rare_{i}") for i in range(40, 70)]
    return _add_skew(rows, ("Q41", "de", "Rare_41"))


def _generate_redirects(rng):
    namespaces = [0, 0, 0, 4, None]
    rows = [
        ("en", f"Alias_{title}", 0, title, rng.choice(namespaces)) for title in TITLES
    ]
    rows += [("en", f"Chain_{hop}", 0, f"Chain_{hop + 1}", 0) for hop in range(17)]
    rows += [("de", f"Chain_{hop}", 0, f"Chain_{hop % 5 + 1}", 0) for hop in range(6)]
    rows += [
        ("en", "Twice", 0, target, 0) for target in ("Page_3", "Page_2", "Page_2", None)
    ]
    rows += [("en", "Page_4", 0, "Page_4", 0), ("en", "Page_5", 0, None, 0)]
    rows += [("en", "Page_6", 0, "Page_0", 0), ("en", "Page_7", 1, "Page_0", 0)]
    return rows + [("en", f"Name_{i}", 0, "Chain_9", 0) for i in range(len(rows) // 2)]


def _generate_page_props(rng):
    namespaces = [0, 1, None]
    prop_names = ["disambiguation", "Disambiguation", "page_image"]
    rows = [
        (
            lang,
            rng.choice([title, title, None]),
            rng.choice(namespaces),
            rng.choice(prop_names),
        )
        for lang, title, _ in ARTICLES
    ]
    return _add_skew(rows, ("en", "Page_3", 0, "disambiguation"))


def _generate_site_pages(rng):
    rows = []
    for page_id, (lang, title, _) in enumerate(ARTICLES):
        text = " and ".join(rng.sample(TITLES, 15)).replace("_", " ")
        links = [
            rng.choice([link, f"Alias_{link}", None]) for link in rng.sample(TITLES, 12)
        ]
        content = rng.choice([text] * 5 + ["", None]), rng.choice(
            [links] * 3 + [[], None]
        )
        rows.append((page_id, lang, rng.choice([0, 0, 0, 1]), title, *content))
    return _add_skew(rows, rows[0])


def _generate_entity_json(rng):
    def make_entity(item_id):
        langs = rng.sample(LANGS, 4)
        sitelinks = {f"{lang}wiki": {"title": rng.choice(TITLES)} for lang in langs}
        bad_link = rng.choice(
            [{"title": 5}, {"title": ""}, {"title": None}, {}, "text", [], None]
        )
        sitelinks |= {
            rng.choice(["enwiki", "frwiki", "frwiki"]): bad_link,
            "enwikinotes": {"title": "N"},
        }
        return {
            "sitelinks": rng.choice([sitelinks] * 6 + [[], {}, None, 3]),
            "id": item_id,
        }

    rows = []
    for day in (date(2024, 3, 4), date(2024, 3, 11)):
        valid = json.dumps(
            {"id": "Q3", "sitelinks": {"enwiki": {"title": "Never taken"}}}
        )
        bodies = [
            json.dumps(make_entity(rng.choice(IDS))) + rng.choice(",, ")
            for _ in range(25)
        ]
        bodies += [
            "[",
            "]",
            "",
            "null",
            f"[{valid}]",
            valid[:-1],
            valid + ",,",
            valid + " x",
        ]
        bodies += [valid + valid, f"{valid},{valid}", valid.replace('"', "'")]
        bodies.append(json.dumps(make_entity(7)))
        rows += [("dump", day, body) for body in bodies]
        for _ in range(30):
            entities = {
                item_id: make_entity(item_id) for item_id in rng.sample(IDS, 3)
            } | {"-1": "missing"}
            body = json.dumps({"entities": entities}, ensure_ascii=rng.random() < 0.5)
            malformed_bodies = [body[:-1], body + "}", f"[{body}]"]
            rows.append(("api", day, rng.choice([body] * 5 + malformed_bodies)))
        rows += [("api", day, body) for body in ("<html>", "{}", '{"entities":[]}', "")]
    return _add_skew(rows, rows[0])


def _random_vector(rng, topic):
    values = [round(rng.gauss(0, 0.08) + (axis == topic % 3), 4) for axis in range(50)]
    return [value + 0.0 for value in values]


def _generate_token_vectors(rng):
    rows = []
    for lang, tokens in (("all", [f"Q{i}" for i in range(1, 60)]), ("en", TITLES[:-2])):
        shared_vector = _random_vector(rng, 0)
        for idx, token in enumerate(tokens):
            vector = rng.choice(
                [_random_vector(rng, idx)] * 10 + [shared_vector] * 5 + [[0.0] * 50]
            )
            rows.append((token, lang, 3 * idx + 1, vector))
    return rows + [("Alone", "xx", 5, _random_vector(rng, 1))]


def _generate_vector_lines(rng):
    item_lines = [
        f"Q{rng.randrange(70)} {' '.join(map(str, _random_vector(rng, idx)))}"
        + rng.choice(" \r")
        for idx in range(120)
    ]
    edge_cases = [
        "a 1 2",
        "",
        "b 1",
        "c 1 2 3",
        "d nan 1",
        "e 1,5 2",
        "f 1e3 -.5",
        "g 1e999 1",
        "h 0 0",
    ]
    edge_cases += ["i  1", "j 1f 2", "k 0x1p3 1", "l +1. 2E-2", "\tm 1 2\r\n"]
    edge_cases += ["n 1\t 2", "a 3 4", "o - 1"]
    files = {
        "items.txt": ("all", ["120 50", *item_lines]),
        "a b=c%.txt": ("de", [" 6 2\r", *edge_cases]),
        "01": ("ja", ["0 2"]),
        "headless.txt": ("all", item_lines[:3]),
        "signed.txt": ("de", ["+1 2", "a 1 2"]),
    }
    lines = [
        (name, lang, line)
        for name, (lang, content) in files.items()
        for line in content
    ]
    return [(3 * i - 9, *line) for i, line in enumerate(lines)]


def _generate_lookups(rng):
    vectors = [[0.0] * 50, [], [1.0] * 49, [None] + [1.0] * 49, [float("nan")] * 50]
    vectors += [
        [scale * x for x in _random_vector(rng, 0)] for scale in (1, 0.6, 30, 1e-12)
    ]
    rows = [(None, None, None, None, vector) for vector in vectors]
    for _ in range(60):
        lang, title, item_id = _random_article(rng)
        title = rng.choice([title, title.replace("_", " "), title.lower(), None])
        target_lang = rng.choice([*LANGS, "xx", None])
        rows.append(
            (rng.choice([lang] * 9 + [None]), title, target_lang, item_id, None)
        )
    rows = _add_skew(rows, ("en", "Page 2", "de", "Q1", _random_vector(rng, 2)))
    return [(i, *row) for i, row in enumerate(rows)]
