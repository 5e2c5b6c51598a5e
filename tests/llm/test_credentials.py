"""Tests that strong secrets are always flagged, weak ones only if paired. All secrets are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.support import read_column, corpus, with_conflicting_columns
from tests.support import rows
from trailvec.llm import queries
from trailvec.llm.credentials import CORE_KINDS, MAX_PAIR_DISTANCE, find_credentials
from trailvec.llm.spans import span_summary_columns

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp/KEY" * 4

REFERENCE_PATTERNS = (
    (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("AKIA[A-Z0-9]+", 0, 18),
    ("[0-9a-f]+", 0, 16),
)


def plain_report(text):
    spans = sorted(
        (match.start(), kind_idx, match.end())
        for kind_idx, (pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(
        f"{CORE_KINDS[kind_idx]}:{start}:{end}" for start, kind_idx, end in spans
    )
    counts = (sum(span[1] == kind_idx for span in spans) for kind_idx in range(3))
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def detect_credential_kinds(spark, texts):
    return [
        row[1]
        for row in rows(find_credentials(corpus(spark, texts)), "doc_id", "spans.kind")
    ]


def test_spans_match_reference_regexes_on_random_input(spark):
    fragments = [
        *"=: \"'\n😀",
        "\n\n",
        "Token",
        "API_key=",
        "secret:",
        "ſecret=",
        "AKIA",
        "ABCDEFG1",
    ]
    fragments += ["deadbeef", "0123456789", "user=", FAKE_ACCESS_KEY]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    credentials_df = find_credentials(corpus(spark, texts))
    report = rows(
        credentials_df.selectExpr("doc_id", *span_summary_columns(CORE_KINDS))
    )
    assert [row[1:5] for row in report] == [plain_report(text) for text in texts]
    assert all(sum(row[col_idx] for row in report) > 100 for col_idx in range(1, 4))


def test_report_matches_reference_on_sample_corpus(spark, data_dir):
    expected = map(plain_report, read_column(data_dir, "documents", "text"))
    assert [
        row[1:5] for row in rows(queries.credentials_report(spark, data_dir))
    ] == list(expected)


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": ["access", "cloud_secret"],
        f"{FAKE_SECRET_KEY}{' ' * MAX_PAIR_DISTANCE}{FAKE_ACCESS_KEY}": [
            "cloud_secret",
            "access",
        ],
        f"{FAKE_SECRET_KEY}{' ' * MAX_PAIR_DISTANCE} {FAKE_ACCESS_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}": ["access"],
        f"[one]\n{FAKE_ACCESS_KEY}\n[two]\n{FAKE_SECRET_KEY}": ["access"],
        f"user=ann {FAKE_SECRET_KEY}": [],
        "user=ann host=db.invalid": [],
        "pwd=abcd1 pass=efgh2": [],
        "DB_HOST=db.invalid\nDB_USER=ann\nDB_PASS=abcd1": [
            "endpoint",
            "user",
            "weak_secret",
        ],
        "user=ann password=${FROM_VAULT}": [],
        "client_id: app-123456, secret: ghijklmnopqrstuv": ["client_id", "assign"],
        "client_id=0123456789abcdef": ["hex"],
        "mysql://ann:abcd1@db.invalid": ["url_login"],
    }
    assert detect_credential_kinds(spark, list(cases)) == list(cases.values())


def test_pairing_prefers_earlier_match_on_distance_tie(spark):
    credentials_df = find_credentials(
        corpus(spark, [f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY} {FAKE_ACCESS_KEY}"])
    )
    assert rows(credentials_df, "spans.partner") == [[21, 0, 21]]


def test_handles_edge_case_and_very_long_rows(spark):
    texts = [
        None,
        "",
        "user=ann",
        "pwd=abcd1",
        "a" * 10**6,
        "user=ann pwd=abcd1 " * 5000,
    ]
    documents = with_conflicting_columns(corpus(spark, texts, [None, None, 1, 1, 2, 3]))
    actual = rows(find_credentials(documents), "doc_id", F.size("spans"))
    assert actual == [(None, 0), (None, 0), (1, 0), (1, 0), (2, 1), (3, 10_000)]
    assert detect_credential_kinds(spark, []) == []
