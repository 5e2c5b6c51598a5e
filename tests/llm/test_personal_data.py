"""Tests for PII detection, checked against reference regexes. All numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.support import (
    read_column,
    corpus,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import rows
from trailvec.llm import queries
from trailvec.llm.personal_data import CORE_KINDS, find_pii, redact_pii
from trailvec.llm.spans import span_summary_columns


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RECOGNISERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_report(text):
    matches = {
        kind: [m for m in re.finditer(pattern, text or "") if is_valid(m[0])]
        for kind, (pattern, is_valid) in REFERENCE_RECOGNISERS.items()
    }
    serialized = ",".join(
        f"{kind}:{m.start()}:{m.end()}" for kind in matches for m in matches[kind]
    )
    return *map(len, matches.values()), hashlib.sha256(serialized.encode()).hexdigest()


def detect_pii_values(spark, texts):
    results = rows(find_pii(corpus(spark, texts)), "doc_id", "text", "spans")
    return [
        [(s["kind"], text[s["start"] : s["end"]], s["score"]) for s in spans]
        for _, text, spans in results
    ]


def test_spans_match_reference_regexes_on_random_fragments(spark):
    fragments = [
        *"@.-+ (\n😀é",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "255.",
        "256",
        "0007.",
        "1.2.3.4",
        "+49 30",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "555-0100",
        "99999999999999999999",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    pii_df = find_pii(corpus(spark, texts))
    report = rows(pii_df.selectExpr("doc_id", *span_summary_columns(CORE_KINDS)))
    assert [row[1:6] for row in report] == [plain_report(text) for text in texts]
    assert all(
        sum(row[column_index] for row in report) > 100 for column_index in range(1, 5)
    )


def test_sample_corpus_report_matches_reference_without_python_udfs(spark, data_dir):
    report = queries.personal_data_report(spark, data_dir)
    expected = map(plain_report, read_column(data_dir, "documents", "text"))
    assert [row[1:6] for row in rows(report)] == list(expected)
    assert not uses_python_udf(report)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "IBAN GB82 WEST 1234 5698 7654 32 BIC": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 1.0)
        ],
        "DE89370400440532013000": [("iban", "DE89370400440532013000", 0.75)],
        "IBAN DE89370400440532013001": [],
        "Amex 3782 822463 10005": [("short_card", "3782 822463 10005", 0.7)],
        "3782 822463 10005": [],
        "Amex" + " " * 50 + "3782 822463 10005": [],
        "routing 123456780": [("routing", "123456780", 0.6)],
        "routing 123456781": [],
        "219-09-9999 is my SSN": [("ssn", "219-09-9999", 0.7)],
        "SSN 000-09-9999": [],
        "call (202) 555-0100": [("local_phone", "(202) 555-0100", 0.65)],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
    }
    assert detect_pii_values(spark, list(cases)) == list(cases.values())


def test_handles_long_repetitive_text_and_many_matches(spark):
    texts = [
        "a" * 10**6 + " @",
        "1 " * 300_000,
        "a@b" + ".c" * 200_000,
        "é a@b.c" * 30_000,
    ]
    pii_df = find_pii(corpus(spark, texts))
    assert rows(pii_df, "doc_id", F.size("spans")) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 30_000),
    ]
    assert rows(redact_pii(corpus(spark, texts[3:])), "text") == ["é [EMAIL]" * 30_000]


def test_redacts_edge_case_rows_and_preserves_other_columns(spark):
    texts = [None, "", "😀 x@1.2.3.4 \ufeffand 9.9.9.9\ufeff.", "clean", "clean"]
    documents = with_conflicting_columns(corpus(spark, texts, [None, 1, 2, 3, 3]))
    redacted_df = redact_pii(documents)
    assert rows(redacted_df.drop("text")) == rows(documents.drop("text"))
    redacted_text = "😀 [EMAIL] \ufeffand [IP]\ufeff."
    assert rows(redacted_df, "text") == [None, "", "clean", "clean", redacted_text]
    assert rows(find_pii(documents), F.size("spans")) == [0, 0, 0, 0, 3]
    assert rows(redact_pii(corpus(spark, []))) == []
