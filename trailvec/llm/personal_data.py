"""Personal data in texts, found with built-in functions and without a shuffle.

Regular expressions propose spans, checksums and range checks confirm them, and the words around
a span raise or lower its score.
"""

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.llm.spans import (
    substring_utf32,
    find_matches,
    encode_utf32,
    let,
    mask_spans,
    array_if,
    quoted,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# These score so high that no context takes them below `MIN_SCORE`.
CORE_KINDS = ("email", "ip", "card", "phone")

# Words that suggest that a number or address belongs to no person.
NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|version|isbn|order|invoice|serial|tracking"
)

# The length of an international bank account number, by country.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|PK|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|EG|UA",
    31: "MT",
}

# Checks of `found.value`, the text of a match.
_N_DIGITS = "length(regexp_replace(found.value, '[^0-9]', ''))"
_DIGITS = "CAST(regexp_extract_all(found.value, '[0-9]', 0) AS array<int>)"
_HAS_VALID_OCTETS = (
    "forall(split(found.value, '[.]'), part -> try_cast(part AS int) <= 255)"
)
_PASSES_LUHN = f"""aggregate(
    transform(reverse({_DIGITS}), (digit, i) -> digit * (1 + i % 2)),
    0, (total, x) -> total + IF(x > 9, x - 9, x)) % 10 = 0"""
_PASSES_MOD_97 = """aggregate(
    transform(
        split(regexp_replace(replace(found.value, ' '), '^(.{4})(.*)$', '$2$1'), ''),
        sign -> int(conv(sign, 36, 10))),
    0, (remainder, x) -> (remainder * IF(x > 9, 100, 10) + x) % 97) = 1"""
_PASSES_ROUTING_CHECK = f"""aggregate(
    transform({_DIGITS}, (digit, i) -> digit * array(3, 7, 1)[i % 3]),
    0, (total, x) -> total + x) % 10 = 0"""


class Recogniser(NamedTuple):
    """One kind of personal data. Texts in which the pattern `needs` is absent are not searched."""

    kind: str
    pattern: str
    confirms: str
    score: float
    context_words: str
    needs: str = "[0-9]"


# Possessive repeats and look-behinds keep the matcher linear and off the stack on long runs.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DIGIT_RUN = "[0-9](?:[ -]?[0-9])++"
_CARD_CONTEXT_WORDS = "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta"
_PHONE_CONTEXT_WORDS = "phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono"
_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)

RECOGNISERS = (
    Recogniser(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.9,
        "e-?mail|contact|write|kontakt|courriel|correo",
        needs="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _HAS_VALID_OCTETS,
        0.8,
        "ip|address|host|client|login",
    ),
    Recogniser(
        "card",
        _DIGIT_RUN,
        f"{_N_DIGITS} IN (16, 17, 18, 19) AND {_PASSES_LUHN}",
        0.85,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_N_DIGITS} >= 8 AND {_N_DIGITS} <= 15",
        0.8,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        _PASSES_MOD_97,
        0.75,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recogniser(
        "short_card",
        _DIGIT_RUN,
        f"{_N_DIGITS} IN (13, 14, 15) AND {_PASSES_LUHN}",
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "routing",
        r"(?=[0-9])\b[0-9]{9}\b",
        _PASSES_ROUTING_CHECK,
        0.3,
        "routing|aba|rtn",
    ),
    Recogniser(
        "ssn",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "found.value NOT RLIKE '^(000|666|9)|-00-|-0000'",
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recogniser(
        "local_phone",
        r"(?=[(0-9])(?<![+0-9][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        "found.value RLIKE '^[(]?[2-9]'",
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
)


def pii_spans_sql(text: str, min_score: float = MIN_SCORE) -> str:
    """SQL for the `kind`, `start`, `end` and `score` of all findings, by kind and then start."""
    found = (
        array_if(
            f"{text} RLIKE {quoted(needs)}",
            " || ".join(_recogniser_sql(text, r) for r in kinds),
        )
        for needs, kinds in groupby(RECOGNISERS, lambda recogniser: recogniser.needs)
    )
    return f"filter({' || '.join(found)}, span -> span.score >= {min_score}D)"


def _recogniser_sql(text: str, recogniser: Recogniser) -> str:
    before = substring_utf32("wide", f"found.start - {CONTEXT_CHARS}", "found.start")
    after = substring_utf32("wide", "found.end", f"found.end + {CONTEXT_CHARS}")
    support, doubt = (
        "int(context RLIKE {})".format(quoted(rf"(?iU)\b(?:{words})s?\b"))
        for words in (recogniser.context_words, NEGATIVE_CONTEXT_WORDS)
    )
    score = let(
        f"double(least(1, {recogniser.score} + {CONTEXT_WEIGHT} * ({support} - {doubt})))",
        context=f"{before} || ' ' || {after}",
    )
    span = (
        f"struct('{recogniser.kind}' AS kind, found.start, found.end, {score} AS score)"
    )
    scored = let(f"transform(confirmed, found -> {span})", wide=encode_utf32(text))
    proposed = find_matches(text, recogniser.pattern)
    return let(
        array_if("size(confirmed) > 0", scored),
        confirmed=f"filter({proposed}, found -> {recogniser.confirms})",
    )


def find_pii(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add `spans`, as `personal_spans` finds them in the whole `text` of each row.

    Null and empty texts have none. Spans of different kinds may overlap. Rows are treated one by
    one, so repeated rows stay repeated. A column named `spans` is replaced, and others are kept.
    """
    return documents.withColumn("spans", F.expr(pii_spans_sql("text", min_score)))


def redact_pii(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Put a tag such as `[EMAIL]` in place of each finding in `text`.

    Texts without findings, null ones included, and all other columns stay as they are.
    """
    masked = mask_spans("text", pii_spans_sql("text", min_score))
    return documents.withColumn("text", F.expr(masked))
