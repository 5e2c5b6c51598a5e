"""Secrets in texts, found with built-in functions.

A credential often has several parts: who (an identifier), the proof (a secret) and where (an
endpoint). Strong patterns are reported wherever they stand. Weak ones, such as a user name or a
short password, are reported only if an interval join finds a complementary part close by in the
same scope. Only the positions of parts are shuffled, never texts.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.llm.spans import find_matches, let, array_if, quoted, prefix_scan
from trailvec.sources.scratch import materialize

# Parts belong together if at most this many characters lie between them.
MAX_PAIR_DISTANCE = 256

CORE_KINDS = ("assign", "access", "hex")

# A scope ends at an empty line, a `[section]` heading or a `---` rule.
SCOPE_BOUNDARY_PATTERN = r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\]|---)"


class CredentialRule(NamedTuple):
    """A kind of span. Parts can link if they share a family and just one of them is a secret.

    Texts that hold none of the strings in `needs` are not searched, and matches in which the
    pattern `check` is not found are dropped.
    """

    kind: str
    role: str
    families: tuple[str, ...]
    pattern: str
    strong: bool = False
    needs: tuple[str, ...] = ("",)
    check: str = ""


_BASE64_CHAR = "[A-Za-z0-9+/]"
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT = "[\"']? *+[:=] *+[\"']?"
_ASSIGNMENT_OPERATORS = (":", "=")


def _key_value_pattern(names: str, value: str) -> str:
    return f"(?<![A-Za-z0-9])(?i:{names}){_ASSIGNMENT}{value}"


CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        "secret",
        ("cloud", "client", "login"),
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE_CHAR}++",
        strong=True,
        needs=_ASSIGNMENT_OPERATORS,
        check=f"^[A-Za-z_]++{_ASSIGNMENT}{_VALUE_CHAR}{{12}}",
    ),
    CredentialRule(
        "access",
        "identifier",
        ("cloud",),
        "AKIA[A-Z0-9]{14,}+",
        strong=True,
        needs=("AKIA",),
    ),
    CredentialRule("hex", "secret", ("client",), "[0-9a-f]{16,}+", strong=True),
    CredentialRule(
        "url_login",
        "secret",
        ("login",),
        r"(?<=://)[^\s:/@]{1,128}+:[^\s/@]{3,128}+(?=@\w)",
        strong=True,
        needs=("://",),
    ),
    CredentialRule(
        "session_access",
        "identifier",
        ("cloud",),
        r"\bASIA[A-Z0-9]{16}\b",
        needs=("ASIA",),
    ),
    CredentialRule(
        "cloud_secret",
        "secret",
        ("cloud",),
        f"(?<!{_BASE64_CHAR}){_BASE64_CHAR}{{40}}+(?!{_BASE64_CHAR})",
        check="^(?=.*[a-z])(?=.*[A-Z])",
    ),
    CredentialRule(
        "cloud_endpoint",
        "endpoint",
        ("cloud",),
        r"(?<![a-z0-9.-])[a-z0-9.-]{1,200}\.amazonaws\.com\b",
        needs=(".amazonaws.com",),
    ),
    CredentialRule(
        "client_id",
        "identifier",
        ("client",),
        _key_value_pattern("(?:client|app|account|key)[_-]?s?id", r"[\w.-]{6,}+"),
        needs=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "user",
        "identifier",
        ("login",),
        _key_value_pattern("user(?:[_ ]?(?:name|id))?|login|uid", r"[\w.@-]{2,}+"),
        needs=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "weak_secret",
        "secret",
        ("client", "login"),
        _key_value_pattern(
            "password|passwd|pass|pwd|secret", r"""[^\s"',;$<{*][^\s"',;]{3,}+"""
        ),
        needs=_ASSIGNMENT_OPERATORS,
        check=f"^(?!(?i:password|passwd|secret){_ASSIGNMENT}{_VALUE_CHAR}{{12}})",
    ),
    CredentialRule(
        "endpoint",
        "endpoint",
        ("client", "login"),
        _key_value_pattern("host(?:name)?|server|endpoint", r"[\w.:/-]{3,}+")
        + r"|\b(?:postgres(?:ql)?|mysql|mongodb|redis|amqps?|ldaps?|s?ftp)://[\w.:-]++(?!@)",
        needs=_ASSIGNMENT_OPERATORS,
    ),
)


def find_credentials(documents: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """The `doc_id` and `spans` of each row, from its whole `text`.

    A span has `kind`, `role`, `start`, `end` and `partner`: the start of the nearest
    complementary part (the earlier of two as near), or null for a strong part that stands alone.
    Spans are in order of start and then of `PARTS`. Null and empty texts have none. Every row gets
    its own result, also if ids are null or repeat. Other columns are ignored.
    """
    scanned = materialize(
        documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.expr(_candidate_spans_sql("text")).alias("parts"),
        )
    )
    parts = scanned.select("row", F.inline("parts"))
    for field in ("kind", "role", "families", "strong"):
        values = (getattr(part, field) for part in CREDENTIAL_RULES)
        table = F.array(
            *(F.lit(list(v) if isinstance(v, tuple) else v) for v in values)
        )
        parts = parts.withColumn(field, F.get(table, "part"))
    reported = (
        parts.join(
            _join_nearest_partners(parts, reach), ["row", "part", "start"], "left"
        )
        .filter("strong OR partner IS NOT NULL")
        .groupBy("row")
        .agg(
            F.expr(
                "collect_list(struct(start, part, end, kind, role, partner)) AS spans"
            )
        )
    )
    ordered = "transform(sort_array(spans), s -> struct(s.kind, s.role, s.start, s.end, s.partner))"
    return scanned.join(reported, "row", "left").selectExpr(
        "doc_id", f"coalesce({ordered}, array()) AS spans"
    )


def _candidate_spans_sql(text: str) -> str:
    """SQL for the `start`, `end`, `part` (its place in `PARTS`) and `scope` of every candidate."""

    def numbered(matches: str, number: int) -> str:
        return f"transform({matches}, found -> struct(found.start, found.end, {number} AS part))"

    def candidates(number: int, part: CredentialRule) -> str:
        is_possible = " OR ".join(
            f"contains({text}, {quoted(need)})" for need in part.needs
        )
        is_sound = f"found.value RLIKE {quoted(part.check)}"
        matches = f"filter({find_matches(text, part.pattern)}, found -> {is_sound})"
        return array_if(is_possible, numbered(matches, number))

    scopes = prefix_scan("transform(marks, mark -> int(mark.part < 0))")
    scoped = "(mark, n) -> struct(mark.start, mark.end, mark.part, n AS scope)"
    with_scopes = let(
        f"filter(zip_with(marks, {scopes}, {scoped}), mark -> mark.part >= 0)",
        marks=f"sort_array(candidates || {numbered(find_matches(text, SCOPE_BOUNDARY_PATTERN), -1)})",
    )
    return let(
        array_if("size(candidates) > 0", with_scopes),
        candidates=" || ".join(
            candidates(*entry) for entry in enumerate(CREDENTIAL_RULES)
        ),
    )


def _join_nearest_partners(parts: DataFrame, reach: int) -> DataFrame:
    """The interval join, as an equi-join on stretches of text that hold a bounded few parts."""

    def by_stretch(margin: int) -> DataFrame:
        first = f"greatest(start - {margin}, 0)"
        last = f"(end + {margin})"
        stretches = f"sequence({first} DIV {reach + 1}, {last} DIV {reach + 1})"
        return parts.withColumn("stretch", F.explode(F.expr(stretches)))

    gap = "greatest(other.start - own.end, own.start - other.end)"
    return (
        by_stretch(reach)
        .alias("own")
        .join(by_stretch(0).alias("other"), ["row", "scope", "stretch"])
        .filter(f"{gap} BETWEEN 0 AND {reach}")
        .filter("(own.role = 'secret') != (other.role = 'secret')")
        .filter("arrays_overlap(own.families, other.families)")
        .groupBy("row", "own.part", "own.start")
        .agg(F.expr(f"min(struct({gap} AS gap, other.start)).start AS partner"))
    )
