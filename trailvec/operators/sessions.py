"""Transform client histories into publishable reading sessions.

Every step operates on the bounded `requests` array of a single row, so no shuffle is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.operators.histories import decode_histories, parse_timestamps
from trailvec.rules import ALL_LANGUAGES, SessionRules


def select_corpora(histories: DataFrame, langs: Sequence[str]) -> DataFrame:
    """Return one history per client and requested corpus (`lang`), with the matching requests."""
    lang = F.col("lang")
    corpus_requests = F.filter(
        "requests", lambda request: (lang == ALL_LANGUAGES) | (lang == request.lang)
    )
    history_langs = F.array_append(F.col("requests.lang"), ALL_LANGUAGES)
    exploded = histories.withColumn(
        "lang", F.explode(F.array_intersect(history_langs, F.lit(list(langs))))
    )
    return exploded.withColumn("requests", corpus_requests)


def split_by_language(histories: DataFrame) -> DataFrame:
    """Split each client's history into one row per language (`lang`)."""
    exploded = histories.withColumn(
        "lang", F.expr("explode(array_distinct(requests.lang))")
    )
    return exploded.withColumn(
        "requests", F.expr("filter(requests, request -> request.lang = lang)")
    )


def drop_blocklisted(
    histories: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Drop histories that contain a blocklisted item, including all their sessions."""
    return histories.filter(
        ~F.exists("requests", lambda request: request.id.isin(*rules.blocklist))
    )


def drop_short_histories(
    histories: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Drop histories shorter than the minimum session length."""
    return histories.filter(F.size("requests") >= rules.min_length)


def collapse_reloads(histories: DataFrame) -> DataFrame:
    """Deduplicate consecutive requests by title, keeping the first regardless of the time gap."""
    is_first_in_run = "(request, i) -> NOT request.title <=> get(requests, i - 1).title"
    return histories.withColumn(
        "requests", F.expr(f"filter(requests, {is_first_in_run})")
    )


def sessionize_histories(
    histories: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Split histories into one row per session at gaps strictly longer than `rules.gap_seconds`."""
    gap = "unix_seconds(get(requests, i).ts) - unix_seconds(get(requests, i - 1).ts)"
    # The gap is null at both ends of the history, so they also count as session boundaries.
    boundaries = f"filter(sequence(0, size(requests)), i -> ({gap} > {rules.gap_seconds}) IS NOT FALSE)"
    session_slices = """transform(
        slice(cuts, 2, size(cuts)), (stop, i) -> slice(requests, cuts[i] + 1, stop - cuts[i]))"""
    with_boundaries = histories.withColumn("cuts", F.expr(boundaries))
    return with_boundaries.withColumn(
        "requests", F.expr(f"explode({session_slices})")
    ).drop("cuts")


def filter_sessions_by_length(
    sessions: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Keep sessions within the length limits. Longer sessions are dropped, not truncated."""
    return sessions.filter(
        F.size("requests").between(rules.min_length, rules.max_length)
    )


def anonymize_sessions(sessions: DataFrame) -> DataFrame:
    """Return each session's article records and view count, without timestamps or client columns."""
    to_article = "request -> struct(request.lang AS lang, request.title AS title, request.id AS id)"
    return sessions.selectExpr(
        f"transform(requests, {to_article}) AS requests", "size(requests) AS n_views"
    )


def render_sessions(sessions: DataFrame, tokens: Column) -> DataFrame:
    """Format sessions as corpus rows: `lang`, a space-separated `line` of tokens, and `n_tokens`."""
    line = F.array_join(tokens, " ")
    return sessions.select(
        "lang", line.alias("line"), F.expr("size(requests) AS n_tokens")
    )


def build_reading_sessions(
    histories: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Build valid sessions from typed histories, collapsing reloads before measuring time gaps."""
    return _build_valid_sessions(_clean_histories(histories, rules), rules)


def language_corpora(
    histories: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Build a title corpus for every language in the typed histories."""
    sessions = build_reading_sessions(
        split_by_language(histories.select("requests")), rules
    )
    return render_sessions(sessions, F.col("requests.title"))


def build_corpus_lines(
    history_lines: DataFrame, langs: Sequence[str], rules: SessionRules = SessionRules()
) -> DataFrame:
    """Build the requested corpora in a single pass over encoded histories.

    The all-languages corpus uses item ids as tokens; the others use titles. Records with invalid
    timestamps are still included in blocklist checks and reload deduplication.
    """
    histories = select_corpora(
        decode_histories(history_lines.select("requests")), langs
    )
    sessions = _build_valid_sessions(
        parse_timestamps(_clean_histories(histories, rules)), rules
    )
    item_ids = F.when(F.col("lang") == ALL_LANGUAGES, F.col("requests.id"))
    return render_sessions(sessions, item_ids.otherwise(F.col("requests.title")))


def _clean_histories(histories: DataFrame, rules: SessionRules) -> DataFrame:
    return collapse_reloads(
        drop_blocklisted(drop_short_histories(histories, rules), rules)
    )


def _build_valid_sessions(histories: DataFrame, rules: SessionRules) -> DataFrame:
    return filter_sessions_by_length(sessionize_histories(histories, rules), rules)
