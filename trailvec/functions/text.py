"""Column expressions for parsing titles, request paths and corpus lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the article title in a request path and for an invalid percent escape.
ARTICLE_PATH_PATTERN = "/wiki/(.*)"
INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def prevent_inlining(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into every downstream filter on it."""
    return F.explode(F.array(expr))


def has_invalid_escape(path: Column) -> Column:
    """Return true if a path cannot be percent-decoded."""
    return path.rlike(INVALID_ESCAPE_PATTERN)


def extract_title(path: Column) -> Column:
    """Extract the article title from a request path; return empty or null if there is none.

    The path is URL-decoded once as form data, so `+` becomes a space.
    """
    is_unescaped = ~path.contains("%") & ~path.contains("+")
    decoded = F.when(is_unescaped, path).when(
        ~has_invalid_escape(path), F.try_url_decode(path)
    )
    return F.regexp_extract(decoded, ARTICLE_PATH_PATTERN, 1)


def spaces_to_underscores(title: Column | str) -> Column:
    """Convert a title to its stored form by replacing spaces with underscores."""
    return F.replace(title, F.lit(" "), F.lit("_"))


def underscores_to_spaces(title: Column | str) -> Column:
    """Convert a title to its display form by replacing underscores with spaces."""
    return F.replace(title, F.lit("_"), F.lit(" "))


def tokenize_line(line: Column | str) -> Column:
    """Split a corpus line on spaces and tabs, dropping empty tokens."""
    return F.array_remove(F.split(F.replace(line, F.lit("\t"), F.lit(" ")), " "), "")
