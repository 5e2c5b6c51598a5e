"""SQL for the positions of regular-expression matches, with built-in functions only.

A span has a `start` and an exclusive `end`, counted in code points from 0. The work stays close
to linear in the length of a text, however many matches it holds. Expressions are composed as text,
because building such deep ones from columns takes seconds.
"""

from collections.abc import Sequence

_BYTE_ORDER_MARK = "X'0000FEFF'"


def quoted(text: str) -> str:
    """A string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(body: str, **values: str) -> str:
    """`body` with names for some values, each computed once. A value may use earlier names."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def array_if(condition: str, array: str) -> str:
    """An array, or an empty one without computing it."""
    return f"IF({condition}, {array}, array())"


def prefix_scan(numbers: str, combine: str = "{} + {}") -> str:
    """The running sums, or other totals, of non-negative numbers, found in doubling steps."""
    earlier = "coalesce(get(totals, place - shiftleft(1, step)), 0)"
    double = f"transform(totals, (total, place) -> {combine.format('total', earlier)})"
    steps = "sequence(0, int(log2(size(numbers) + 1)))"
    return let(
        f"aggregate({steps}, numbers, (totals, step) -> {double})", numbers=numbers
    )


def find_matches(text: str, pattern: str) -> str:
    """The leftmost matches that do not overlap, as structs of `start`, `end` and `value`."""
    gaps = f"slice(split({text}, {quoted(pattern)}), 1, size(hits))"
    ends = prefix_scan(
        f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))"
    )
    span = "named_struct('start', stop - length(hit), 'end', stop, 'value', hit)"
    return let(
        array_if("size(hits) > 0", f"zip_with(hits, {ends}, (hit, stop) -> {span})"),
        hits=f"regexp_extract_all({text}, {quoted(pattern)}, 0)",
    )


def encode_utf32(text: str) -> str:
    """A text as four bytes per code point, from which `excerpt` cuts without a search."""
    return f"encode(make_valid_utf8({text}), 'UTF-32')"


def substring_utf32(wide: str, start: str, end: str) -> str:
    """The code points from `start` up to `end` of a `fixed_width` text, as far as it has them."""
    first = f"greatest({start}, 0)"
    piece = f"substring({wide}, 4 * {first} + 1, 4 * greatest({end} - {first}, 0))"
    return f"decode({_BYTE_ORDER_MARK} || {piece}, 'UTF-32')"


def mask_spans(text: str, spans: str) -> str:
    """The text with `[KIND]` in place of each span. Spans that overlap share the first's tag."""
    done = "coalesce(get(covered, turn - 1), 0)"
    tagged = f"{substring_utf32('wide', done, 'span.start')} || '[' || upper(span.kind) || ']'"
    pieces = (
        f"transform(ordered, (span, turn) -> IF(span.start >= {done}, {tagged}, ''))"
    )
    masked = let(
        f"array_join({pieces}, '') || {substring_utf32('wide', 'array_max(covered)', f'length({text})')}",
        ordered="sort_array(transform(unwanted, span -> struct(span.start, span.end, span.kind)))",
        covered=prefix_scan("ordered.end", "greatest({}, {})"),
        wide=encode_utf32(text),
    )
    return let(f"IF(size(unwanted) > 0, {masked}, {text})", unwanted=spans)


def span_summary_columns(kinds: Sequence[str]) -> list[str]:
    """Columns that sum up `spans`: `n_<kind>` and `base_sha256` for `kinds`, and all as text."""

    def of_kinds(*wanted: str) -> str:
        return f"filter(spans, span -> span.kind IN ({', '.join(map(quoted, wanted))}))"

    def listed(some: str) -> str:
        return f"array_join(transform({some}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return [
        *(f"bigint(size({of_kinds(kind)})) AS n_{kind}" for kind in kinds),
        f"sha2({listed(of_kinds(*kinds))}, 256) AS base_sha256",
        f"{listed('spans')} AS spans",
    ]
