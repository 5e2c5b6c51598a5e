"""Build, serialize and parse client histories, which hold one row of `requests` per client.

The number of views per history is bounded, so downstream steps operate within a row and need no
shuffle. A serialized history is one line of records such as
`ts|2024-02-05 10:00:00|id|Q17|title|Some_Title|lang|en`, joined by `||`. Values are not escaped.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailvec.functions.text import prevent_inlining
from trailvec.functions.times import format_time, parse_time
from trailvec.operators.skew import join_dimension, materialize_for_size_estimate
from trailvec.rules import VIEW_SORT_COLUMNS, ReaderRules

# Text format: record and field delimiters, and the field names in serialization order.
RECORD_SEPARATOR = "||"
FIELD_SEPARATOR = "|"
RECORD_FIELDS = ("ts", "id", "title", "lang")


def drop_heavy_clients(
    views: DataFrame, rules: ReaderRules = ReaderRules()
) -> DataFrame:
    """Drop clients with more than `rules.max_views` views, such as gateways and crawlers.

    They are detected with a count aggregation, so their rows are never shuffled into one task.
    """
    counts = views.groupBy(*rules.client).count()
    heavy_clients = materialize_for_size_estimate(
        counts.filter(F.col("count") > rules.max_views).drop("count")
    )
    return join_dimension(
        views, heavy_clients, rules.client, "left_anti", nulls_equal=True
    )


def filter_clients_by_activity(
    views: DataFrame, rules: ReaderRules = ReaderRules()
) -> DataFrame:
    """Keep the views of clients whose view count is within the bounds set by `rules`."""
    n_views = F.count("*").over(Window.partitionBy(*rules.client))
    views_with_counts = drop_heavy_clients(views, rules).withColumn("n_views", n_views)
    return views_with_counts.filter(F.col("n_views") >= rules.min_views).select(
        *views.columns
    )


def build_client_histories(
    views: DataFrame, rules: ReaderRules = ReaderRules()
) -> DataFrame:
    """Return `n_views` and time-ordered `requests` for each client within the view count bounds.

    Views with a null timestamp count towards the bounds but are excluded from `requests`.
    """
    request = F.when(F.isnotnull("ts"), F.struct(*VIEW_SORT_COLUMNS))
    histories = (
        drop_heavy_clients(views, rules)
        .groupBy(*rules.client)
        .agg(F.expr("count(*) AS n_views"), F.collect_list(request).alias("requests"))
    )
    return sort_histories(histories.filter(F.col("n_views") >= rules.min_views))


def sort_histories(histories: DataFrame) -> DataFrame:
    """Sort each history's `requests` chronologically."""
    return histories.withColumn("requests", F.sort_array("requests"))


def encode_histories(histories: DataFrame) -> DataFrame:
    """Serialize each history to one line of text in `requests`, dropping client identifiers."""

    def encode_record(request: Column) -> Column:
        values = {name: request[name] for name in RECORD_FIELDS} | {
            "ts": format_time(request.ts)
        }
        fields = (
            field for name, value in values.items() for field in (F.lit(name), value)
        )
        return F.concat_ws(FIELD_SEPARATOR, *fields)

    line = F.array_join(F.transform("requests", encode_record), RECORD_SEPARATOR)
    return histories.select(line.alias("requests"))


def split_history_records(line: Column | str) -> Column:
    """Split a serialized history into an array of record strings."""
    return F.split(line, re.escape(RECORD_SEPARATOR))


def decode_histories(lines: DataFrame) -> DataFrame:
    """Deserialize `requests` into sorted records, dropping malformed ones.

    Timestamps remain strings, and sort lexicographically, until `parse_timestamps` is applied.
    """
    fields = F.transform(split_history_records("requests"), _fields)
    paired_fields = F.filter(fields, lambda record: F.size(record) % 2 == 0)
    records = F.filter(
        F.transform(paired_fields, _fields_to_struct), _has_required_fields
    )
    return sort_histories(lines.withColumn("requests", records))


def parse_timestamps(histories: DataFrame) -> DataFrame:
    """Parse the `ts` strings in decoded `requests`, dropping records with invalid timestamps."""
    parsed = F.transform(
        "requests", lambda record: record.withField("ts", parse_time(record.ts))
    )
    return histories.withColumn(
        "requests", F.filter(parsed, lambda record: record.ts.isNotNull())
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into one row per record, with a rejection `reason` (null for valid records)."""
    records = (
        lines.select(
            "line_no",
            F.posexplode(split_history_records("requests")).alias("offset", "record"),
        )
        .withColumn("fields", prevent_inlining(_fields(F.col("record"))))
        .withColumn("named", _fields_to_struct(F.col("fields")))
        .withColumn("ts", prevent_inlining(parse_time(F.col("named.ts"))))
    )
    reason = (
        F.when(F.expr("size(fields) % 2 = 1"), "odd_field_count")
        .when(~_has_required_fields(F.col("named")), "missing_field")
        .when(F.isnull("ts"), "bad_time")
    )
    return records.withColumns(
        {"record_no": F.expr("offset + 1"), "reason": reason}
    ).select(
        "line_no",
        "record_no",
        "ts",
        "named.id",
        "named.lang",
        "named.title",
        "record",
        "reason",
    )


def count_records_by_status(lines: DataFrame) -> DataFrame:
    """Count records and lines per `status`, which is `accepted` or the rejection reason."""
    status = F.expr("coalesce(reason, 'accepted') AS status")
    counts_per_line = parse_records(lines).groupBy(status, "line_no").count()
    return counts_per_line.groupBy("status").agg(
        F.expr("sum(count) AS n_records"), F.expr("count(*) AS n_lines")
    )


def _fields(record: Column) -> Column:
    return F.split(record, re.escape(FIELD_SEPARATOR))


def _fields_to_struct(fields: Column) -> Column:
    """Convert alternating names and values to a struct, using the last value of duplicate names."""

    def lookup_field(name: str) -> Column:
        values = F.filter(
            fields, lambda _, i: (i % 2 == 1) & (F.get(fields, i - 1) == name)
        )
        return F.try_element_at(values, F.lit(-1))

    # Fast path: nearly all records follow the RECORD_FIELDS order and can be read by position.
    is_canonical = F.size(fields) == 2 * len(RECORD_FIELDS)
    for position, name in enumerate(RECORD_FIELDS):
        is_canonical &= F.get(fields, 2 * position) == name
    by_position = (
        F.get(fields, 2 * RECORD_FIELDS.index(name) + 1).alias(name)
        for name in VIEW_SORT_COLUMNS
    )
    by_name = (lookup_field(name).alias(name) for name in VIEW_SORT_COLUMNS)
    return F.when(is_canonical, F.struct(*by_position)).otherwise(F.struct(*by_name))


def _has_required_fields(record: Column) -> Column:
    return F.concat(*(record[name] for name in RECORD_FIELDS)).isNotNull()
