"""Dates and times. Everything here is in UTC, whatever the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# How times are written in history lines, as a format and as the shape of the text.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def log_day() -> Column:
    """The day on which a row was logged."""
    return F.expr("make_date(year, month, day)")


def logged_between(first_day: date, last_day: date) -> Column:
    """True for rows logged on these days, both included.

    Spelled as plain comparisons, which prune both day folders and Parquet row groups.
    """
    if first_day > last_day:
        raise ValueError(
            f"the first day, {first_day}, is after the last day, {last_day}"
        )

    def reaches(day: date, sign: str) -> str:
        in_year = f"month {sign} {day.month} OR (month = {day.month} AND day {sign}= {day.day})"
        return f"(year {sign} {day.year} OR (year = {day.year} AND ({in_year})))"

    return F.expr(f"{reaches(first_day, '>')} AND {reaches(last_day, '<')}")


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """The number of the slot that holds a time, with slots of equal length from 1970 on."""
    return F.floor(F.unix_seconds(ts) / seconds)


def utc_day(ts: Column | str) -> Column:
    """The date of a time."""
    return F.date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A time cut down to the start of its hour."""
    return F.timestamp_seconds(time_bucket(ts, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from one time to another."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def format_time(ts: Column | str) -> Column:
    """A time as text in `TIME_FORMAT`."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")


def parse_time(text: Column) -> Column:
    """The time written in `TIME_FORMAT`; null for any other spelling or an impossible time."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TIME_FORMAT + "X"))
    return F.when(text.rlike(TIME_PATTERN), parsed)
