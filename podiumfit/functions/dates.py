"""Column expressions for dates, timestamps and ages.

Timestamps here are ``timestamp_ntz``. These functions neither depend on nor modify the session time zone.
"""

from __future__ import annotations

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    datediff,
    day,
    expr,
    floor,
    get_json_object,
    hour,
    lit,
    minute,
    month,
    second,
    struct,
    timestamp_seconds,
    to_json,
    try_make_timestamp_ltz,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from podiumfit.functions.names import quoted

_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_TIME = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_SECONDS_PER_DAY = 86_400


def parse_strict_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null if it is malformed or invalid."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def parse_local_timestamp(date_text: Column, time_text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd`` and ``HH:mm:ss`` strings into a local timestamp, or null if either is invalid."""
    well_formed = date_text.rlike(_DATE) & time_text.rlike(_TIME)
    return when(well_formed, parse_timestamp(concat_ws(" ", date_text, time_text)))


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a local timestamp in ISO format, or using a Spark datetime ``pattern`` that has no time zone."""
    if pattern is None:
        return text.try_cast("timestamp_ntz")
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return _from_epoch(unix_micros(instant), "MICROSECOND")


def _from_epoch(amount: Column, unit: str) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + amount * expr(
        f"INTERVAL 1 {unit}"
    )


def epoch_seconds(clock: Column) -> Column:
    """Convert a local timestamp, interpreted as UTC, to epoch seconds, dropping fractional seconds."""
    time_of_day = hour(clock) * 3600 + minute(clock) * 60 + second(clock)
    return unix_date(clock.cast("date")).cast("bigint") * _SECONDS_PER_DAY + time_of_day


def format_epoch(seconds: Column, pattern: str) -> Column:
    """Format epoch seconds as a UTC string using a Spark datetime ``pattern``."""
    # Unlike from_unixtime and date_format, the JSON writer accepts the time zone as an option.
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    return get_json_object(
        to_json(struct(timestamp_seconds(seconds).alias("at")), options), "$.at"
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating both timestamps to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


@cache
def zone_names() -> frozenset[str]:
    """Return the names in the IANA time zone database."""
    return frozenset(zoneinfo.available_timezones() - {"localtime"})


def valid_timezone_or_null(name: str) -> Column:
    """Return the value of column ``name`` if it is an IANA time zone, otherwise null.

    This is stricter than Spark, which also accepts ``PST`` or ``+02:00``.
    """
    return expr(
        f"CASE WHEN {quoted(name)} IN {tuple(sorted(zone_names()))} THEN {quoted(name)} END"
    )


def local_to_epoch_seconds(clock: Column, timezone: Column) -> Column:
    """Convert the local timestamp ``clock`` in ``timezone`` to epoch seconds.

    Nonexistent or ambiguous times, such as DST gaps and overlaps, use the UTC offset from before the transition.
    """
    extractors = (year, month, day, hour, minute, second)
    return unix_seconds(
        try_make_timestamp_ltz(*(extract(clock) for extract in extractors), timezone)
    )


def age_days(born: Column, on: Column) -> Column:
    """Return the age in days as of ``on``, or null if that date precedes the birth date."""
    return when(born <= on, datediff(on, born))


def age_years(born: Column, on: Column) -> Column:
    """Return the age in completed years as of ``on``, or null if that date precedes the birth date.

    A leap-day birthday falls on 1 March in non-leap years.
    """

    def to_yyyymmdd(date_col: Column) -> Column:
        return year(date_col) * 10_000 + month(date_col) * 100 + day(date_col)

    return when(
        born <= on, floor((to_yyyymmdd(on) - to_yyyymmdd(born)) / 10_000).cast("int")
    )
