"""Parse and format durations such as ``1:27.452`` using integer arithmetic only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    lpad,
    replace,
    substring_index,
    when,
)

_MINUTES_AND_SECONDS = r"\A *+\d{1,4}:[0-5]\d\.\d{3} *+\z"
_SECONDS_ONLY = r"\A *+\d{1,2}\.\d{3} *+\z"
_WITHIN_THE_HOUR = r"\A *+[0-5]?\d:[0-5]\d\.\d{3} *+\z"


def _seconds_part(text: Column) -> Column:
    return replace(substring_index(text, ":", -1), lit(".")).try_cast("bigint")


def _total_millis(text: Column) -> Column:
    return substring_index(text, ":", 1).try_cast("bigint") * 60_000 + _seconds_part(
        text
    )


def is_lap_time(text: Column) -> Column:
    """Check whether the text matches ``m:ss.SSS`` with one to four minute digits, ignoring surrounding spaces."""
    return text.rlike(_MINUTES_AND_SECONDS)


def lap_millis(text: Column) -> Column:
    """Parse a lap time into milliseconds, returning null if it fails :func:`is_lap_time`."""
    return when(is_lap_time(text), _total_millis(text))


def stop_millis(text: Column) -> Column:
    """Parse a pit stop duration into milliseconds. Accepts ``ss.SSS`` or, for long stops, the lap time format."""
    return when(text.rlike(_SECONDS_ONLY), _seconds_part(text)).otherwise(
        lap_millis(text)
    )


def clock_seconds(text: Column) -> Column:
    """Parse a lap time of under one hour into whole seconds, returning null for any other input."""
    return when(text.rlike(_WITHIN_THE_HOUR), floor(_total_millis(text) / 1000))


def format_minutes_seconds(seconds: Column) -> Column:
    """Format a duration of under one hour, given in whole seconds, as ``mm:ss.SSSSSS``."""
    mm, ss = (
        lpad(part.cast("string"), 2, "0")
        for part in (floor(seconds / 60), seconds % 60)
    )
    return concat(mm, lit(":"), ss, lit(".000000"))
