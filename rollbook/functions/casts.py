"""Strict casts from trimmed strings to feed field types. Invalid values become null.

Spark's casts are lenient (``2025`` is a date, ``yes`` a boolean), so each cast is guarded by a
regex of the accepted input formats.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    substr,
    timestamp_micros,
    unix_micros,
    when,
)

from rollbook.functions.text import matches_fully

DECIMAL_TYPE = "decimal(12,4)"

# Accepted input formats. Timestamps are ISO 8601 and default to UTC if they have no offset.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS_PATTERN = r":[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"
_OFFSET_PATTERN = r"[+-][0-9]{2}:[0-9]{2}\z"

# The subset that Spark casts correctly: includes seconds and either Z or an offset under 18 hours.
_FULL_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])"


def to_integer(text: Column) -> Column:
    return when(matches_fully(text, _INTEGER_PATTERN), text.try_cast("int"))


def to_decimal(text: Column) -> Column:
    """Cast to decimal, rounding half up. A magnitude check avoids expanding ``1e-999999999``."""
    magnitude = F.abs(
        when(matches_fully(text, _DECIMAL_PATTERN), text).try_cast("double")
    )
    return (
        when(magnitude < 1e-30, "0").when(magnitude < 1e30, text).try_cast(DECIMAL_TYPE)
    )


def to_boolean(text: Column) -> Column:
    return when(matches_fully(text, "(?i)true|false|1|0"), text.try_cast("boolean"))


def to_date(text: Column) -> Column:
    return when(matches_fully(text, _DATE_PATTERN), text.try_cast("date"))


def to_timestamp(text: Column) -> Column:
    is_full_timestamp = matches_fully(text, _FULL_TIMESTAMP_PATTERN)
    return when(is_full_timestamp, text.try_cast("timestamp")).otherwise(
        _parse_timestamp_with_offset(text)
    )


def _parse_timestamp_with_offset(text: Column) -> Column:
    """Parse the local time as UTC, then subtract the offset, which may exceed 18 hours."""
    local_time = regexp_replace(text, f"Z|{_OFFSET_PATTERN}", "")
    padding = substr(lit("0000-00-00T00:00:00"), length(local_time) + 1)
    as_utc = concat(local_time, padding, lit("Z")).try_cast("timestamp")
    offset = regexp_substr(text, lit(_OFFSET_PATTERN)).try_cast(
        "interval hour to minute"
    )
    micros = unix_micros(as_utc) - coalesce(offset.cast("bigint"), lit(0)) * 60_000_000
    return when(matches_fully(text, _TIMESTAMP_PATTERN), timestamp_micros(micros))


_CASTS = {
    "string": lambda text: text,
    "integer": to_integer,
    "decimal": to_decimal,
    "boolean": to_boolean,
    "date": to_date,
    "timestamp": to_timestamp,
}


def strict_cast(text: Column, field_type: str) -> Column:
    """Cast ``text`` to one of the supported feed field types."""
    return _CASTS[field_type](text)
