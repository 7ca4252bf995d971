"""Date and time arithmetic in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    last_day,
    lit,
    make_date,
    next_day,
    unix_micros,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR


def coalesce_end_date(end_date: Column | str) -> Column:
    """Return a period's end date, defaulting to 9999-12-31 if it is open-ended."""
    return coalesce(end_date, expr("DATE '9999-12-31'"))


def nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    """Return the ``n``-th occurrence of ``weekday`` in a month, or the last for ``n = -1``."""
    month_start = make_date(year, lit(month), lit(1))
    anchor_date = (
        date_add(last_day(month_start), 7 * n)
        if n < 0
        else date_add(month_start, 7 * (n - 1) - 1)
    )
    return next_day(anchor_date, weekday)
