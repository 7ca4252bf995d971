"""Calendar of instructional days for each school year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    date_add,
    lit,
    make_date,
    posexplode,
    sequence,
    weekday,
    when,
)

from rollbook.functions.text import matches_fully
from rollbook.functions.times import nth_weekday
from rollbook.operators.relations import with_computed

DAYS_PER_YEAR = 180


def instructional_days(years: DataFrame) -> DataFrame:
    """Generate numbered instructional days for each ``academic_year`` formatted as ``2025-2026``.

    School starts on the last Monday of August and meets on weekdays, excluding holidays. The
    format allows at most 9,000 years, so the calendar is always small enough to broadcast.
    """
    start_year = col("first_year")
    start_date = nth_weekday(start_year, 8, "Mon", -1)
    non_holidays = array_except(
        _date_sequence(start_date, 365), _holiday_dates(start_year)
    )
    school_days = F.slice(
        F.filter(non_holidays, lambda day: weekday(day) < 5), 1, DAYS_PER_YEAR
    )
    return (
        years.select("academic_year")
        .distinct()
        .transform(with_computed, first_year=_parse_start_year(col("academic_year")))
        .select("academic_year", posexplode(school_days))
        .selectExpr(
            "academic_year", "pos + 1 AS day_number", "col AS instructional_date"
        )
    )


def _parse_start_year(text: Column) -> Column:
    """Parse the start year from a ``YYYY-YYYY`` pair of consecutive years.

    Any other value returns null and therefore produces no calendar rows.
    """
    start = text.substr(1, 4).try_cast("int")
    end = text.substr(6, 4).try_cast("int")
    return when(
        matches_fully(text, "[1-9][0-9]{3}-[0-9]{4}") & (end == start + 1), start
    )


def _holiday_dates(start_year: Column) -> Column:
    end_year = start_year + 1
    # Map each break to (start date, length in days).
    breaks = {
        "Labor Day": (nth_weekday(start_year, 9, "Mon", 1), 1),
        "Thanksgiving": (nth_weekday(start_year, 11, "Thu", 4), 2),
        "winter break": (make_date(start_year, lit(12), lit(22)), 12),
        "Martin Luther King Day": (nth_weekday(end_year, 1, "Mon", 3), 1),
        "spring break": (nth_weekday(end_year, 4, "Mon", 1), 5),
    }
    return concat(
        *(_date_sequence(start, num_days) for start, num_days in breaks.values())
    )


def _date_sequence(start: Column, num_days: int) -> Column:
    return sequence(start, date_add(start, num_days - 1))
