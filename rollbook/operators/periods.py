"""Date range operations that match days to periods without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    inline,
    lead,
    lit,
    struct,
)

from rollbook.functions.times import coalesce_end_date
from rollbook.operators.relations import null_safe_join


def compute_coverage(
    periods: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Split each key's periods into non-overlapping spans from ``first_day`` to ``last_day``.

    ``period_count`` is the number of periods covering the span. Both bounds are inclusive, a
    null end date is open-ended, and periods that end before they start are ignored.
    """
    return _build_spans(_changes(periods, key, start, end), key)


def merge_periods(
    periods: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Like :func:`compute_coverage`, but merge adjacent spans and omit ``period_count``."""
    is_span_boundary = "period_count = step OR period_count = 0"
    changes = _changes(periods, key, start, end).filter(is_span_boundary)
    return _build_spans(changes, key).drop("period_count")


def join_covering_spans(
    df: DataFrame,
    spans: DataFrame,
    key: Sequence[str],
    date_col: str,
    how: str = "inner",
) -> DataFrame:
    """Range join rows to the spans that match on ``key`` and contain ``date_col``."""
    return null_safe_join(
        df, spans, key, how, f"`{date_col}` >= first_day", f"`{date_col}` <= last_day"
    )


def _changes(periods: DataFrame, key: Sequence[str], start: str, end: str) -> DataFrame:
    """Return each ``first_day`` when a key's ``period_count`` changes, with the delta as ``step``.

    Start and end events are aggregated per day before sorting, so each window partition is
    bounded by the number of calendar days, regardless of how many periods the key has.
    """
    start_event = struct(col(start).alias("first_day"), lit(1).alias("step"))
    end_event = struct(
        date_add(coalesce_end_date(end), 1).alias("first_day"), lit(-1).alias("step")
    )
    return (
        periods.filter(col(start) <= coalesce_end_date(end))
        .select(*key, inline(array(start_event, end_event)))
        .groupBy(*key, "first_day")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumn("period_count", F.sum("step").over(_window_by_day(key)))
    )


def _build_spans(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    last_day = date_sub(lead("first_day").over(_window_by_day(key)), 1).alias(
        "last_day"
    )
    return changes.select(*key, "first_day", last_day, "period_count").filter(
        "period_count > 0"
    )


def _window_by_day(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy("first_day")
