"""Attendance audits that report missing, dropped, double-counted and restated records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    expr,
    struct,
    trunc,
)

from rollbook.config.feeds import Feed
from rollbook.functions.keys import surrogate_key
from rollbook.functions.times import utc_date
from rollbook.operators.periods import (
    compute_coverage,
    join_covering_spans,
    merge_periods,
)
from rollbook.plans.facts import MINUTES_PER_DAY
from rollbook.plans.school_calendar import instructional_days
from rollbook.plans.versions import record_key, version_order

ABSENT_STATUSES = ("absent_excused", "absent_unexcused")

_DATE_COLUMN = "instructional_date"
_STUDENT_SCHOOL_KEY = ["student_key", "school_key"]


def compute_daily_metrics(attendance: DataFrame) -> DataFrame:
    """Compute student counts, absences and the attendance rate per school and day."""
    total_minutes = F.sum("minutes_attended")
    return attendance.groupBy("school_key", _DATE_COLUMN).agg(
        count("*").alias("student_count"),
        count_if(col("attendance_status").isin(*ABSENT_STATUSES)).alias("absent_count"),
        total_minutes.alias("minutes_attended"),
        (total_minutes / (count("*") * MINUTES_PER_DAY)).alias("attendance_rate"),
    )


def compute_completeness(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Compare enrolled students to those with attendance records, per school and instructional day.

    Enrollments are never exploded into student-days. Each student's periods are merged into
    non-overlapping spans, and counting the spans that cover each day gives the school's head count.
    """
    enrollments = enrollments.withColumnRenamed("school_year", "academic_year")
    calendar = broadcast(instructional_days(enrollments).drop("day_number"))
    spans = merge_periods(
        enrollments, [*_STUDENT_SCHOOL_KEY, "academic_year"], "entry_date", "exit_date"
    )
    head_counts = compute_coverage(
        spans, ["school_key", "academic_year"], "first_day", "last_day"
    )
    expected = join_covering_spans(
        calendar, head_counts, ["academic_year"], _DATE_COLUMN
    )
    recorded = (
        join_covering_spans(attendance, spans, _STUDENT_SCHOOL_KEY, _DATE_COLUMN)
        .groupBy("school_key", "academic_year", _DATE_COLUMN)
        .agg(count("*").alias("recorded_students"))
    )
    return (
        expected.join(recorded, ["school_key", "academic_year", _DATE_COLUMN], "left")
        .fillna(0, ["recorded_students"])
        .selectExpr(
            "school_key",
            _DATE_COLUMN,
            "period_count AS enrolled_students",
            "recorded_students",
            "period_count - recorded_students AS missing_students",
            "recorded_students / period_count AS completeness_rate",
        )
    )


def compute_mart_coverage(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Count each school's records that the marts include once, duplicate, or drop (by reason)."""
    school_spans = compute_coverage(
        enrollments, _STUDENT_SCHOOL_KEY, "entry_date", "exit_date"
    )
    any_school_spans = merge_periods(
        enrollments, ["student_key"], "entry_date", "exit_date"
    )
    joined = join_covering_spans(
        attendance, school_spans, _STUDENT_SCHOOL_KEY, _DATE_COLUMN, "left"
    ).selectExpr(
        *_STUDENT_SCHOOL_KEY, _DATE_COLUMN, "coalesce(period_count, 0) AS matches"
    )
    return (
        join_covering_spans(
            joined, any_school_spans, ["student_key"], _DATE_COLUMN, "left"
        )
        .groupBy("school_key")
        .agg(
            expr("count(*) AS fact_rows"),
            expr("count_if(matches = 1) AS matched_once"),
            expr("count_if(matches > 1) AS matched_many"),
            expr(
                "count_if(matches = 0 AND first_day IS NOT NULL) AS enrolled_elsewhere"
            ),
            expr("count_if(first_day IS NULL) AS not_enrolled"),
            expr("sum(matches) AS mart_rows"),
        )
    )


def summarize_restatements(
    trusted: DataFrame, feed: Feed, late_after_days: int = 30
) -> DataFrame:
    """Count late and resent records, and first-to-latest version changes, per school and month."""
    version = struct(*version_order(feed), "attendance_status", "minutes_attended")
    records = trusted.groupBy(*record_key(feed)).agg(
        count("*").alias("versions"),
        F.min(version).alias("original"),
        F.max(version).alias("final"),
    )
    is_changed = """original.attendance_status != final.attendance_status
        OR original.minutes_attended != final.minutes_attended"""
    delay_days = datediff(utc_date("original.run_started_at"), _DATE_COLUMN)
    monthly = records.groupBy(
        "school_id", trunc(_DATE_COLUMN, "month").alias("month_start")
    ).agg(
        expr("count(*) AS mark_count"),
        expr("count_if(versions > 1) AS resent_marks"),
        expr(f"count_if({is_changed}) AS changed_marks"),
        expr(
            "sum(bigint(final.minutes_attended) - original.minutes_attended) AS minutes_change"
        ),
        count_if(delay_days > late_after_days).alias("late_marks"),
    )
    return monthly.select(
        surrogate_key("school_id").alias("school_key"), *monthly.columns[1:]
    )
