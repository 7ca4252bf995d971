"""Attendance and enrollment data marts by year, district, school and grade."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
)

from rollbook.functions.numbers import meets_ratio_threshold
from rollbook.functions.times import hours_between
from rollbook.operators.periods import compute_coverage
from rollbook.plans.facts import MINUTES_PER_DAY

GRAIN = ("school_year", "district_key", "school_key", "grade_level")


class IdentityColumns(NamedTuple):
    """Names of the columns that identify an attendance record's student, district and school."""

    student: str
    district: str
    school: str


SURROGATE_KEYS = IdentityColumns("student_key", "district_key", "school_key")
SOURCE_IDS = IdentityColumns("student_id", "district_id", "school_id")


def enrolled_marks(
    attendance: DataFrame,
    enrollments: DataFrame,
    id_cols: IdentityColumns = SURROGATE_KEYS,
) -> DataFrame:
    """Filter attendance to days the student was enrolled at the school, adding year and grade.

    A record counts once for each enrollment period that covers it. It is weighted by
    ``period_count`` rather than duplicated, so a student with many periods cannot cause join
    fan-out. A shuffle hash join builds on the smaller interval table to avoid sorting attendance.
    """
    join_keys = [id_cols.student, id_cols.school]
    intervals = compute_coverage(
        enrollments,
        [*join_keys, "school_year", "grade_level"],
        "entry_date",
        "exit_date",
    )
    joined = attendance.join(intervals.hint("shuffle_hash"), join_keys)
    return joined.filter("instructional_date BETWEEN first_day AND last_day")


def is_chronically_absent(days: Column, minutes: Column, threshold: float) -> Column:
    """Check if the absence rate for ``minutes`` attended in ``days`` is at least ``threshold``."""
    possible_minutes = days * MINUTES_PER_DAY
    return meets_ratio_threshold(
        possible_minutes - minutes, possible_minutes, threshold
    )


def student_attendance(
    enrolled_attendance: DataFrame,
    threshold: float,
    id_cols: IdentityColumns = SURROGATE_KEYS,
) -> DataFrame:
    """Total attendance and flag chronic absence per student, year, district, school and grade."""
    totals = enrolled_attendance.groupBy("school_year", "grade_level", *id_cols).agg(
        F.sum("period_count").alias("days"),
        expr("sum(period_count * minutes_attended) AS minutes"),
        F.max("ingested_at").alias("ingested_at"),
    )
    chronic = is_chronically_absent(col("days"), col("minutes"), threshold)
    return totals.withColumn("chronic", chronic)


def group_attendance(student_totals: DataFrame) -> DataFrame:
    """Aggregate student totals to the grain shared by both attendance marts."""
    return student_totals.groupBy(*GRAIN).agg(
        count("*").alias("enrolled_student_count"),
        count_if("chronic").alias("chronically_absent_student_count"),
        F.sum("days").alias("possible_attendance_days"),
        (F.sum("minutes") / MINUTES_PER_DAY).alias("attended_days"),
        F.max("ingested_at").alias("source_data_updated_at"),
    )


def build_attendance_summary(group_totals: DataFrame, as_of: datetime) -> DataFrame:
    """Report student count, possible days, attended days and attendance rate per group."""
    return group_totals.select(
        *GRAIN,
        "enrolled_student_count",
        "possible_attendance_days",
        "attended_days",
        try_divide("attended_days", "possible_attendance_days").alias(
            "attendance_rate"
        ),
        *_freshness_columns(as_of),
    )


def build_chronic_absenteeism(
    group_totals: DataFrame, threshold: float, as_of: datetime
) -> DataFrame:
    """Report the chronic absenteeism count and rate among students with attendance records."""
    chronic = "chronically_absent_student_count"
    enrolled = "enrolled_student_count"
    return group_totals.select(
        *GRAIN,
        enrolled,
        chronic,
        try_divide(chronic, enrolled).alias("chronic_absenteeism_rate"),
        lit(float(threshold)).alias("chronic_absence_threshold"),
        *_freshness_columns(as_of),
    )


def build_enrollment_trends(enrollments: DataFrame, as_of: datetime) -> DataFrame:
    """Report enrolled student count, earliest entry date and latest exit date per group."""
    group_totals = enrollments.groupBy(*GRAIN).agg(
        count_distinct("student_key").alias("enrolled_student_count"),
        F.min("entry_date").alias("first_entry_date"),
        F.max("exit_date").alias("latest_exit_date"),
        F.max("ingested_at").alias("source_data_updated_at"),
    )
    return group_totals.select(*group_totals.columns[:-1], *_freshness_columns(as_of))


def _freshness_columns(as_of: datetime) -> list[Column]:
    updated_at = col("source_data_updated_at")
    now = lit(as_of)
    age_hours = hours_between(updated_at, now)
    return [
        updated_at,
        age_hours.alias("data_freshness_hours"),
        now.alias("mart_refreshed_at"),
    ]
