"""Early warning indicators of student disengagement, which annual rates reveal too late."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, row_number

from rollbook.operators.periods import merge_periods
from rollbook.plans.attendance_audits import ABSENT_STATUSES
from rollbook.plans.school_calendar import instructional_days

_STUDENT_SCHOOL_YEAR_KEY = ("student_key", "school_key", "school_year")


def find_absence_streaks(
    attendance: DataFrame, periods: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find each student's absence streaks of at least ``min_days`` consecutive school days.

    Weekends and holidays don't end a streak; a school day with no attendance record does. The fact
    has one row per student, school and day, so a window partition holds at most a year's days.
    """
    absences = attendance.filter(col("attendance_status").isin(*ABSENT_STATUSES))
    absence_number = row_number().over(
        Window.partitionBy(*_STUDENT_SCHOOL_YEAR_KEY).orderBy("day_number")
    )
    return (
        absences.join(broadcast(_get_school_days(periods)), "instructional_date")
        .withColumn("streak", col("day_number") - absence_number)
        .groupBy(*_STUDENT_SCHOOL_YEAR_KEY, "streak")
        .agg(
            F.min("instructional_date").alias("first_day"),
            F.max("instructional_date").alias("last_day"),
            count("*").alias("day_count"),
            expr("count_if(attendance_status = 'absent_unexcused') AS unexcused_days"),
        )
        .filter(col("day_count") >= min_days)
        .drop("streak")
    )


def compute_mobility(periods: DataFrame) -> DataFrame:
    """Count students, late entries, early exits and stable students per school year and school.

    Overlapping or adjacent enrollment periods are merged, so a grade change does not count as a
    move. Merged periods entirely outside the school year are excluded.
    """
    year_bounds = (
        _get_school_days(periods)
        .groupBy("school_year")
        .agg(
            F.min("instructional_date").alias("opens"),
            F.max("instructional_date").alias("ends"),
        )
    )
    merged_periods = merge_periods(
        periods, _STUDENT_SCHOOL_YEAR_KEY, "entry_date", "exit_date"
    )
    return (
        merged_periods.join(broadcast(year_bounds), "school_year")
        .filter("first_day <= ends AND last_day >= opens")
        .groupBy(*_STUDENT_SCHOOL_YEAR_KEY)
        .agg(
            expr("every(first_day > opens) AS came_late"),
            expr("every(last_day < ends) AS left_early"),
            expr("any(first_day <= opens AND last_day >= ends) AS stayed"),
        )
        .groupBy("school_year", "school_key")
        .agg(
            expr("count(*) AS student_count"),
            expr("count_if(came_late) AS late_entries"),
            expr("count_if(left_early) AS early_exits"),
            expr("count_if(stayed) AS stable_students"),
            expr("count_if(stayed) / count(*) AS stability_rate"),
        )
    )


def _get_school_days(periods: DataFrame) -> DataFrame:
    days = instructional_days(periods.selectExpr("school_year AS academic_year"))
    return days.withColumnRenamed("academic_year", "school_year")
