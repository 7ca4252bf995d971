"""The three fact tables, built from the latest trusted records with identifiers pseudonymised."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rollbook.functions.keys import date_key, surrogate_key, student_key, pseudonymise
from rollbook.plans.versions import LINEAGE_COLUMNS

# The length of a school day, and the performance levels that count as proficient.
MINUTES_PER_DAY = 420
PROFICIENT_LEVELS = ("meets_standard", "exceeds_standard")


def is_proficient() -> Column:
    return col("performance_level").isin(*PROFICIENT_LEVELS)


def enrollment_periods(latest_enrollments: DataFrame, salt: str) -> DataFrame:
    """Build the enrollment fact with an extra ``school_year`` column for marts to group by."""
    return latest_enrollments.select(
        pseudonymise(salt, "enrollment", "enrollment_id").alias("enrollment_key"),
        *build_dimension_keys(salt),
        surrogate_key("academic_year").alias("academic_year_key"),
        surrogate_key("source_system").alias("source_system_key"),
        date_key("entry_date").alias("entry_date_key"),
        date_key("exit_date").alias("exit_date_key"),
        "grade_level",
        "entry_date",
        "exit_date",
        "enrollment_status",
        *LINEAGE_COLUMNS,
        col("academic_year").alias("school_year"),
    )


def with_school_year(
    fact_enrollment: DataFrame, dim_academic_year: DataFrame
) -> DataFrame:
    """Rebuild :func:`enrollment_periods` from stored tables.

    The join is needed because only the dimension stores the academic year label.
    """
    years = dim_academic_year.selectExpr(
        "academic_year_key", "academic_year AS school_year"
    )
    return fact_enrollment.join(years, "academic_year_key")


def build_fact_daily_attendance(latest_attendance: DataFrame, salt: str) -> DataFrame:
    """Build the attendance fact, with one row per student, school and day."""
    attendance_key = pseudonymise(
        salt, "attendance", "student_id", "school_id", "instructional_date"
    )
    return latest_attendance.select(
        attendance_key.alias("daily_attendance_key"),
        *build_dimension_keys(salt),
        surrogate_key("source_system").alias("source_system_key"),
        date_key("instructional_date").alias("attendance_date_key"),
        "instructional_date",
        "attendance_status",
        "minutes_attended",
        lit(MINUTES_PER_DAY).alias("possible_minutes"),
        "reason_code",
        "recorded_at",
        *LINEAGE_COLUMNS,
    )


def build_fact_assessment(latest_assessments: DataFrame, salt: str) -> DataFrame:
    """Build the assessment fact, with one row per test result and a proficiency flag."""
    return latest_assessments.select(
        pseudonymise(salt, "assessment", "assessment_event_id").alias("assessment_key"),
        *build_dimension_keys(salt),
        surrogate_key("academic_year").alias("academic_year_key"),
        surrogate_key("source_system").alias("source_system_key"),
        date_key("assessment_date").alias("assessment_date_key"),
        "academic_year",
        "assessment_name",
        "subject",
        "assessment_date",
        "scale_score",
        "performance_level",
        is_proficient().alias("is_proficient"),
        *LINEAGE_COLUMNS,
    )


def build_dimension_keys(salt: str) -> list[Column]:
    """Return the foreign key columns for the student, district and school dimensions."""
    return [
        student_key(salt).alias("student_key"),
        surrogate_key("district_id").alias("district_key"),
        surrogate_key("school_id").alias("school_key"),
    ]
