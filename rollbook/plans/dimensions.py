"""The six dimension tables. All except dim_student derive from one small summary of the feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollbook.functions.keys import date_key, surrogate_key, student_key
from rollbook.functions.text import matches_fully
from rollbook.operators.relations import latest_per_key, union_all
from rollbook.operators.trust import TrustedRowFilter
from rollbook.plans.versions import LINEAGE_COLUMNS, ORIGIN_COLUMNS

# SQL expressions for a row's academic year, earliest date and latest date, by dataset.
_TIME_EXPRS_BY_DATASET = {
    "students": ("NULL", "NULL", "NULL"),
    "enrollments": (
        "academic_year",
        "least(entry_date, exit_date)",
        "greatest(entry_date, exit_date)",
    ),
    "attendance": ("NULL", "instructional_date", "instructional_date"),
    "assessments": ("academic_year", "assessment_date", "assessment_date"),
}

_RECENCY_ORDER = [
    "run_started_at",
    "source_file_id",
    "source_row_number",
    "run_id",
    "district_id",
]


def footprint(
    staged: Mapping[str, DataFrame], trust_filter: TrustedRowFilter
) -> DataFrame:
    """Return the last row number and date range of trusted rows per file, school and year.

    Rows are aggregated before the join to runs and files, so five dimensions share one
    narrow scan and large schools do not cause skew.
    """
    group_cols = ["run_id", "source_file_id", "district_id", "school_id"]
    combined = union_all(
        staged[dataset].selectExpr(
            *group_cols,
            "source_row_number",
            f"CAST({year_expr} AS string) AS academic_year",
            f"CAST({first_day_expr} AS date) AS first_day",
            f"CAST({last_day_expr} AS date) AS last_day",
        )
        for dataset, (
            year_expr,
            first_day_expr,
            last_day_expr,
        ) in _TIME_EXPRS_BY_DATASET.items()
    )
    summary = (
        trust_filter.not_quarantined(combined)
        .groupBy(*group_cols, "academic_year")
        .agg(
            F.max("source_row_number").alias("source_row_number"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    return trust_filter.in_passed_runs(summary)


def build_dim_academic_year(feed_summary: DataFrame) -> DataFrame:
    """Build one row per academic year. Labels like ``2025-2026`` span 1 July to 30 June."""
    year = col("academic_year")
    valid_year = when(matches_fully(year, "(?!0000)[0-9]{4}-(?!0000)[0-9]{4}"), year)
    return (
        feed_summary.select("academic_year")
        .filter(year.isNotNull())
        .distinct()
        .select(
            surrogate_key("academic_year").alias("academic_year_key"),
            "academic_year",
            valid_year.substr(1, 4).cast("int").alias("start_year"),
            valid_year.substr(6, 4).cast("int").alias("end_year"),
        )
        .selectExpr(
            "*",
            "make_date(start_year, 7, 1) AS start_date",
            "make_date(end_year, 6, 30) AS end_date",
        )
    )


def build_dim_date(feed_summary: DataFrame) -> DataFrame:
    """Build one row per calendar date from the earliest trusted event to the latest."""
    dates = feed_summary.selectExpr(
        "explode(sequence(min(first_day), max(last_day))) AS calendar_date"
    )
    return dates.select(
        date_key("calendar_date").alias("date_key"), "calendar_date"
    ).selectExpr(
        "*",
        "year(calendar_date) AS calendar_year",
        "quarter(calendar_date) AS calendar_quarter",
        "month(calendar_date) AS calendar_month",
        "date_format(calendar_date, 'MMMM') AS month_name",
        "day(calendar_date) AS day_of_month",
        "weekday(calendar_date) + 1 AS iso_day_of_week",
        "date_format(calendar_date, 'EEEE') AS day_name",
        "weekday(calendar_date) >= 5 AS is_weekend",
    )


def build_dim_district(feed_summary: DataFrame) -> DataFrame:
    """Build one row per district, with the lineage of its latest record."""
    return latest_per_key(feed_summary, ["district_id"], _RECENCY_ORDER).select(
        surrogate_key("district_id").alias("district_key"),
        col("district_id").alias("source_district_id"),
        *ORIGIN_COLUMNS,
    )


def build_dim_school(feed_summary: DataFrame) -> DataFrame:
    """Build one row per school, taking the district from its latest record."""
    return latest_per_key(feed_summary, ["school_id"], _RECENCY_ORDER).select(
        surrogate_key("school_id").alias("school_key"),
        surrogate_key("district_id").alias("district_key"),
        col("school_id").alias("source_school_id"),
        *ORIGIN_COLUMNS,
    )


def source_systems(feed_summary: DataFrame, source_systems: DataFrame) -> DataFrame:
    """Build one row per registered source system that supplied a trusted row."""
    used_codes = feed_summary.selectExpr(
        "source_system AS source_system_code"
    ).distinct()
    return source_systems.join(used_codes, "source_system_code", "left_semi").select(
        surrogate_key("source_system_code").alias("source_system_key"),
        "source_system_code",
        col("name").alias("source_system_name"),
        "description",
        "data_category",
        "is_active",
    )


def build_dim_student(roster: DataFrame, salt: str) -> DataFrame:
    """Pseudonymise trusted roster rows, omitting names, student numbers and full birth dates."""
    return roster.select(
        student_key(salt).alias("student_key"),
        surrogate_key("district_id").alias("district_key"),
        surrogate_key("school_id").alias("school_key"),
        F.year("birth_date").alias("birth_year"),
        "gender",
        "grade_level",
        col("active").alias("is_active"),
        *LINEAGE_COLUMNS,
    )
