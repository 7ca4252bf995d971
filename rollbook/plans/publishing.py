"""Privacy-compliant tables for dashboards and public reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, try_divide

from rollbook.config import Config
from rollbook.config.privacy import PrivacyPolicy
from rollbook.errors import RequestError
from rollbook.operators import suppression
from rollbook.operators.relations import join_summary
from rollbook.plans.facts import is_proficient
from rollbook.plans.models import Models
from rollbook.plans.student_marts import GRAIN, is_chronically_absent


def aggregate_absenteeism_by_level(
    student_attendance: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Roll up chronic absenteeism by year, district, school and grade, suppressing small groups.

    Each level sums its mart rows, but suppression uses the distinct student count, so that a
    student who changed schools cannot make a group of nine count as ten.
    """
    enrolled = "enrolled_student_count"
    chronic = "chronically_absent_student_count"
    levels = [GRAIN[:depth] for depth in range(1, len(GRAIN) + 1)]
    groups = (
        student_attendance.groupingSets(levels, *GRAIN)
        .agg(
            count_distinct("student_key").alias("students"),
            count("*").alias(enrolled),
            count_if("chronic").alias(chronic),
        )
        .withColumn("chronic_absenteeism_rate", try_divide(chronic, enrolled))
    )
    measures = [enrolled, chronic, "chronic_absenteeism_rate"]
    return suppression.suppress_small_groups(
        groups, GRAIN, measures, "students", policy.min_group_size
    )


def aggregate_assessments(models: Models, group_cols: Sequence[str]) -> DataFrame:
    """Validate the grouping columns and aggregate assessments, suppressing small groups."""
    policy = models.config.privacy
    policy.check_dimensions(group_cols)
    if missing := sorted(
        set(group_cols) - set(models.config.feed("assessments").field_names)
    ):
        raise RequestError(f"assessments have no {missing}")
    measures = {
        "student_count": count_distinct("student_id"),
        "event_count": count("*"),
        "mean_score": F.sum("scale_score").cast("double") / count("*"),
        "proficiency_rate": count_if(is_proficient()) / count("*"),
    }
    grouped = models.newest("assessments").groupBy(*group_cols)
    aggregated = grouped.agg(*(expr.alias(name) for name, expr in measures.items()))
    return suppression.suppress_small_groups(
        aggregated, group_cols, list(measures), "student_count", policy.min_group_size
    )


def proficiency_by_attendance(models: Models) -> DataFrame:
    """Compute proficiency by year, district, subject and chronic absence status.

    Chronic absence is evaluated over the full year across all of a student's schools.
    Assessments of students with no attendance records for that year are excluded.
    """
    threshold = models.settings.chronic_absence_threshold
    chronic = is_chronically_absent(F.sum("days"), F.sum("minutes"), threshold)
    join_keys = ["student_key", "school_year"]
    students = models.student_attendance.groupBy(*join_keys)
    assessments = models.fact_assessment.withColumnRenamed(
        "academic_year", "school_year"
    )
    group_cols = ["school_year", "district_key", "subject", "chronically_absent"]
    groups = (
        join_summary(
            assessments, students.agg(chronic.alias("chronically_absent")), join_keys
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(DISTINCT student_key) AS student_count"),
            F.expr("count(*) AS event_count"),
            F.expr("count_if(is_proficient) / count(*) AS proficiency_rate"),
        )
    )
    measures = ["student_count", "event_count", "proficiency_rate"]
    min_size = models.config.privacy.min_group_size
    return suppression.suppress_small_groups(
        groups, group_cols, measures, "student_count", min_size
    )


def build_status_crosstab(
    enrolled_attendance: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Cross-tabulate days by school and attendance status for each year and district.

    Cells are suppressed so that the result is safe to publish alongside its totals.
    """
    group_cols = ["school_year", "district_key"]
    axes = ["school_key", "attendance_status"]
    cells = enrolled_attendance.groupBy(*group_cols, *axes).agg(
        count_distinct("student_key").alias("students"),
        F.sum("period_count").alias("days"),
    )
    flagged_cells = suppression.suppress_recoverable_cells(
        cells, group_cols, axes, "students", policy.min_group_size
    )
    return flagged_cells.selectExpr(
        *group_cols,
        *axes,
        "hidden_round",
        "if(hidden_round IS NULL, days, NULL) AS day_count",
    )


def redact_quarantine(quarantine: DataFrame, config: Config) -> DataFrame:
    """Redact quarantine payloads, keeping only declared fields that dashboards may display."""
    declared = {name for feed in config.feeds for name in feed.field_names}
    allowed = sorted(declared.difference(config.privacy.prohibited_fields))
    payloads = quarantine.select("rejected_record_id", "raw_payload")
    return suppression.redact_payloads(payloads, allowed)
