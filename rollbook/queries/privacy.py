"""Suppressed and redacted outputs that can be shared outside the data team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import reports
from rollbook.plans import publishing
from rollbook.plans.student_marts import GRAIN
from rollbook.queries.workspace import create_history_models
from rollbook.storage.tables import Table

PUBLISHED_ABSENTEEISM = Table("published_absenteeism", GRAIN)


def publish_suppressed_absenteeism(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chronic absenteeism rollup from year to grade level, with small-cell suppression."""
    models = create_history_models(spark, folder)
    return models.source.replace(
        PUBLISHED_ABSENTEEISM, reports.public_absenteeism(models)
    )


def guarded_assessment_aggregate(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("academic_year", "district_id", "subject"),
) -> DataFrame:
    """Aggregate assessments by dimensions the privacy policy allows, with small-cell suppression."""
    return publishing.aggregate_assessments(create_history_models(spark, folder), by)


def proficiency_by_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare proficiency of chronically absent and other students, with small-cell suppression."""
    return publishing.proficiency_by_attendance(create_history_models(spark, folder))


def complementary_suppression(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate attendance days by school and status.

    Complementary suppression prevents suppressed cells from being derived from the totals.
    """
    return reports.status_cross_table(create_history_models(spark, folder))


def redact_quarantine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined payloads with identifiers and undeclared fields removed."""
    return reports.redacted_quarantine(create_history_models(spark, folder))
