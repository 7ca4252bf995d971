"""Queries that build a single warehouse model from staging, write it, and return the stored table."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.config.settings import BuildSettings
from rollbook.jobs.warehouse import build_model
from rollbook.operators.relations import union_all
from rollbook.queries.workspace import DEMO_SETTINGS, create_history_models
from rollbook.storage.tables import SOURCE_ROW_KEY


def trusted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source row key and lineage of each staged row that passes the trusted-row filter."""
    models = create_history_models(spark, folder)
    staged = union_all(
        df.selectExpr(f"'{dataset}' AS dataset", *SOURCE_ROW_KEY, "run_id")
        for dataset, df in models.datasets.items()
    )
    return models.gate.admit(staged).select(
        *staged.columns, "source_system", "run_started_at"
    )


def dim_academic_year(spark: SparkSession, folder: str) -> DataFrame:
    """Build the academic year dimension from trusted enrollments and assessment results."""
    return _build_named_model(spark, folder, "dim_academic_year")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build a contiguous date dimension that spans all trusted events."""
    return _build_named_model(spark, folder, "dim_date")


def dim_district(spark: SparkSession, folder: str) -> DataFrame:
    """Build the district dimension from the districts referenced in any feed."""
    return _build_named_model(spark, folder, "dim_district")


def dim_school(spark: SparkSession, folder: str) -> DataFrame:
    """Build the school dimension from all feeds, taking each school's district from its latest row."""
    return _build_named_model(spark, folder, "dim_school")


def dim_source_system(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension of registered source systems that supplied trusted rows."""
    return _build_named_model(spark, folder, "dim_source_system")


def dim_student(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the de-identified student dimension from each student's latest trusted roster row."""
    return _build_named_model(spark, folder, "dim_student", settings)


def fact_enrollment(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the enrollment fact table from the latest trusted version of each enrollment period."""
    return _build_named_model(spark, folder, "fact_enrollment", settings)


def fact_daily_attendance(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the attendance fact table with one trusted record per student, school and day.

    A correction supersedes the original record.
    """
    return _build_named_model(spark, folder, "fact_daily_attendance", settings)


def fact_assessment(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the assessment fact table from the latest trusted version of each result."""
    return _build_named_model(spark, folder, "fact_assessment", settings)


def mart_attendance_summary(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the mart of possible and attended days by year, district, school and grade."""
    return _build_named_model(spark, folder, "mart_attendance_summary", settings)


def mart_chronic_absenteeism(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the mart of chronically absent students by year, district, school and grade."""
    return _build_named_model(spark, folder, "mart_chronic_absenteeism", settings)


def mart_enrollment_trends(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the mart of enrolled students by year, district, school and grade."""
    return _build_named_model(spark, folder, "mart_enrollment_trends", settings)


def mart_quality_scorecard(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the quality scorecard from each run's latest stored validation result."""
    return _build_named_model(spark, folder, "mart_quality_scorecard", settings)


def mart_run_health(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the mart of success status, file counts and freshness per run."""
    return _build_named_model(spark, folder, "mart_run_health", settings)


def mart_reporting_readiness(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Build the mart of reporting readiness scores (out of 100) per run."""
    return _build_named_model(spark, folder, "mart_reporting_readiness", settings)


def _build_named_model(
    spark: SparkSession, folder: str, name: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    models = create_history_models(spark, folder, settings)
    return build_model(models, models.source, name)
