"""Cubes of the governed metrics over every combination of their allowed dimensions."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.metrics import query_metrics_cube
from rollbook.queries.workspace import create_history_models


def metric_enrolled_students(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count of distinct enrolled students."""
    return _query_cube(spark, folder, ["enrolled_student_count"])


def metric_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Return possible days, attended days and the attendance rate."""
    return _query_cube(
        spark, folder, ["possible_attendance_days", "attended_days", "attendance_rate"]
    )


def metric_chronic_absence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and rate of chronically absent students."""
    count_metrics = ["enrolled_student_count", "chronically_absent_student_count"]
    return _query_cube(spark, folder, [*count_metrics, "chronic_absenteeism_rate"])


def metric_assessment_proficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assessment result count and proficiency rate."""
    return _query_cube(
        spark, folder, ["assessment_event_count", "assessment_proficiency_rate"]
    )


def metric_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return run and file counts, the run success rate and source freshness."""
    count_metrics = ["run_count", "records_processed", "records_rejected"]
    return _query_cube(
        spark, folder, [*count_metrics, "run_success_rate", "source_freshness_hours"]
    )


def metric_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return blocking error counts, warning counts and the rule pass rate."""
    count_metrics = ["run_count", "blocking_error_count", "warning_count"]
    return _query_cube(spark, folder, [*count_metrics, "data_quality_pass_rate"])


def metric_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean reporting readiness score."""
    return _query_cube(
        spark, folder, ["run_count", "scored_run_count", "reporting_readiness_score"]
    )


def _query_cube(spark: SparkSession, folder: str, metrics: list[str]) -> DataFrame:
    models = create_history_models(spark, folder)
    return query_metrics_cube(models, models.config.metrics, metrics)
