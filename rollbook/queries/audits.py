"""Audit reports on feed contents and processing outcomes."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.config.settings import BuildSettings
from rollbook.jobs import reports
from rollbook.plans import school_calendar, stewardship
from rollbook.queries.workspace import DEMO_SETTINGS, create_history_models


def check_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find values outside the feeds' declared code sets, whether or not a rule enforces them."""
    return reports.code_sets(create_history_models(spark, folder))


def check_feed_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the uniqueness of the feed's natural key in each staged file."""
    return reports.feed_grain(create_history_models(spark, folder))


def feed_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's six control totals for warehouse reconciliation."""
    return reports.control_totals(create_history_models(spark, folder))


def run_row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count discovered, staged and rejected records per run."""
    return reports.row_totals(create_history_models(spark, folder))


def trust_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count blocked, quarantined, superseded and published rows per run."""
    return stewardship.trust_funnel(create_history_models(spark, folder))


def quarantine_backlog(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Summarize open quarantine entries and time to resolution per sender."""
    return reports.quarantine_backlog(create_history_models(spark, folder, settings))


def instructional_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 180 instructional days of each academic year found in the enrollments."""
    return school_calendar.instructional_days(
        create_history_models(spark, folder).staged("enrollments")
    )


def attendance_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count enrolled students with no attendance record, per school and instructional day."""
    return reports.completeness(create_history_models(spark, folder))


def attendance_mart_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report attendance records that the marts drop or count more than once, per school."""
    return reports.mart_coverage(create_history_models(spark, folder))


def attendance_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report attendance arrival lag and the impact of corrections, per school and month."""
    return reports.restatements(create_history_models(spark, folder))


def absence_streaks(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Find students absent for three or more consecutive instructional days, with streak dates."""
    return reports.absence_streaks(create_history_models(spark, folder, settings))


def student_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Count late-entry, early-exit and full-year students per school."""
    return reports.mobility(create_history_models(spark, folder))


def student_history(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Return the change history of each student's district, school, grade and active flag."""
    return reports.student_history(create_history_models(spark, folder, settings))


def link_student_identities(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Find students registered under multiple student IDs."""
    return reports.linked_identities(create_history_models(spark, folder, settings))
