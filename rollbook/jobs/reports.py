"""Read-only reports built from a store's tables and configuration."""

from pyspark.sql import DataFrame

from rollbook.jobs.staging import audit_row_counts
from rollbook.jobs.validation import load_staged_runs
from rollbook.operators.validation import find_failures, summarize_validation
from rollbook.plans import (
    attendance_audits,
    early_warning,
    estimates,
    governance,
    publishing,
    stewardship,
    students,
    totals,
)
from rollbook.plans.models import Models
from rollbook.storage import tables


def code_sets(models: Models) -> DataFrame:
    """Report values outside the declared code sets."""
    return stewardship.find_invalid_codes(models.datasets, models.config.feeds)


def feed_grain(models: Models) -> DataFrame:
    """Report duplicate and conflicting natural keys per file."""
    return stewardship.profile_feed_grain(models.datasets, models.config.feeds)


def feed_profile(models: Models) -> DataFrame:
    """Profile nulls and distinct values for every field per month."""
    return estimates.profile_feeds(models.datasets, models.config.feeds)


def control_totals(models: Models) -> DataFrame:
    """Compute each run's control totals directly from its feeds."""
    return totals.compute_control_totals(
        models.datasets, models.settings.chronic_absence_threshold
    )


def row_totals(models: Models) -> DataFrame:
    """Report discovered, staged and rejected row counts per run."""
    row_counts = audit_row_counts(models.source, models.config)
    return stewardship.compute_run_row_totals(
        models.source.read(tables.LOAD_RUNS), row_counts
    )


def rule_change(models: Models) -> DataFrame:
    """Report the runs whose trusted status would change under the configured rules."""
    staged = load_staged_runs(models.source, models.config)
    rules = models.config.rules
    summary = summarize_validation(staged, find_failures(staged, rules), rules)
    return stewardship.compare_validation_results(
        summary, models.source.read(tables.QUALITY_RUNS)
    )


def quarantine_backlog(models: Models) -> DataFrame:
    """Report open quarantine entries and their age per source system and rule."""
    audit_tables = (tables.REJECTED_RECORDS, tables.QUALITY_RULES, tables.LOAD_RUNS)
    return stewardship.summarize_quarantine_backlog(
        *map(models.source.read, audit_tables), models.settings.as_of
    )


def redacted_quarantine(models: Models) -> DataFrame:
    """Return quarantined payloads with identifiers redacted."""
    quarantine = models.source.read(tables.REJECTED_RECORDS)
    return publishing.redact_quarantine(quarantine, models.config)


def completeness(models: Models) -> DataFrame:
    """Report enrolled students with no attendance record per school and day."""
    return attendance_audits.compute_completeness(
        models.fact_daily_attendance, models.enrollment_periods
    )


def mart_coverage(models: Models) -> DataFrame:
    """Report attendance records that the marts drop or double-count, per school."""
    return attendance_audits.compute_mart_coverage(
        models.fact_daily_attendance, models.enrollment_periods
    )


def restatements(models: Models) -> DataFrame:
    """Report late-arriving and corrected attendance records per school and month."""
    feed = models.config.feed("attendance")
    return attendance_audits.summarize_restatements(models.trusted(feed.dataset), feed)


def absence_streaks(models: Models) -> DataFrame:
    """Report absences of three or more consecutive school days."""
    return early_warning.find_absence_streaks(
        models.fact_daily_attendance, models.enrollment_periods
    )


def mobility(models: Models) -> DataFrame:
    """Report late entries and early exits per school and year."""
    return early_warning.compute_mobility(models.enrollment_periods)


def student_history(models: Models) -> DataFrame:
    """Return each student's school and grade history."""
    return students.build_placement_history(
        models.trusted("students"), models.settings.salt
    )


def linked_identities(models: Models) -> DataFrame:
    """Link ids that belong to the same student."""
    return students.link_identities(models.staged("students"), models.settings.salt)


def public_absenteeism(models: Models) -> DataFrame:
    """Report chronic absenteeism with small-cell suppression."""
    return publishing.aggregate_absenteeism_by_level(
        models.student_attendance, models.config.privacy
    )


def status_cross_table(models: Models) -> DataFrame:
    """Build a crosstab of days by school and status that is safe to publish with totals."""
    return publishing.build_status_crosstab(
        models.enrolled_marks, models.config.privacy
    )


# Report functions, keyed by CLI name.
REPORTS = {
    "code-sets": code_sets,
    "feed-grain": feed_grain,
    "feed-profile": feed_profile,
    "control-totals": control_totals,
    "row-totals": row_totals,
    "rule-change": rule_change,
    "trust-funnel": stewardship.trust_funnel,
    "quarantine-backlog": quarantine_backlog,
    "redacted-quarantine": redacted_quarantine,
    "completeness": completeness,
    "mart-coverage": mart_coverage,
    "mart-lineage": governance.mart_lineage,
    "governance-catalog": governance.catalog,
    "restatements": restatements,
    "absence-streaks": absence_streaks,
    "mobility": mobility,
    "student-history": student_history,
    "linked-identities": linked_identities,
    "public-absenteeism": public_absenteeism,
    "proficiency-by-attendance": publishing.proficiency_by_attendance,
    "status-cross-table": status_cross_table,
}
