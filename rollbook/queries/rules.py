"""One report per validation rule type, listing failures across all runs with supporting details."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import Config, default_config
from rollbook.jobs.validation import load_staged_runs
from rollbook.operators.relations import union_all
from rollbook.operators.validation import find_failing_rows
from rollbook.queries.workspace import create_history_store

_FAILURE_KEY = ("run_id", "source_file_id", "source_row_number", "rule_code")


def report(
    spark: SparkSession,
    folder: str,
    rule_codes: Sequence[str],
    *columns: str,
    config: Config | None = None,
) -> DataFrame:
    """Return the failures for the given rules.

    ``columns`` are SQL expressions in which ``{name}`` is replaced by that rule parameter's value.
    """
    config = config or default_config()
    staged = load_staged_runs(create_history_store(spark, folder), config)
    return union_all(
        find_failing_rows(staged, rule).selectExpr(
            *(c.format(**rule.parameters) for c in columns)
        )
        for rule in map(config.rule, rule_codes)
    )


def rule_required_value(spark: SparkSession, folder: str) -> DataFrame:
    """Find roster rows with a missing student ID."""
    return report(spark, folder, ["STU-001"], *_FAILURE_KEY, "school_id")


def rule_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate student or student-day rows within a file, excluding the first occurrence."""
    return report(
        spark, folder, ["STU-002", "ATT-005"], *_FAILURE_KEY, "first_row_number"
    )


def rule_school_code(spark: SparkSession, folder: str) -> DataFrame:
    """Find roster and attendance records with a malformed school code."""
    return report(spark, folder, ["STU-003", "ATT-002"], *_FAILURE_KEY, "school_id")


def rule_student_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Find attendance and assessment records whose student is missing from the same run's roster."""
    return report(spark, folder, ["ATT-001", "ASM-001"], *_FAILURE_KEY, "student_id")


def rule_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find enrollment periods whose exit date precedes the entry date."""
    return report(spark, folder, ["ENR-001"], *_FAILURE_KEY, "entry_date", "exit_date")


def rule_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find enrollment grades and attendance statuses outside their code sets."""
    return report(
        spark, folder, ["ENR-002", "ATT-004"], *_FAILURE_KEY, "{field} AS bad_value"
    )


def rule_no_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find enrollment periods that overlap an earlier period for the same student and run."""
    return report(
        spark, folder, ["ENR-003"], *_FAILURE_KEY, "entry_date", "earlier_end_date"
    )


def rule_within_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Find attendance records dated outside all enrollment periods for the same student and run."""
    return report(spark, folder, ["ATT-003"], *_FAILURE_KEY, "instructional_date")


def rule_minutes_limits(
    spark: SparkSession, folder: str, config: Config | None = None
) -> DataFrame:
    """Find attendance records whose minutes exceed the configured school day length.

    All records fail if the school day has no positive length configured.
    """
    return report(
        spark,
        folder,
        ["ATT-006", "ATT-007"],
        *_FAILURE_KEY,
        "minutes_attended",
        config=config,
    )


def rule_score_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find scale scores outside the valid range."""
    return report(spark, folder, ["ASM-002"], *_FAILURE_KEY, "scale_score")


def rule_row_count_change(spark: SparkSession, folder: str) -> DataFrame:
    """Find files whose row count changed beyond the threshold since the sender's previous delivery."""
    file_columns = ["run_id", "source_file_id", "rule_code", "original_filename"]
    count_columns = ["row_count", "previous_row_count", "change_percent"]
    return report(spark, folder, ["PIPE-001"], *file_columns, *count_columns)


def rule_required_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find the required files that each run did not load."""
    columns = ["run_id", "rule_code", "original_filename AS missing_filename"]
    return report(spark, folder, ["PIPE-002"], *columns)


def rule_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with an unknown schema version or source fields that their feed doesn't declare."""
    drift_columns = [
        "wrong_version",
        "array_join(unknown_fields, ',') AS unknown_fields",
    ]
    return report(
        spark, folder, ["PIPE-003"], "target AS dataset", *_FAILURE_KEY, *drift_columns
    )
