"""Names, keys and schemas of the staging, audit and quarantine tables."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from typing import Self

from rollbook.config.feeds import Feed


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    A table without ``fields`` infers its schema from the first write. ``partition`` is a SQL
    expression for a low-cardinality integer that must be equal for all rows with the same key.
    """

    name: str
    key: tuple[str, ...] = ()
    fields: tuple[tuple[str, str], ...] = ()
    partition: str | None = None

    @property
    def columns(self) -> str:
        """The declared columns as DDL."""
        return to_ddl(self.fields)

    def only(self, names: Collection[str]) -> Self:
        """Return a copy of this definition for reading only the given columns."""
        return replace(
            self, fields=tuple(field for field in self.fields if field[0] in names)
        )


def to_ddl(fields: Iterable[tuple[str, str]]) -> str:
    """Format (name, type) pairs as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields)


def _declare_table(table_name: str, key: tuple[str, ...], /, **fields: str) -> Table:
    return Table(table_name, key, tuple(fields.items()))


# A record's position in its source file. Staged records are identified by this, not by a row id.
SOURCE_ROW_KEY = ("source_file_id", "source_row_number")


def epoch_day_sql(timestamp_column: str) -> str:
    """Return SQL for the number of whole days between the Unix epoch and a timestamp column."""
    return f"int(floor(unix_seconds({timestamp_column}) / 86400))"


def staged(feed: Feed) -> Table:
    """Return a feed's staging table: lineage columns, then the feed's typed fields.

    It is partitioned by staging date, which the reconciliations table records for each file.
    """
    table = _declare_table(
        f"staged_{feed.dataset}",
        SOURCE_ROW_KEY,
        staging_row_id="bigint",
        run_id="bigint",
        source_file_id="bigint",
        source_row_number="bigint",
        source_schema_version="string",
        ingested_at="timestamp",
        raw_payload="string",
        **{field.name: field.sql_type for field in feed.fields},
    )
    return replace(table, partition=epoch_day_sql("ingested_at"))


# One row per file in a delivery folder; content is null if the file could not be read.
INBOX_FILES = _declare_table(
    "inbox_files",
    ("inbox_file_id",),
    inbox_file_id="bigint",
    delivery_id="bigint",
    job_name="string",
    file_name="string",
    delivered_at="timestamp",
    content="binary",
)

SOURCE_SYSTEMS = _declare_table(
    "source_systems",
    ("source_system_code",),
    source_system_code="string",
    name="string",
    description="string",
    data_category="string",
    is_active="boolean",
)

# The current state of each run. The records_* columns count files.
LOAD_RUNS = _declare_table(
    "load_runs",
    ("run_id",),
    run_id="bigint",
    job_name="string",
    started_at="timestamp",
    finished_at="timestamp",
    status="string",
    records_discovered="bigint",
    records_loaded="bigint",
    records_rejected="bigint",
    error_message="string",
)

# The current state of each file that a run tried to land.
SOURCE_FILES = _declare_table(
    "source_files",
    ("source_file_id",),
    source_file_id="bigint",
    run_id="bigint",
    source_system="string",
    original_filename="string",
    object_path="string",
    sha256_checksum="string",
    file_size_bytes="bigint",
    discovered_at="timestamp",
    loaded_at="timestamp",
    status="string",
    row_count="bigint",
)

# A previous store's file audit table. Only intake reads it, to skip files already loaded there.
ARCHIVED_FILES = Table("archived_files", SOURCE_FILES.key, SOURCE_FILES.fields)

# Append-only log of the outcome of each intake attempt for each matched file.
FILE_ATTEMPTS = _declare_table(
    "file_attempts",
    ("inbox_file_id", "attempted_at"),
    inbox_file_id="bigint",
    delivery_id="bigint",
    source_system="string",
    file_name="string",
    sha256_checksum="string",
    file_size_bytes="bigint",
    outcome="string",
    object_path="string",
    error_message="string",
    delivered_at="timestamp",
    attempted_at="timestamp",
)

# Append-only log of the outcome of each intake attempt for each delivery.
RUN_ATTEMPTS = _declare_table(
    "run_attempts",
    ("delivery_id", "attempted_at"),
    delivery_id="bigint",
    status="string",
    discovered_files="bigint",
    uploaded_files="bigint",
    skipped_files="bigint",
    failed_files="bigint",
    error_message="string",
    attempted_at="timestamp",
)

# Row counts for each staged file, showing that all of its records are accounted for.
RECONCILIATIONS = _declare_table(
    "reconciliations",
    ("source_file_id",),
    source_file_id="bigint",
    run_id="bigint",
    dataset="string",
    status="string",
    discovered_rows="bigint",
    parsed_rows="bigint",
    loaded_rows="bigint",
    rejected_rows="bigint",
    staged_at="timestamp",
)

# Files that staging rejected entirely, with the feed schema version that it applied.
REFUSED_FILES = _declare_table(
    "refused_files",
    ("source_file_id",),
    source_file_id="bigint",
    run_id="bigint",
    dataset="string",
    status="string",
    structure="string",
    source_schema_version="string",
)

# The latest row count audit of each loaded file against the staging and quarantine tables.
ROW_COUNT_AUDITS = Table("row_count_audits", ("source_file_id",))

QUALITY_RULES = _declare_table(
    "quality_rules",
    ("rule_id",),
    rule_id="bigint",
    rule_code="string",
    name="string",
    dataset="string",
    rule_type="string",
    severity="string",
    blocking="boolean",
    remediation_guidance="string",
    configuration="string",
    is_active="boolean",
)

# One overall result per validation of a run.
QUALITY_RUNS = _declare_table(
    "quality_runs",
    ("quality_run_id",),
    quality_run_id="bigint",
    run_id="bigint",
    started_at="timestamp",
    finished_at="timestamp",
    status="string",
    enabled_rule_count="int",
    evaluated_row_count="bigint",
    failure_count="bigint",
    blocking_failure_count="bigint",
)

RULE_RESULTS = _declare_table(
    "rule_results",
    ("quality_run_id", "rule_code"),
    rule_result_id="bigint",
    quality_run_id="bigint",
    run_id="bigint",
    rule_id="bigint",
    rule_code="string",
    dataset="string",
    severity="string",
    blocking="boolean",
    evaluated_row_count="bigint",
    failure_count="bigint",
    status="string",
)

# All rule failures from every validation, including warnings.
RULE_FAILURES = _declare_table(
    "rule_failures",
    ("quality_run_id", "rule_code", "target", *SOURCE_ROW_KEY),
    quality_run_id="bigint",
    run_id="bigint",
    rule_code="string",
    target="string",
    source_file_id="bigint",
    source_row_number="bigint",
    severity="string",
    blocking="boolean",
    raw_payload="string",
    message="string",
    remediation="string",
)

# The quarantine table: one row per source record and rule that rejected it.
REJECTED_RECORDS = _declare_table(
    "rejected_records",
    (*SOURCE_ROW_KEY, "rule_id"),
    rejected_record_id="bigint",
    run_id="bigint",
    source_file_id="bigint",
    source_system="string",
    source_row_number="bigint",
    rule_id="bigint",
    severity="string",
    error_message="string",
    raw_payload="string",
    detected_at="timestamp",
    resolution_status="string",
    resolved_at="timestamp",
    remediation="string",
    reason="string",
    field_name="string",
    correcting_file_id="bigint",
    correcting_row_number="bigint",
)

# Requests to erase a student's data. student_id is the raw value entered by office staff.
ERASURE_REQUESTS = _declare_table(
    "erasure_requests",
    ("erasure_request_id",),
    erasure_request_id="bigint",
    job_name="string",
    student_id="string",
    requested_at="timestamp",
)

# Output and state of the duplicate detection stream: the duplicates found; every attendance mark
# seen, partitioned by micro-batch; and the micro-batches that contain each file's marks.
DUPLICATE_MARKS = Table(
    "repeated_marks", ("run_id", "source_file_id", "student_id", "instructional_date")
)
SEEN_MARKS = Table("seen_marks", SOURCE_ROW_KEY, partition="arrival")
SEEN_FILES = Table("seen_files", ("source_file_id", "arrival"))

# Attendance marks and daily school metrics are partitioned by week (Monday to Sunday), so a merge
# rewrites only the affected weeks.
ATTENDANCE_WEEK_SQL = "int(floor((unix_date(instructional_date) + 3) / 7))"
SCHOOL_DAILY_ATTENDANCE = Table(
    "school_daily_attendance",
    ("school_key", "instructional_date"),
    partition=ATTENDANCE_WEEK_SQL,
)

# The audit history used to determine which data is trusted and to build the marts about runs.
AUDIT_TABLES = (
    SOURCE_SYSTEMS,
    LOAD_RUNS,
    SOURCE_FILES,
    QUALITY_RULES,
    QUALITY_RUNS,
    RULE_RESULTS,
    REJECTED_RECORDS,
)
