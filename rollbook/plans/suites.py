"""Data quality constraints for the warehouse and its upstream tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from rollbook.config.feeds import Feed
from rollbook.config.privacy import PrivacyPolicy
from rollbook.config.rules import SEVERITIES
from rollbook.operators.assertions import (
    Assertion,
    CheckConstraint,
    ForeignKeyConstraint,
    UniqueConstraint,
    between,
    not_null,
)
from rollbook.operators.relations import union_all
from rollbook.operators.sieve import among
from rollbook.plans.models import FACTS, MODEL_TABLES, ModelSource, StoredModels
from rollbook.storage import tables
from rollbook.storage.tables import Table

# Models whose rows describe individual students.
STUDENT_LEVEL_MODELS = ("dim_student", *(fact.name for fact in FACTS))

# Columns that uniquely identify a model's rows, in addition to its primary key.
_ALTERNATE_KEYS = {
    "dim_academic_year": "academic_year",
    "dim_date": "calendar_date",
    "dim_district": "source_district_id",
    "dim_school": "source_school_id",
    "dim_source_system": "source_system_code",
    "mart_quality_scorecard": "quality_run_id",
}

# A fact row is an orphan if any of these foreign keys is missing from its dimension.
_PARENT_KEYS = ("student_key", "school_key")

_FACT_KEYS = ("student_key", "school_key", "district_key", "source_system_key")
_DIMENSION_KEYS = {
    "dim_school": ("district_key",),
    "dim_student": ("district_key", "school_key"),
    "fact_enrollment": (
        *_FACT_KEYS,
        "academic_year_key",
        "entry_date_key",
        "exit_date_key",
    ),
    "fact_daily_attendance": (*_FACT_KEYS, "attendance_date_key"),
    "fact_assessment": (*_FACT_KEYS, "academic_year_key", "assessment_date_key"),
}

# Non-key columns that must not be null.
_REQUIRED_COLUMNS = {
    **dict.fromkeys(STUDENT_LEVEL_MODELS, ("run_id", *tables.SOURCE_ROW_KEY)),
    "dim_district": ("run_id", "source_file_id"),
    "mart_attendance_summary": (
        "enrolled_student_count",
        "possible_attendance_days",
        "attended_days",
        "source_data_updated_at",
    ),
    "mart_chronic_absenteeism": (
        "enrolled_student_count",
        "chronically_absent_student_count",
        "chronic_absence_threshold",
    ),
    "mart_enrollment_trends": ("enrolled_student_count", "source_data_updated_at"),
    "mart_quality_scorecard": (
        "blocking_error_count",
        "warning_count",
        "quality_finished_at",
    ),
    "mart_run_health": ("job_name", "run_status", "run_success_rate"),
    "mart_reporting_readiness": ("job_name", "run_success_rate"),
}

_RATE_COLUMNS = {
    "mart_attendance_summary": ("attendance_rate",),
    "mart_chronic_absenteeism": (
        "chronic_absenteeism_rate",
        "chronic_absence_threshold",
    ),
    "mart_quality_scorecard": ("data_quality_pass_rate",),
    "mart_run_health": ("run_success_rate",),
    "mart_reporting_readiness": (
        "run_success_rate",
        "data_quality_pass_rate",
        "assessment_proficiency_rate",
    ),
}


def _flatten_model_columns(
    columns_by_model: dict[str, tuple[str, ...]],
) -> list[tuple[str, str]]:
    return [
        (model, name) for model, names in columns_by_model.items() for name in names
    ]


def _build_dimension_foreign_key(model: str, column: str) -> ForeignKeyConstraint:
    key = "date_key" if column.endswith("_date_key") else column
    return ForeignKeyConstraint(model, column, f"dim_{key.removesuffix('_key')}", key)


UNIQUE_KEYS = [
    *(UniqueConstraint(table.name, table.key) for table in MODEL_TABLES.values()),
    *(UniqueConstraint(model, (column,)) for model, column in _ALTERNATE_KEYS.items()),
]
RELATIONSHIPS = [
    _build_dimension_foreign_key(model, column)
    for model, column in _flatten_model_columns(_DIMENSION_KEYS)
]
NOT_NULL = [
    *(not_null(key.table, column) for key in UNIQUE_KEYS for column in key.columns),
    *(
        not_null(fk.table, fk.column)
        for fk in RELATIONSHIPS
        if fk.column != "exit_date_key"
    ),
    *(
        not_null(model, column)
        for model, column in _flatten_model_columns(_REQUIRED_COLUMNS)
    ),
]
VALUE_RANGES = [
    *(
        between(model, column, 0, 1)
        for model, column in _flatten_model_columns(_RATE_COLUMNS)
    ),
    between("mart_reporting_readiness", "reporting_readiness_score", 0, 100),
]


def find_orphan_facts(models: ModelSource) -> DataFrame:
    """Return fact rows with no matching student or school dimension row, with their source row key.

    Stored facts are cheap to scan twice, so their distinct student and school keys are looked up
    first and only rows with unmatched keys are shuffled.
    """
    columns = _PARENT_KEYS

    def join_dimensions(fact: Table, df: DataFrame) -> DataFrame:
        for column in columns:
            dimension = models[_build_dimension_foreign_key(fact.name, column).parent]
            df = df.join(
                dimension.selectExpr(column, f"true AS {column}_found"), column, "left"
            )
        return df

    def find_orphans(fact: Table) -> DataFrame:
        df = models[fact.name]
        if isinstance(models, StoredModels):
            keys = join_dimensions(fact, df.select(*columns).distinct())
            unmatched = keys.filter(
                " OR ".join(f"{column}_found IS NULL" for column in columns)
            )
            df = among(unmatched, *columns)(df)
        stack_args = ", ".join(
            f"'{column}', if({column}_found, NULL, {column})" for column in columns
        )
        return join_dimensions(fact, df).selectExpr(
            f"'{fact.name}' AS fact_name",
            f"{fact.key[0]} AS fact_key",
            f"stack({len(columns)}, {stack_args}) AS (column_name, orphan_key)",
            *tables.SOURCE_ROW_KEY,
        )

    return union_all(map(find_orphans, FACTS)).filter("orphan_key IS NOT NULL")


def find_exposed_identifiers(
    models: ModelSource,
    policy: PrivacyPolicy,
    names: Iterable[str] = STUDENT_LEVEL_MODELS,
) -> list[str]:
    """List direct identifier columns as ``model.column``. Inspects schemas without reading data."""
    return [
        f"{name}.{column}"
        for name in names
        for column in models[name].columns
        if column in policy.direct_identifiers
    ]


def build_audit_constraints(feeds: Sequence[Feed]) -> list[Assertion]:
    """Build database-style check and foreign key constraints for the staging and audit tables."""
    staging_tables = [tables.staged(feed).name for feed in feeds]
    severity_check = f"severity IN {SEVERITIES}"
    file_counts = "records_discovered, records_loaded, records_rejected"
    return [
        CheckConstraint("load_runs", "counts", f"least({file_counts}) >= 0"),
        CheckConstraint(
            "source_files", "counts", "least(file_size_bytes, row_count) >= 0"
        ),
        CheckConstraint("source_files", "checksum", "length(sha256_checksum) = 64"),
        CheckConstraint("rejected_records", "row_number", "source_row_number >= 0"),
        CheckConstraint("rejected_records", "severity", severity_check),
        CheckConstraint("quality_rules", "severity", severity_check),
        CheckConstraint(
            "source_systems", "category", "data_category IN ('synthetic', 'public')"
        ),
        *(
            CheckConstraint(name, "row_number", "source_row_number >= 1")
            for name in staging_tables
        ),
        *(
            ForeignKeyConstraint(name, "run_id", "load_runs", "run_id", "run_link")
            for name in (*staging_tables, "source_files", "quality_runs")
        ),
        *(
            ForeignKeyConstraint(
                name, "source_file_id", "source_files", "source_file_id", "file_link"
            )
            for name in (*staging_tables, "rejected_records")
        ),
    ]
