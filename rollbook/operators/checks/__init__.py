"""Registry of the check types available in rule configuration.

To add a check, define a frozen dataclass whose fields are its parameters and register it here.
"""

from rollbook.operators.checks import across_rows, per_row, per_run
from rollbook.operators.checks.base import Check, RowCheck, RunCheck, SetCheck

CHECK_TYPES: dict[str, type[Check]] = {
    "required": per_row.Required,
    "pattern": per_row.Pattern,
    "accepted_values": per_row.AcceptedValues,
    "date_order": per_row.DateOrder,
    "positive_parameter": per_row.PositiveParameter,
    "maximum": per_row.Maximum,
    "range": per_row.Range,
    "known_schema": per_row.KnownSchema,
    "unique": across_rows.Unique,
    "exists_in": across_rows.ExistsIn,
    "no_overlap": across_rows.NoOverlap,
    "within_period": across_rows.WithinPeriod,
    "row_count_change": per_run.RowCountChange,
    "required_files": per_run.RequiredFiles,
}

__all__ = ["CHECK_TYPES", "Check", "RowCheck", "RunCheck", "SetCheck"]
