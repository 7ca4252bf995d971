"""Run-level checks on loaded files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from rollbook.errors import ConfigError
from rollbook.functions.numbers import decimal_literal
from rollbook.functions.text import text_array
from rollbook.functions.times import utc_date
from rollbook.operators.checks.base import RunCheck
from rollbook.operators.relations import with_preceding_aggregate


@dataclass(frozen=True)
class RowCountChange(RunCheck):
    """Requires a file's row count to be within ``percent`` of its source's previous delivery."""

    percent: float

    def __post_init__(self):
        if self.percent < 0:
            raise ConfigError("the allowed change in row count cannot be negative")

    def failing(self, runs: DataFrame, loaded_files: DataFrame) -> DataFrame:
        files = loaded_files.join(
            runs.select("run_id", "job_name", "started_at"), "run_id"
        )
        delivery = struct("started_at", "source_file_id", "row_count")
        row_counts = with_preceding_aggregate(
            files,
            "previous",
            F.max,
            when(col("row_count").isNotNull(), delivery),
            group=["job_name", "source_system", "original_filename"],
            block=utc_date("started_at"),
            position=unix_micros("started_at"),
        ).selectExpr(
            "run_id",
            "source_file_id",
            "original_filename",
            "coalesce(row_count, 0) AS row_count",
            "previous.row_count AS previous_row_count",
        )
        previous_count = col("previous_row_count")
        scaled_diff = (
            F.abs(col("row_count").cast("decimal(20,0)") - previous_count) * 100
        )
        return row_counts.filter(
            scaled_diff > previous_count * decimal_literal(self.percent)
        ).withColumn(
            "change_percent", try_divide(scaled_diff.cast("double"), previous_count)
        )

    def evaluated(self, loaded_file_count: Column) -> Column:
        return loaded_file_count

    def message(self) -> Column:
        template = "%s has %d rows, after %d in the previous delivery"
        return format_string(
            template, "original_filename", "row_count", "previous_row_count"
        )


@dataclass(frozen=True)
class RequiredFiles(RunCheck):
    """Requires the run to load every named file. Failed or skipped files count as missing."""

    names: tuple[str, ...]

    def failing(self, runs: DataFrame, loaded_files: DataFrame) -> DataFrame:
        expected_files = runs.select(
            "run_id", explode(text_array(self.names)).alias("original_filename")
        )
        actual_files = loaded_files.select(*expected_files.columns).distinct()
        missing_files = expected_files.join(
            actual_files, expected_files.columns, "left_anti"
        )
        return missing_files.withColumn("source_file_id", lit(None).cast("bigint"))

    def evaluated(self, loaded_file_count: Column) -> Column:
        return lit(len(self.names))

    def message(self) -> Column:
        return format_string("the run loaded no %s", "original_filename")
