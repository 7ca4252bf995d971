"""Streaming jobs over staged attendance rows.

Corrections can arrive months late and must still be applied, so there is no watermark and late
rows are never dropped.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit

from rollbook.config import Config
from rollbook.config.rules import Rule
from rollbook.config.settings import BuildSettings
from rollbook.config.strict import require
from rollbook.functions.text import is_not_blank
from rollbook.jobs.validation import load_staged_runs
from rollbook.jobs.warehouse import prepare_attendance_fact, require_same_salt
from rollbook.operators import quarantine, validation
from rollbook.operators.repeats import find_duplicate_candidates, find_duplicate_keys
from rollbook.operators.sieve import among
from rollbook.plans.attendance_audits import compute_daily_metrics
from rollbook.plans.models import MODEL_TABLES, Models
from rollbook.plans.versions import LINEAGE_COLUMNS, version_order
from rollbook.storage import tables
from rollbook.storage.batch import WriteBatch
from rollbook.storage.contents import rebalance_for_write
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store
from rollbook.storage.tables import (
    SCHOOL_DAILY_ATTENDANCE,
    DUPLICATE_MARKS,
    SEEN_FILES,
    SEEN_MARKS,
    Table,
)
from rollbook.streaming.runner import IdempotentStreamJob

FACT_TABLE = MODEL_TABLES["fact_daily_attendance"]

_DATASET = "attendance"


class _AttendanceJob(IdempotentStreamJob):
    @property
    def source(self) -> Table:
        return tables.staged(self.config.feed(_DATASET))


class AttendanceValidationJob(_AttendanceJob):
    """Quarantines incoming marks using the blocking rules that don't depend on other marks."""

    name = "attendance_rules"

    @property
    def rules(self) -> list[Rule]:
        feed_rules = [rule for rule in self.config.rules if rule.dataset == _DATASET]
        return [
            rule
            for rule in feed_rules
            if rule.blocking and not rule.check.compares_own_rows
        ]

    def write(self, batch: WriteBatch, scratch: Scratch, df: DataFrame) -> None:
        require(self.rules, "no enabled rule can judge marks on arrival")
        rules_df = quarantine.build_rule_definitions(self.store.spark, self.rules)
        registry_df = batch.read(tables.QUALITY_RULES)
        batch.append_absent(
            tables.QUALITY_RULES, quarantine.build_registry_rows(rules_df, registry_df)
        )

        # Spark cannot prune a micro-batch's columns, so the rules read a copy without the payload.
        marks_df = scratch.keep(df.withColumn("raw_payload", expr("string(NULL)")))
        run_ids_df = scratch.keep(marks_df.select("run_id").distinct())
        staged_runs = load_staged_runs(self.store, self.config, run_ids_df)
        rule_inputs = replace(
            staged_runs, datasets={**staged_runs.datasets, _DATASET: marks_df}
        )
        failures_df = scratch.keep_union(
            validation.iter_failure_queries(rule_inputs, self.rules)
        )

        failure_log_df = validation.build_failure_log(
            failures_df, {_DATASET: df}, rules_df
        )
        enriched_df = quarantine.with_source_system(
            failure_log_df, batch.read(tables.SOURCE_FILES)
        )
        rejected_df = quarantine.build_quarantine_entries(
            enriched_df, registry_df, datetime.now(UTC)
        )
        batch.append_absent(
            tables.REJECTED_RECORDS, rejected_df, within=among(run_ids_df, "run_id")
        )


class DuplicateMarksJob(_AttendanceJob):
    """Maintains a table of the student and date pairs that appear more than once in a file.

    A duplicate can arrive at any time, so state never expires. Marks are stored in a narrow table,
    partitioned by micro-batch, instead of in executor memory. Each batch reads back only the
    partitions that contain marks from its own source files.
    """

    name = "repeated_marks"

    @property
    def source(self) -> Table:
        return super().source.only([*DUPLICATE_MARKS.key, "source_row_number"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_not_blank("student_id"))

    def write(self, batch: WriteBatch, scratch: Scratch, df: DataFrame) -> None:
        batch_number = lit(self.store.progress(self.name) + 1).cast("bigint")
        batch.append(SEEN_MARKS, df.withColumn("arrival", batch_number))
        batch.append(
            SEEN_FILES, batch.written(SEEN_MARKS).select(*SEEN_FILES.key).distinct()
        )
        files_df = batch.written(SEEN_FILES)
        file_batches_df = batch.read(SEEN_FILES).join(
            files_df, "source_file_id", "left_semi"
        )
        partitions = file_batches_df.agg(collect_set("arrival")).first()[0]
        seen_df = batch.contents(SEEN_MARKS).holding(partitions).scan(batch.spark)
        file_marks_df = seen_df.join(files_df, "source_file_id", "left_semi")
        candidates_df = find_duplicate_candidates(file_marks_df, DUPLICATE_MARKS.key)
        batch.upsert(
            DUPLICATE_MARKS, find_duplicate_keys(candidates_df, DUPLICATE_MARKS.key)
        )


class AttendanceFactJob(_AttendanceJob):
    """Upserts marks into the attendance fact table. An older version never replaces a newer one.

    The fact table is the only state, and a batch rewrites only the folders whose marks it corrects.
    """

    name = "attendance_fact"

    def __init__(self, store: Store, config: Config, settings: BuildSettings):
        super().__init__(store, config)
        self._settings = settings
        require_same_salt(store, Models(store, config, settings))

    @property
    def source(self) -> Table:
        return super().source.only(
            [*LINEAGE_COLUMNS, *self.config.feed(_DATASET).field_names]
        )

    def write(self, batch: WriteBatch, scratch: Scratch, df: DataFrame) -> None:
        fact_df = prepare_attendance_fact(
            df, Models(self.store, self.config, self._settings)
        )
        batch.upsert(
            FACT_TABLE, fact_df, newest_by=version_order(self.config.feed(_DATASET))
        )


class DailyAttendanceJob(AttendanceFactJob):
    """Updates each school's daily metrics in the same commit as the fact table.

    A batch re-aggregates only the school and date pairs that it contains marks for.
    """

    name = "daily_attendance"

    def write(self, batch: WriteBatch, scratch: Scratch, df: DataFrame) -> None:
        super().write(batch, scratch, df)
        filter_affected = among(batch.written(FACT_TABLE), *SCHOOL_DAILY_ATTENDANCE.key)
        metrics_df = compute_daily_metrics(
            filter_affected(batch.changed_partitions(FACT_TABLE))
        )
        batch.upsert(
            SCHOOL_DAILY_ATTENDANCE,
            rebalance_for_write(metrics_df, SCHOOL_DAILY_ATTENDANCE),
        )
