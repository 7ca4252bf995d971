"""Tests for validation output and for each injected fault failing only its expected rules."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from rollbook.errors import RequestError
from rollbook.jobs.validation import load_staged_runs, validate
from rollbook.queries import rules, sql
from rollbook.queries.workspace import create_history_store
from rollbook.storage import tables
from tests.support import builders
from tests.support.compare import collect_sorted_rows, run_sql

TRIPPED_RULES = [
    ("attendance_for_unknown_student", "ATT-001"),
    ("attendance_for_unknown_student", "ATT-003"),
    ("attendance_outside_enrollment_period", "ATT-003"),
    ("attended_minutes_greater_than_possible", "ATT-007"),
    ("duplicate_daily_attendance", "ATT-005"),
    ("duplicate_student", "STU-002"),
    ("invalid_assessment_score", "ASM-002"),
    ("invalid_attendance_status", "ATT-004"),
    ("invalid_grade", "ENR-002"),
    ("missing_student_identifier", "STU-001"),
    ("overlapping_enrollment", "ENR-003"),
    ("schema_drift_field", "PIPE-003"),
    ("unknown_school_code", "STU-003"),
]


def test_clean_run_passes_all_rules(staged_store, config):
    report = validate(staged_store, config, 1)
    assert (
        collect_sorted_rows(report.results.select("run_id", "status"))
        == [(1, "passed")] * 18
    )
    assert collect_sorted_rows(report.verdicts.select("status", "failure_count")) == [
        ("passed", 0)
    ]


def test_doubled_row_count_is_non_blocking_warning(staged_store, config):
    report = validate(staged_store, config, 2)
    run_status_df = report.verdicts.select(
        "status", "failure_count", "blocking_failure_count"
    )
    assert collect_sorted_rows(run_status_df) == [("passed", 4, 0)]
    message = (
        report.failures.filter(f"target = '{builders.STUDENTS_FILE}'").first().message
    )
    assert "20" in message and "10" in message
    assert staged_store.read(tables.REJECTED_RECORDS).isEmpty()


def test_unknown_run_id_raises_request_error(staged_store, config):
    with pytest.raises(RequestError, match="run 404"):
        validate(staged_store, config, 404)
    assert staged_store.read(tables.QUALITY_RUNS).isEmpty()


def test_disabled_rule_produces_no_result(staged_store, tmp_path):
    config = builders.edit_and_load_config(
        tmp_path, "rules", "blocking = false", "enabled = false"
    )
    report = validate(staged_store, config, 2)
    assert collect_sorted_rows(
        report.verdicts.select("enabled_rule_count", "failure_count")
    ) == [(17, 0)]
    assert report.results.filter("rule_code = 'PIPE-001'").isEmpty()


def test_zero_minute_school_day_fails_all_attendance_records(spark, sample, tmp_path):
    config = builders.edit_and_load_config(
        tmp_path, "rules", "value = 420", "value = 0"
    )
    failures_df = rules.rule_minutes_limits(spark, sample, config).filter(
        "rule_code = 'ATT-006'"
    )
    attendance_count_df = run_sql(sample, "SELECT count(*) FROM staged_attendance")
    assert [(failures_df.count(),)] == collect_sorted_rows(attendance_count_df)


def test_loading_many_new_runs_prunes_older_partitions(spark, store, config):
    table = tables.staged(config.feed("students"))
    daily_timestamp_sql = "timestamp_seconds(id DIV 1000 * 86400) AS t"
    runs_df = spark.range(3000).selectExpr("id AS run_id", daily_timestamp_sql)
    null_cols = {
        name: lit(None) for name, _ in table.fields + tables.RECONCILIATIONS.fields
    }
    run_cols = {"run_id": col("run_id"), "ingested_at": col("t"), "staged_at": col("t")}
    with store.batch() as batch:
        for target in (table, tables.RECONCILIATIONS):
            batch.append(target, runs_df.withColumns(null_cols | run_cols))
    students_df = load_staged_runs(
        store, config, runs_df.filter("run_id >= 2000")
    ).datasets["students"]
    assert {file.split("/")[-2] for file in students_df.inputFiles()} == {"part=2"}
    assert students_df.count() == 1000


def test_loading_new_runs_skips_unrelated_folders_in_same_partition(
    spark, store, config
):
    table = tables.staged(config.feed("students"))
    runs_df = spark.range(30).selectExpr("id AS run_id", "timestamp_seconds(id) AS t")
    null_cols = {
        name: lit(None) for name, _ in table.fields + tables.RECONCILIATIONS.fields
    }
    run_cols = {"run_id": col("run_id"), "ingested_at": col("t"), "staged_at": col("t")}
    for batch_filter in (
        "run_id < 10 OR run_id = 29",
        "run_id BETWEEN 10 AND 19",
        "run_id >= 20",
    ):
        with store.batch() as batch:
            for target in (table, tables.RECONCILIATIONS):
                batch.append(
                    target,
                    runs_df.filter(batch_filter).withColumns(null_cols | run_cols),
                )
    first_folder, _, last_folder = (
        folder.split("/")[-2] for folder in store.contents(table).folders
    )
    students_df = load_staged_runs(
        store, config, runs_df.filter("run_id >= 20")
    ).datasets["students"]
    assert {file.split("/")[-3] for file in students_df.inputFiles()} == {
        first_folder,
        last_folder,
    }
    assert sorted(row.run_id for row in students_df.collect()) == [*range(20, 30), 29]
