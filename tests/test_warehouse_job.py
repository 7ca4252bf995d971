"""Tests for a warehouse built from two valid deliveries, with metrics that can be checked by hand.

Thirty students have ten attendance records each. Six of them miss two days, which makes them
chronically absent and gives an overall attendance rate of 288/300.
"""

from dataclasses import replace
from datetime import UTC, datetime
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from rollbook.cli import main
from rollbook.config.expected import ExpectedFigures, HeadlineMetrics
from rollbook.config.settings import BuildSettings
from rollbook.errors import ConfigError, RequestError
from rollbook.jobs import erasure, flow, reports, verification, warehouse
from rollbook.jobs.validation import validate
from rollbook.operators.assertions import evaluate
from rollbook.plans import metrics, suites
from rollbook.plans.models import MODEL_TABLES, Models, StoredModels
from rollbook.queries.workspace import create_history_models
from rollbook.storage import tables
from rollbook.storage.store import Store
from tests.support import builders
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.sessions import configured, event_log

# Dummy salt used only in tests.
SETTINGS = BuildSettings("pinch-of-salt", datetime.now(UTC))
EXPECTED_METRICS = ExpectedFigures(
    True, "2025-2026", 10, HeadlineMetrics(30, 30, 30, 0.96, 0.2, 1.0)
)


@pytest.fixture(scope="module")
def built(copy_staged_store, config) -> Store:
    store = copy_staged_store()
    validate(store, config)
    warehouse.build(Models(store, config, SETTINGS), store)
    return store


def verify(store, config, expected):
    return verification.verify_warehouse(store, config, expected, 0.1)


def contents(store) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(store.read(table))
        for name, table in MODEL_TABLES.items()
    }


def read_store_text(store) -> str:
    """Return all Parquet and JSON content as text, published or not, excluding the raw zone."""
    root = Path(store.root.removeprefix("file:"))
    rows = [pq.ParquetFile(file).read().to_pylist() for file in root.rglob("*.parquet")]
    return str(rows) + "".join(file.read_text() for file in root.rglob("*.json"))


def test_all_136_assertions_pass(built, config):
    report = verify(built, config, EXPECTED_METRICS)
    summary_df = report.suites.selectExpr("sum(assertion_count)", "every(passed)")
    assert collect_sorted_rows(summary_df) == [(136, True)]
    assert (report.results.count(), report.failures.count()) == (136, 0)


def test_mismatched_expected_values_fail_only_related_suites(built, config):
    wrong_metrics = replace(EXPECTED_METRICS.metrics, attendance_rate=0.960002)
    report = verify(
        built,
        config,
        replace(EXPECTED_METRICS, school_year="2024-2025", metrics=wrong_metrics),
    )
    failed_suites = collect_sorted_rows(
        report.suites.filter("NOT passed").select("suite", "violation_count")
    )
    assert failed_suites == [("assert_core_totals", 2), ("assert_mart_totals", 1)]
    school_year_df = built.read(verification.CORE_TOTALS).filter(
        "metric_name = 'school_year'"
    )
    assert collect_sorted_rows(school_year_df) == [
        ("school_year", None, None, "2025-2026", "2024-2025", False)
    ]


def test_verify_reports_model_column_and_row_for_each_violation(
    built, tmp_path, capsys
):
    store_copy = Store(built.spark, str(tmp_path / "copy"), built.catalog())
    fact_table = MODEL_TABLES["fact_assessment"]
    school_table = MODEL_TABLES["dim_school"]
    row = built.read(fact_table).first()
    corrupted_key = expr(
        f"if(assessment_key = '{row.assessment_key}', 'nobody', student_key)"
    )
    with store_copy.batch() as batch:
        batch.replace(
            fact_table, built.read(fact_table).withColumn("student_key", corrupted_key)
        )
        batch.append(school_table, built.read(school_table))
    expected_path = verification.write_expected(store_copy, EXPECTED_METRICS)
    assert (
        main(["verify", "--store", store_copy.root, "--expected", expected_path]) == 1
    )
    violation_details = (
        f"{row.assessment_key},nobody,,{row.source_file_id},{row.source_row_number}"
    )
    assert capsys.readouterr().out.splitlines()[-3:] == [
        f"assert_relationships,fact_assessment,student_key,{violation_details}",
        f"assert_unique_keys,dim_school,school_key,{row.school_key},,,,",
        "assert_unique_keys,dim_school,source_school_id,SYN-D01-E01,,,,",
    ]


def test_warnings_from_one_rule_lower_readiness_score(built):
    readiness_df = StoredModels(built)["mart_reporting_readiness"]
    columns = [
        "run_id",
        "warning_count",
        "data_quality_pass_rate",
        "reporting_readiness_score",
    ]
    assert_rows_equal(
        readiness_df.select(columns), [(1, 0, 1.0, 100.0), (2, 4, 17 / 18, 97.78)]
    )


def test_rebuild_is_idempotent(built, config):
    before = contents(built)
    warehouse.build(Models(built, config, SETTINGS), built)
    assert contents(built) == before
    assert built.read(warehouse.CHANGED_SLICES).isEmpty()


def test_merge_recomputes_only_slices_of_file_with_newly_rejected_record(spark, sample):
    fact_table = MODEL_TABLES["fact_daily_attendance"]
    models = create_history_models(spark, sample)
    store = models.source
    before_df = warehouse.build_model(models, store, fact_table.name)
    versions_by_key = models.trusted("attendance").groupBy(
        "student_id", "school_id", "instructional_date"
    )
    corrected_keys_df = versions_by_key.count().filter("count > 1").drop("count")
    latest_df = models.newest("attendance").join(
        corrected_keys_df, corrected_keys_df.columns
    )
    correction = latest_df.orderBy(*tables.SOURCE_ROW_KEY).first()
    blocking_rules_df = store.read(tables.QUALITY_RULES).filter("blocking")
    rejection_df = (
        store.read(tables.REJECTED_RECORDS)
        .join(blocking_rules_df, "rule_id", "left_semi")
        .limit(1)
    )
    source_key_cols = {name: lit(correction[name]) for name in tables.SOURCE_ROW_KEY}
    with store.batch() as batch:
        batch.append(tables.REJECTED_RECORDS, rejection_df.withColumns(source_key_cols))

    updated_models = Models(store, models.config, models.settings)
    after_df = warehouse.build_model(updated_models, store, fact_table.name)
    file_rows_df = updated_models.staged("attendance").filter(
        col("source_file_id") == correction.source_file_id
    )
    slices_df = file_rows_df.selectExpr(
        "school_id", tables.ATTENDANCE_WEEK_SQL
    ).distinct()
    assert collect_sorted_rows(
        store.read(warehouse.CHANGED_SLICES).drop("partitions")
    ) == collect_sorted_rows(slices_df)
    assert after_df.subtract(before_df).count() == 1
    assert_rows_equal(after_df, updated_models.fact_daily_attendance)


def test_single_correction_reads_and_rewrites_only_affected_week(
    built, config, tmp_path
):
    fact_table = MODEL_TABLES["fact_daily_attendance"]
    staged_table = tables.staged(config.feed("attendance"))
    audit_catalog = {table.name: built.contents(table) for table in tables.AUDIT_TABLES}
    store = Store(built.spark, str(tmp_path / "daily"), audit_catalog)

    def stage_and_merge(df) -> set[str]:
        with store.batch() as batch:
            batch.append(staged_table, df)
        warehouse.build_model(Models(store, config, SETTINGS), store, fact_table.name)
        return set(store.contents(fact_table).folders)

    # Simulate daily loads: attendance for September 1-10 is staged on epoch days 1-10.
    daily_ingested_at = expr("timestamp_seconds(86400 * day(instructional_date))")
    folders_before = stage_and_merge(
        built.read(staged_table).withColumn("ingested_at", daily_ingested_at)
    )
    correction_df = built.read(staged_table).filter(
        "student_id = 'North-1' AND day(instructional_date) = 9"
    )
    updated_cols = {"source_row_number": lit(999), "minutes_attended": lit(7)}
    late_arrival_cols = {"ingested_at": timestamp_seconds(lit(86400 * 40))}
    folders_after = stage_and_merge(
        correction_df.withColumns(updated_cols | late_arrival_cols)
    )
    [changed_slice] = store.read(warehouse.CHANGED_SLICES).collect()
    assert sorted(map(int, changed_slice.partitions)) == [8, 9, 10, 40]
    assert (len(folders_before), len(folders_before & folders_after)) == (2, 1)
    assert collect_sorted_rows(
        store.read(fact_table).selectExpr("count(*)", "count_if(minutes_attended = 7)")
    ) == [(300, 1)]


def test_new_file_does_not_rewrite_existing_attendance_in_same_week(built, config):
    fact_table = MODEL_TABLES["fact_daily_attendance"]
    staged_table = tables.staged(config.feed("attendance"))
    store = Store(
        built.spark,
        seed={table.name: built.contents(table) for table in tables.AUDIT_TABLES},
    )
    for run_id, expected_count in [(1, 100), (2, 200)]:
        with store.batch() as batch:
            batch.append(
                staged_table, built.read(staged_table).filter(col("run_id") == run_id)
            )
        with store.batch() as batch:
            warehouse.write_models(batch, Models(store, config, SETTINGS), [fact_table])
        assert collect_sorted_rows(
            batch.written(fact_table).groupBy("run_id").count()
        ) == [(run_id, expected_count)]
    assert_rows_equal(store.read(fact_table), built.read(fact_table))


def test_reports_read_from_stored_facts(built, config):
    warehouse_catalog = {
        name: built.contents(table) for name, table in MODEL_TABLES.items()
    }
    store = Store(built.spark, seed=warehouse_catalog)
    coverage_df = reports.mart_coverage(
        Models(store, config, SETTINGS).on_stored_facts(store)
    )
    assert collect_sorted_rows(coverage_df.select("fact_rows", "mart_rows")) == [
        (300, 300)
    ]


def test_writes_one_file_per_small_week_with_many_shuffle_partitions(spark, sample):
    shuffle_conf = {"spark.sql.shuffle.partitions": "40"}
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    models = create_history_models(spark, sample)
    with configured(spark, shuffle_conf | no_coalesce_conf):
        stored_df = warehouse.build_model(
            models, models.source, "fact_daily_attendance"
        )
    assert_rows_equal(stored_df, models.fact_daily_attendance)
    assert (
        len(stored_df.inputFiles())
        == stored_df.selectExpr(tables.ATTENDANCE_WEEK_SQL).distinct().count()
    )


def test_merge_with_different_salt_raises_config_error(built, config):
    with pytest.raises(ConfigError, match="another salt"):
        warehouse.build(
            Models(built, config, replace(SETTINGS, salt="another-pinch")), built
        )
    assert StoredModels(built)["fact_enrollment"].count() == 30


def test_warehouse_stores_no_salt_or_pii(built):
    markers = Path(built.root.removeprefix("file:"), "published").glob("*.json")
    stored_text = str(contents(built)) + "".join(
        marker.read_text() for marker in markers
    )
    for sensitive_value in (SETTINGS.salt, "North-1", "Given1"):
        assert sensitive_value not in stored_text


def test_salt_rotation_purges_old_tokens_without_logging_salts(
    spark, built, config, tmp_path
):
    source_catalog = {
        name: entry
        for name, entry in built.catalog().items()
        if name not in MODEL_TABLES
    }
    store = Store(spark, str(tmp_path / "store"), source_catalog)
    rotated_settings = replace(SETTINGS, salt="another-pinch")
    with event_log(spark, tmp_path / "events"):
        warehouse.build(Models(store, config, SETTINGS), store, full_refresh=True)
        tokenised_dfs = [
            store.read(MODEL_TABLES[name]) for name in suites.STUDENT_LEVEL_MODELS
        ]
        old_tokens = {row[0] for df in tokenised_dfs for row in df.collect()}
        audit_df, unexpired = warehouse.rotate_salt(
            Models(store, config, rotated_settings), store
        )
    assert not unexpired and audit_df.filter("old_key_count = 0").count() == 4
    stored_text = read_store_text(store)
    assert len(old_tokens) == 390 and not any(
        token in stored_text for token in old_tokens
    )
    log_text = "".join(file.read_text() for file in (tmp_path / "events").glob("[!.]*"))
    assert "md5(" in log_text
    for salt in (SETTINGS.salt, rotated_settings.salt):
        assert (
            salt not in log_text + stored_text
            and salt.encode().hex() not in log_text.lower()
        )


def test_erasure_removes_student_from_all_store_files(spark, store, config):
    records = builders.build_school_records("North", 5)
    roster = records[builders.STUDENTS_FILE]
    # Add two more records for the same student: one with no ID and one that fails parsing.
    roster += [roster[1] | {"student_id": ""}, roster[1] | {"birth_date": "never"}]
    deliveries = {
        1: builders.build_valid_delivery(students=4),
        2: builders.build_delivery(records),
    }
    flow.run_pipeline(store, config, SETTINGS, builders.inbox(spark, deliveries))
    token = md5(f"{SETTINGS.salt}|student|North-1".encode()).hexdigest()
    identifiers = ["North-1", "North1", "Given1", token]
    assert all(identifier in read_store_text(store) for identifier in identifiers)

    audit_df, unexpired = erasure.erase(store, config, SETTINGS, " north-1\xa0")
    assert not unexpired and not any(
        identifier in read_store_text(store) for identifier in identifiers
    )
    deleted_counts_df = audit_df.selectExpr(
        "table_name", "rows_before - rows_after AS n"
    ).filter("n != 0")
    assert dict(collect_sorted_rows(deleted_counts_df)) == {
        **{"staged_students": 3, "staged_enrollments": 2, "staged_assessments": 2},
        **{"staged_attendance": 20, "rejected_records": 2, "rule_failures": 1},
        **{"dim_student": 1, "fact_enrollment": 1, "fact_assessment": 1},
        "fact_daily_attendance": 10,
    }
    rerun_audit_df = erasure.erase(store, config, SETTINGS, "North-1").evidence
    assert (
        rerun_audit_df.filter("rows_before = rows_after AND traces_left = 0").count()
        == 21
    )


def test_invalidated_facts_are_retained_until_full_refresh(
    staged_store, config, tmp_path
):
    def build_and_count_rows(**kwargs) -> dict[str, int]:
        warehouse.build(Models(staged_store, config, SETTINGS), staged_store, **kwargs)
        return dict(
            collect_sorted_rows(warehouse.get_row_counts(staged_store).drop("layer"))
        )

    validate(staged_store, config)
    build_and_count_rows()
    strict_config = builders.edit_and_load_config(
        tmp_path, "rules", "blocking = false", "blocking = true"
    )
    validate(staged_store, strict_config)
    merged_counts = build_and_count_rows()
    assert (merged_counts["dim_student"], merged_counts["fact_enrollment"]) == (10, 30)
    assert suites.find_orphan_facts(StoredModels(staged_store)).count() == 20 + 200 + 20
    assert build_and_count_rows(full_refresh=True)["fact_enrollment"] == 10


def test_queries_metrics_by_name(built, config):
    def query(*names, by=()):
        return metrics.query_metrics(StoredModels(built), config.metrics, names, by)

    assert_rows_equal(query("attendance_rate", "attended_days"), [(0.96, 288.0)])
    assert_rows_equal(
        query("enrolled_student_count", by=["school_year"]), [("2025-2026", 30)]
    )
    assert_rows_equal(
        query("chronic_absenteeism_rate", by=["grade_level"]), [("04", 0.2)]
    )
    assert_rows_equal(
        query("data_quality_pass_rate", by=["job_name"]), [("north_office", 35 / 36)]
    )


@pytest.mark.parametrize(
    ("names", "by"),
    [
        (["happiness"], []),
        ([], []),
        (["attendance_rate"], ["student_key"]),
        (["attendance_rate", "warning_count"], []),
    ],
)
def test_invalid_metric_request_raises_before_reading_tables(config, names, by):
    with pytest.raises(RequestError):
        metrics.query_metrics({}, config.metrics, names, by)


def test_failed_assertions_return_violating_rows(spark, awkward):
    models = create_history_models(spark, awkward)
    assertions_by_suite = {
        "null": suites.NOT_NULL,
        "link": suites.RELATIONSHIPS,
        "range": suites.VALUE_RANGES,
    }
    failures = (
        evaluate(assertions_by_suite, models).filter("violation_count > 0").collect()
    )
    assert {row.suite for row in failures} >= {"null", "range"}
    for row in failures:
        [assertion] = [
            a for a in assertions_by_suite[row.suite] if (a.table, a.label) == row[1:3]
        ]
        assert assertion.violations(models).count() == row.violation_count
