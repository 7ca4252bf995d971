"""Test broadcast, sort and shuffle behaviour using physical plans and the Spark event log."""

import json
import re
from contextlib import contextmanager

import pytest

from rollbook.jobs.validation import load_staged_runs
from rollbook.jobs.warehouse import prepare_attendance_fact
from rollbook.operators import assertions, quarantine, validation
from rollbook.operators.sieve import prefiltered_join
from rollbook.operators.trust import TrustedRowFilter
from rollbook.plans import suites
from rollbook.plans.models import FACTS, MODEL_TABLES, StoredModels
from rollbook.queries import flows, governance, models, workspace
from rollbook.sources.folders import RawZone
from rollbook.storage.tables import Table
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import configured, event_log


def flatten_plan(plan: dict) -> list[dict]:
    return [plan, *(node for child in plan["children"] for node in flatten_plan(child))]


class ShuffleProfile:
    """Collect initial physical plan nodes and total shuffle bytes written from Spark events."""

    def __init__(self):
        self.steps, self.shuffled = [], 0

    def note(self, event: dict) -> None:
        if event["Event"].endswith("SQLExecutionStart"):
            self.steps += [
                node["simpleString"] for node in flatten_plan(event["sparkPlanInfo"])
            ]
        if metrics := event.get("Task Metrics"):
            self.shuffled += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]

    def like(self, pattern: str) -> list[str]:
        assert self.steps
        return [node for node in self.steps if re.match(pattern, node)]


@pytest.fixture
def watching(spark, tmp_path):
    @contextmanager
    def capture_profile():
        profile = ShuffleProfile()
        log_dir = tmp_path / "events"
        with event_log(spark, log_dir):
            yield profile
        for path in log_dir.glob("events*"):
            for line in path.read_text().splitlines():
                profile.note(json.loads(line))

    return capture_profile


@pytest.fixture
def unbroadcast(spark):
    """Disable automatic broadcast joins so that Spark plans as it would for large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_attendance_write_shuffles_once_after_trust_filter(spark, awkward, watching):
    with watching() as profile:
        stored_df = models.fact_daily_attendance(spark, awkward)
    assert len(profile.like("Exchange rangepartitioning")) == 1
    assert not profile.like(r"Exchange .*(student_id|REBALANCE)|Sort \[part#")
    assert all(".zstd." in path for path in stored_df.inputFiles())


def test_large_upsert_shuffles_less_than_total_key_size(
    spark, store, watching, monkeypatch
):
    def build_notes(start_id: int, text: str):
        ids_df = spark.range(start_id, start_id + 50_000)
        return ids_df.selectExpr("id", "md5(string(id)) AS key", f"'{text}' AS text")

    monkeypatch.setattr("rollbook.storage.batch._BROADCAST_KEYS", 0)
    table = Table("notes", ("key",), partition="id % 2")
    store.replace(table, build_notes(0, "old"))
    no_auto_broadcast = configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_auto_broadcast, watching() as profile, store.batch() as batch:
        batch.upsert(table, build_notes(49_900, "new"))
    counts = dict(store.read(table).groupBy("text").count().collect())
    assert counts == {"old": 49_900, "new": 50_000}
    assert 0 < profile.shuffled < 100_000 * 32


def test_incremental_refresh_report_does_not_sort_keys(spark, awkward, watching):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_df = flows.refresh_facts_incrementally(spark, awkward)
        with watching() as profile:
            assert changes_df.collect()
    assert not profile.like("Sort .*daily_attendance_key")


def test_salt_rotation_prefilters_old_tokens_by_hash(spark, awkward, watching):
    with watching() as profile:
        flows.rotate_token_salt(spark, awkward)
    assert profile.like(r"Exchange hashpartitioning\(_hash")
    assert not profile.like(r"BroadcastHashJoin \[own_key")


def test_attendance_enrollment_join_avoids_sort_merge(spark, awkward, watching):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lineage_df = governance.trace_mart_lineage(spark, awkward)
        with watching() as profile:
            assert lineage_df.collect()
    assert not profile.like(r"SortMergeJoin \[student_key")


@pytest.mark.parametrize("code", ["ATT-001", "ATT-003"])
def test_rules_do_not_broadcast_students_or_enrollments(
    staged_store, config, watching, code
):
    datasets = load_staged_runs(staged_store, config).datasets
    with watching() as profile:
        assert (
            not config.rule(code)
            .check.failing(datasets["attendance"], datasets)
            .collect()
        )
    assert not profile.like(r"BroadcastHashJoin \[(?!\(xxhash64).*student_id")


def test_raw_upload_limits_arrow_batch_size(spark, tmp_path):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    files_df = spark.range(1).selectExpr(
        "id AS inbox_file_id",
        "'a/b' AS object_path",
        "binary('text') AS content",
        "sha2('text', 256) AS sha256_checksum",
        "false AS contested",
    )
    assert RawZone(spark, str(tmp_path)).upload(files_df).collect() == [(0, None)]
    assert spark.conf.get(conf_key) == str(6 << 20)


def test_trust_filter_avoids_shuffled_hash_join(
    spark, awkward, watching, unbroadcast, monkeypatch
):
    history = workspace.create_history_models(spark, awkward)
    expected = collect_sorted_rows(history.fact_daily_attendance)
    with watching() as profile:
        assert (
            collect_sorted_rows(
                prepare_attendance_fact(history.staged("attendance"), history)
            )
            == expected
        )
    assert not profile.like("ShuffledHashJoin")

    monkeypatch.setattr("rollbook.operators.trust._BROADCAST_LOOKUPS", 0)
    monkeypatch.setattr(
        "rollbook.plans.versions._ROWS_PER_TASK", len(expected) // 20 + 1
    )
    assert (
        collect_sorted_rows(
            prepare_attendance_fact(history.staged("attendance"), history)
        )
        == expected
    )


def test_prefiltered_join_shuffles_only_candidate_rows(spark, watching, monkeypatch):
    monkeypatch.setattr("rollbook.operators.sieve._WORDS", 4)
    df = spark.range(50_000).selectExpr(
        "id", "id % 100 AS owner", "md5(string(id)) AS payload"
    )
    excluded_df = df.filter("owner = 7").select("id", "owner")
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), watching() as profile:
        remaining_rows = prefiltered_join(
            df, excluded_df, ["id"], "left_anti", by=["owner"]
        ).collect()
    assert sorted(row.id for row in remaining_rows) == [
        n for n in range(50_000) if n % 100 != 7
    ]
    assert profile.shuffled < 5_000 * 32


def test_payload_join_does_not_broadcast_failures(spark, config, watching):
    keys_df = spark.range(100).selectExpr(
        *(f"id AS {name}" for name in validation.ROW_KEY)
    )
    attendance_df = keys_df.selectExpr("*", "string(run_id) AS raw_payload")
    failures_df = keys_df.filter("run_id < 3").selectExpr(
        "*",
        "string(NULL) AS raw_payload",
        "'attendance' AS target",
        "'ATT-001' AS rule_code",
    )
    definitions_df = quarantine.build_rule_definitions(spark, config.rules)
    log_df = validation.build_failure_log(
        failures_df, {"attendance": attendance_df}, definitions_df
    )
    with watching() as profile:
        assert collect_sorted_rows(log_df.select("run_id", "raw_payload")) == [
            (0, "0"),
            (1, "1"),
            (2, "2"),
        ]
    assert not profile.like(r"BroadcastHashJoin \[(?!\(xxhash64).*staging_row_id")


def test_orphan_check_does_not_shuffle_facts(spark, store, watching, unbroadcast):
    facts_df = spark.range(20_000).selectExpr(
        "string(id DIV 100) AS student_key",
        "date'2025-09-01' AS instructional_date",
        "CASE id WHEN 5 THEN 'closed' WHEN 6 THEN NULL ELSE '0' END AS school_key",
        "1L AS source_file_id",
        "id AS source_row_number",
    )
    with store.batch() as batch:
        for fact in FACTS:
            key_expr = f"md5(string(source_row_number)) AS {fact.key[0]}"
            batch.replace(fact, facts_df.selectExpr("*", key_expr))
        for dimension, row_count in {"student": 199, "school": 1}.items():
            keys_df = spark.range(row_count).selectExpr(
                f"string(id) AS {dimension}_key"
            )
            batch.replace(MODEL_TABLES[f"dim_{dimension}"], keys_df)
    with watching() as profile:
        orphans = suites.find_orphan_facts(StoredModels(store)).collect()
    expected = [("closed", 5), *(("199", n) for n in range(19_900, 20_000))] * len(
        FACTS
    )
    assert sorted((row.orphan_key, row.source_row_number) for row in orphans) == sorted(
        expected
    )
    assert profile.shuffled < 20_000 * 32


def test_uniqueness_check_prefilters_stored_keys_by_hash(spark, watching):
    keys_df = spark.range(50_000).selectExpr(
        "if(id < 4, NULL, md5(string(id % 49990))) AS key"
    )
    suite = {"keys": [assertions.UniqueConstraint("notes", ("key",))]}
    results_df = assertions.evaluate(suite, {"notes": keys_df}, stored=True)
    with watching() as profile:
        counts = collect_sorted_rows(
            results_df.select("row_count", "checked_count", "violation_count")
        )
    assert counts == [(50_000, 49_996, 6)]
    assert profile.shuffled < 50_000 * 16


def test_quarantine_filter_shuffles_only_quarantined_rows(spark, watching, unbroadcast):
    df = spark.range(-64, 50_000).selectExpr(
        "1L AS source_file_id",
        "nullif(id, 9) AS source_row_number",
        "md5(string(id)) AS text",
    )
    quarantine_df = spark.range(-1, 1).selectExpr(
        "1L AS source_file_id", "id AS block", "shiftleft(1L, 63) | 1 AS held_rows"
    )
    with watching() as profile:
        remaining_rows = (
            TrustedRowFilter(None, None, quarantine_df).not_quarantined(df).collect()
        )
    expected = [n for n in range(-64, 50_000) if n not in (-64, -1, 0, 9, 63)]
    assert sorted(row.source_row_number for row in remaining_rows) == expected
    assert profile.shuffled < 50_000


def test_attendance_enrollment_join_shuffles_less_than_total_key_size(
    spark, empty, store, watching
):
    attendance_df = spark.range(20_000).selectExpr(
        *(
            f"md5('{name}' || id) AS {name}_key"
            for name in ("student", "district", "school")
        ),
        "date'2025-09-01' AS instructional_date",
        "int(id) AS minutes_attended",
        "timestamp'2025-09-02' AS ingested_at",
    )
    enrollments_df = attendance_df.filter("minutes_attended = 7").selectExpr(
        *attendance_df.columns[:3],
        "'2025-2026' AS school_year",
        "'K' AS grade_level",
        "instructional_date AS entry_date",
        "date(NULL) AS exit_date",
    )
    stored_models = workspace.create_history_models(spark, empty).on_stored_facts(store)
    patched_models = stored_models.using(
        fact_daily_attendance=attendance_df, enrollment_periods=enrollments_df
    )
    with watching() as profile:
        actual = collect_sorted_rows(
            patched_models.student_attendance.select(
                *attendance_df.columns[:3], "days", "minutes"
            )
        )
    assert actual == [(*enrollments_df.first()[:3], 1, 7)]
    assert profile.shuffled < 20_000 * 3 * 32
