"""Check physical plans for scalability problems that small datasets would not reveal."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from rollbook.jobs.validation import load_staged_runs
from rollbook.operators.quarantine import build_rule_definitions
from rollbook.operators.validation import build_failure_log, find_failures
from rollbook.queries import audits, models, sql, staging
from rollbook.queries.workspace import create_history_models, create_history_store
from rollbook.storage.scratch import Scratch
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.sessions import configured


@pytest.fixture
def large(spark):
    """Yield a session with automatic broadcast joins disabled to simulate large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark


@pytest.fixture
def touchy(large):
    """Yield the ``large`` session with the AQE skew threshold lowered to a few kilobytes."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        # Skewed partitions must be split even when AQE may not add an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(large, settings):
        yield large


def explain_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_column_scans(column: str, plan: str) -> int:
    return len(re.findall(rf"ReadSchema: .*\b{column}:", plan))


def assert_only_equi_joins(plan: str, bounded: str = "nothing") -> None:
    """Assert that all joins are equi-joins and every broadcast includes the column ``bounded``."""
    assert not re.search("NestedLoop|CartesianProduct", plan)
    assert all(
        bounded in exchange
        for exchange in re.findall(r"\) BroadcastExchange\nInput .*", plan)
    )


def count_shuffled_rows(node, column: str) -> int:
    """Count the rows written by an executed plan's shuffles that include ``column``."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan(), column)
    if name.endswith("QueryStage"):
        return count_shuffled_rows(node.plan(), column)
    children = node.children()
    child_row_count = sum(
        count_shuffled_rows(children.apply(n), column) for n in range(children.size())
    )
    if name == "Exchange" and column in node.output().toString():
        return child_row_count + node.metrics().apply("shuffleRecordsWritten").value()
    return child_row_count


@pytest.mark.parametrize(
    "query", [audits.attendance_completeness, audits.attendance_mart_coverage]
)
def test_period_joins_are_equi_joins(large, sample, query):
    assert_only_equi_joins(
        explain_plan(query(large, sample)), bounded="[2]: [academic_year"
    )


def test_older_versions_are_dropped_before_shuffle(large, sample):
    plan = explain_plan(create_history_models(large, sample).fact_daily_attendance)
    assert "row_number(), 1, Partial" in plan


def test_rules_scan_payloads_once_without_shuffling_them(large, sample, config):
    plan = explain_plan(
        find_failures(
            load_staged_runs(create_history_store(large, sample), config), config.rules
        )
    )
    assert_only_equi_joins(plan, bounded="_bits")
    assert count_column_scans("raw_payload", plan) == len(config.feeds)
    assert not re.search(r"\) Exchange\nInput .*raw_payload", plan)
    assert "SinglePartition" not in plan


def test_failure_log_shuffles_no_more_payloads_than_it_logs(large, sample, config):
    staged = load_staged_runs(create_history_store(large, sample), config)
    with Scratch(large) as scratch:
        failures = scratch.keep(find_failures(staged, config.rules))
        failure_log = build_failure_log(
            failures, staged.datasets, build_rule_definitions(large, config.rules)
        )
        logged_count = len(failure_log.collect())
    shuffled_count = count_shuffled_rows(
        failure_log._jdf.queryExecution().executedPlan(), "raw_payload"
    )
    assert (
        0 < shuffled_count <= logged_count < staged.datasets["attendance"].count() / 2
    )


@pytest.mark.parametrize(
    "query", [staging.parse_students_csv, staging.parse_attendance_jsonl]
)
def test_text_files_are_parsed_in_one_scan_without_python_udfs(large, sample, query):
    plan = explain_plan(query(large, sample))
    assert not re.search("Python|Arrow", plan)
    assert count_column_scans("content", plan) == 1


def test_quality_gate_shuffles_staged_rows_once(large, sample):
    plan = explain_plan(create_history_models(large, sample).trusted("attendance"))
    assert len(re.findall(r"\) Exchange\nInput .*minutes_attended", plan)) == 1


def test_attendance_marts_shuffle_records_once_after_quality_gate(large, sample):
    plan = explain_plan(create_history_models(large, sample).mart_chronic_absenteeism)
    gate_shuffle, mart_shuffle = re.findall(
        r"\) Exchange\nInput (.*minutes_attended.*)\nArguments: (.*)", plan
    )
    assert "block" in gate_shuffle[1] and re.match(
        r"hashpartitioning\(student_id#\d+, school_id", mart_shuffle[1]
    )
    assert "_key" not in mart_shuffle[0]


@pytest.mark.parametrize("query", [models.trusted_rows, audits.trust_funnel])
def test_quality_gate_matches_reference_sql_without_auto_broadcast(
    large, awkward, query
):
    assert_rows_equal(
        query(large, awkward), run_sql(awkward, sql.load_statement(query.__name__))
    )


@pytest.mark.parametrize("code", ["ATT-001", "ATT-003", "ATT-005"])
def test_rules_use_skew_joins_for_placeholder_student_id(touchy, config, code):
    skewed_df = touchy.range(0, 40_000, numPartitions=8).selectExpr(
        "nullif(id DIV 39000, -1) AS run_id",
        "run_id AS source_file_id",
        "id AS source_row_number",
        "nullif(if(id % 50 = 0, string(id), 'UNKNOWN'), '') AS student_id",
        "try_add(DATE '2025-09-01', int(run_id)) AS instructional_date",
        "instructional_date AS entry_date",
        "instructional_date AS exit_date",
    )
    known_students = skewed_df.filter("student_id != 'UNKNOWN'")
    failures = config.rule(code).check.failing(
        skewed_df, {"students": known_students, "enrollments": known_students}
    )
    assert len(failures.collect()) > 39_000
    final_plan = explain_plan(failures).partition("== Initial Plan ==")[0]
    shuffle_join_count = final_plan.count("Join") - final_plan.count(
        "BroadcastHashJoin"
    )
    assert shuffle_join_count == final_plan.count("Join(skew=true)") > 0
