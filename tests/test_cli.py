"""End-to-end CLI tests, from delivery folders on disk to served metrics."""

from pathlib import Path

import pytest

from rollbook.cli import SALT_ENV_VAR, main
from rollbook.config.expected import ExpectedFigures, HeadlineMetrics
from rollbook.plans.models import StoredModels
from rollbook.queries.workspace import create_history_store
from rollbook.storage.store import Store
from rollbook.storage.tables import LOAD_RUNS, SOURCE_FILES
from tests.support import builders
from tests.support.builders import ATTENDANCE_FILE, build_valid_delivery, write_delivery
from tests.support.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def inbox(tmp_path) -> str:
    write_delivery(tmp_path / "inbox" / "north" / "march", build_valid_delivery())
    return str(tmp_path / "inbox")


@pytest.fixture
def rollbook(store, monkeypatch):
    # Dummy salt, used only for testing.
    monkeypatch.setenv(SALT_ENV_VAR, "pinch-of-salt")
    return lambda *args: main([*args, "--store", store.root])


def test_subcommands_run_pipeline_end_to_end(
    spark, rollbook, inbox, tmp_path, monkeypatch, capsys
):
    expected = ExpectedFigures(
        True, "2025-2026", 10, HeadlineMetrics(5, 5, 5, 0.96, 0.2, 1.0)
    )
    (tmp_path / "expected.json").write_text(expected.to_json())
    assert rollbook("ingest", "--inbox", inbox) == 0
    assert rollbook("stage") == 0
    assert rollbook("load", "--inbox", inbox) == 1
    assert rollbook("validate") == 0
    assert rollbook("build", "--as-of", "2026-06-01") == 0
    assert rollbook("rotate-salt") == 1
    assert "0 of 4 have old_key_count = 0" in capsys.readouterr().out
    monkeypatch.setenv(SALT_ENV_VAR, "another-pinch")
    # Directories written by earlier commands retain the old tokens until explicitly expired.
    assert rollbook("rotate-salt") == 1
    *unexpired_lines, summary = capsys.readouterr().out.splitlines()
    assert (
        summary == "4 of 4 have old_key_count = 0"
        and "still to expire" in unexpired_lines[0]
    )
    assert rollbook("verify", "--expected", str(tmp_path / "expected.json")) == 0
    output_path = str(tmp_path / "rate")
    assert (
        rollbook(
            "metric", "attendance_rate", "--by", "grade_level", "--output", output_path
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(output_path), [("04", 0.96)])
    assert rollbook("compact") == 0
    assert rollbook("audit") == 0
    assert rollbook("report", "row-totals", "--output", f"{output_path}-rows") == 0
    totals_df = spark.read.parquet(f"{output_path}-rows").drop("run_id")
    assert_rows_equal(totals_df, [("north", 4, 65, 65, 0, 0.0)])
    assert rollbook("resolve") == 0


def test_report_prints_all_rows_in_order(spark, store, rollbook, sample, capsys):
    with Store(
        spark, store.root, create_history_store(spark, sample).catalog()
    ).batch():
        pass
    assert rollbook("report", "row-totals") == 0
    header, *lines = capsys.readouterr().out.splitlines()
    runs = collect_sorted_rows(store.read(LOAD_RUNS).select("run_id"))
    assert [(int(line.split(",")[0]),) for line in lines] == runs and len(runs) > 50


def test_stream_ingests_all_available_files(spark, store, rollbook, tmp_path):
    arrivals_path = str(tmp_path / "arrivals")
    builders.inbox(spark, {1: build_valid_delivery()}).write.parquet(arrivals_path)
    assert rollbook("stream", "intake", "--arrivals", arrivals_path) == 0
    assert (
        collect_sorted_rows(store.read(SOURCE_FILES).select("status"))
        == [("loaded",)] * 4
    )


def test_check_config_does_not_require_store(tmp_path):
    assert main(["check-config"]) == 0
    (tmp_path / "privacy.toml").write_text("min_group_size = 10")
    assert main(["check-config", "--config", str(tmp_path)]) == 2


def test_metric_docs_match_config(capsys):
    assert main(["catalog"]) == 0
    assert (
        capsys.readouterr().out
        == (Path(__file__).parents[1] / "docs/metrics.md").read_text()
    )


def test_invalid_delivery_fails_run_and_is_excluded_from_marts(
    store, rollbook, inbox, tmp_path
):
    records = builders.build_school_records("South", 5)
    records[ATTENDANCE_FILE][0]["minutes_attended"] = 421
    write_delivery(
        tmp_path / "inbox" / "south" / "march", builders.build_delivery(records)
    )

    def run_and_read_mart() -> tuple[int, list[tuple]]:
        exit_code = rollbook("run", "--inbox", inbox, "--as-of", "2026-06-01")
        return exit_code, collect_sorted_rows(
            StoredModels(store)["mart_attendance_summary"]
        )

    exit_code, [mart_row] = run_and_read_mart()
    assert (exit_code, mart_row[4:6]) == (1, (5, 50))
    assert run_and_read_mart() == (0, [mart_row])


def test_invalid_requests_print_error_messages(rollbook, inbox, monkeypatch, capsys):
    monkeypatch.delenv(SALT_ENV_VAR)
    error_cases = {
        "salt is required": ["build"],
        "run 7 is unknown": ["validate", "--run", "7"],
        "unknown or disabled": ["ingest", "--inbox", inbox, "--source", "nobody"],
        "not been built": ["metric", "attendance_rate"],
    }
    for expected_message, args in error_cases.items():
        assert rollbook(*args) == 2
        assert expected_message in capsys.readouterr().err
