"""Staging tests: every record is staged or quarantined, and each file is committed atomically."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from rollbook.errors import RequestError
from rollbook.jobs import flow, recovery, staging
from rollbook.jobs.intake import ingest
from rollbook.sources import records
from rollbook.sources.folders import RawZone
from rollbook.storage import tables
from tests.support import builders
from tests.support.builders import (
    ASSESSMENTS_FILE,
    ATTENDANCE_FILE,
    STUDENTS_FILE,
    RawCellXml,
    build_valid_delivery,
)
from tests.support.compare import collect_sorted_rows
from tests.support.mangled import generate_corrupted_inbox


@pytest.fixture
def landed(spark):
    return lambda files, run_id=1: staging.to_landed_files(
        builders.inbox(spark, {run_id: files})
    )


def get_staging_statuses(store) -> dict[str, str]:
    return dict(
        collect_sorted_rows(
            staging.get_file_outcomes(store).select("dataset", "status")
        )
    )


def test_quarantines_invalid_dates_and_stages_valid_records(store, config, landed):
    roster = builders.build_school_records("North", 100, days=1)[STUDENTS_FILE]
    for index in (0, 41, 99):
        roster[index]["birth_date"] = "2016-02-30"
    for _ in range(2):
        staging.stage(
            store, config.feeds, landed({STUDENTS_FILE: builders.build_csv(roster)})
        )

    assert collect_sorted_rows(
        staging.get_file_outcomes(store).select(*staging.ROW_COUNT_COLUMNS)
    ) == [(100, 97, 97, 3)]
    assert collect_sorted_rows(store.read(tables.SOURCE_FILES).select("row_count")) == [
        (100,)
    ]
    rules = store.read(tables.QUALITY_RULES).select("rule_id", "rule_code", "blocking")
    quarantined = store.read(tables.REJECTED_RECORDS).join(rules, "rule_id")
    assert collect_sorted_rows(
        quarantined.select("source_row_number", "rule_code", "severity", "blocking")
    ) == [
        (row_number, "source_contract_parse_error", "error", True)
        for row_number in (2, 43, 101)
    ]
    staged = store.read(tables.staged(config.feed("students")))
    assert staged.count() == 97
    row = staged.filter("source_row_number = 3").first()
    assert (row.run_id, row.source_schema_version, row.active) == (1, "1.0.0", True)
    assert json.loads(row.raw_payload) == {
        name: str(value) for name, value in roster[1].items()
    }


def test_row_numbers_are_consecutive_across_blocks(config, landed):
    attendance_records = builders.build_school_records(
        "North", 2 * records.RECORDS_PER_BLOCK + 1, days=1
    )[ATTENDANCE_FILE]
    files = landed({ATTENDANCE_FILE: builders.build_jsonl(attendance_records)})
    parsed = records.parse_files(files, config.feed("attendance"))
    expected = [
        (row_number, record["student_id"])
        for row_number, record in enumerate(attendance_records, start=1)
    ]
    assert (
        collect_sorted_rows(parsed.select("source_row_number", "fields.student_id"))
        == expected
    )


def test_parses_all_workbook_cell_types(config, landed):
    feed = config.feed("assessments")
    rich_text = "<r><t>Autumn </t></r><r><t>test</t></r><rPh><t>hint</t></rPh>"
    row = [
        RawCellXml(' t="str"><f>"A"&amp;1</f><v>A1</v>'),
        1001,
        "D",
        "S",
        "Y",
        RawCellXml(' t="s"><v>0</v>'),
    ]
    row += [
        None,
        RawCellXml(' s="2"><v>1.75</v>'),
        RawCellXml(' s="3"><v>7.00005</v>'),
        " low ",
        "beyond",
    ]
    content = builders.build_workbook(
        [feed.field_names, [], row], [rich_text], cover=True, settings='date1904="1"'
    )
    parsed = records.parse_files(landed({ASSESSMENTS_FILE: content}), feed)
    assert collect_sorted_rows(parsed.select("source_row_number", "fields.*")) == [
        (2, *[None] * 10),
        (3, "A1", "1001", "D", "S", "Y", "Autumn test", None)
        + (date(1904, 1, 2), Decimal("7.0001"), "low"),
    ]


def test_partially_staged_file_is_not_visible_after_crash(store, config, landed):
    recovery.simulate_staging_crash(store, config, landed(build_valid_delivery()))
    assert any("staged_enrollments" in folder for folder in store.retired_folders())
    summary = recovery.summarise_staged_files(store, config).select(
        "dataset", "loaded_rows", "reconciliation_rows"
    )
    assert collect_sorted_rows(summary) == [("students", 5, 1)]


def test_row_count_mismatch_fails_only_affected_file(store, config, landed):
    table = tables.staged(config.feed("students"))
    staging.stage(
        store,
        config.feeds,
        landed({STUDENTS_FILE: build_valid_delivery(students=7)[STUDENTS_FILE]}),
    )
    store.replace(tables.RECONCILIATIONS, store.read(tables.RECONCILIATIONS).limit(0))
    orphaned_rows = collect_sorted_rows(store.read(table))

    staging.stage(store, config.feeds, landed(build_valid_delivery(students=5)))
    assert get_staging_statuses(store) == {
        "students": "mismatched",
        **dict.fromkeys(["enrollments", "attendance", "assessments"], "matched"),
    }
    assert collect_sorted_rows(store.read(table)) == orphaned_rows


def test_rejected_file_is_retried_with_new_feed_version(
    store, config, landed, tmp_path
):
    files = landed(
        {STUDENTS_FILE: build_valid_delivery()[STUDENTS_FILE].replace(b"Given1", b"")}
    )
    staging.stage(store, config.feeds, files)
    assert get_staging_statuses(store) == {"students": "null_value"}

    builders.edit_and_load_config(
        tmp_path, "feeds", '"first_name",', '"first_name", nullable = true,'
    )
    relaxed_config = builders.edit_and_load_config(tmp_path, "feeds", "1.0.0", "1.1.0")
    staging.stage(store, relaxed_config.feeds, files)
    assert get_staging_statuses(store) == {"students": "matched"}


def test_stages_single_run_from_raw_zone(spark, store, config):
    deliveries = {1: build_valid_delivery("North"), 2: build_valid_delivery("South")}
    ingest(store, config, builders.inbox(spark, deliveries))
    with pytest.raises(RequestError):
        staging.stage_landed(store, config, run_id=3)
    staging.stage_landed(store, config, run_id=2)
    row_count_audit = staging.record_row_count_audit(store, config).select(
        "run_id", "expected_rows", "status"
    )
    assert collect_sorted_rows(row_count_audit) == [
        *[(1, None, "not_staged")] * 4,
        *[(2, 5, "matched")] * 3,
        (2, 50, "matched"),
    ]


def test_tampered_raw_file_fails_in_isolation_and_loads_after_restore(
    spark, store, config
):
    inbox = builders.inbox(
        spark, {1: build_valid_delivery("North"), 2: build_valid_delivery("South")}
    )
    ingest(store, config, inbox)
    [raw_file] = Path(store.root.removeprefix("file:"), "raw").rglob(
        f"1/{STUDENTS_FILE}"
    )
    original = raw_file.read_bytes()
    raw_file.write_bytes(original.replace(b"Given1", b"Forged"))
    outcomes = staging.stage_landed(store, config).select("status", "run_id", "dataset")
    assert collect_sorted_rows(outcomes)[7:] == [("unreadable", 1, "students")]
    assert collect_sorted_rows(flow.get_runs_pending_validation(store)) == [(2,)]

    raw_file.write_bytes(original)
    assert (
        collect_sorted_rows(staging.stage_landed(store, config).select("status"))
        == [("matched",)] * 8
    )
    assert store.read(tables.staged(config.feed("students"))).count() == 10


def test_backlog_is_committed_in_batches_of_complete_runs(spark, store, config):
    rosters = {
        run_id: {STUDENTS_FILE: build_valid_delivery(f"Office{run_id}")[STUDENTS_FILE]}
        for run_id in range(6)
    }
    files = staging.to_landed_files(builders.inbox(spark, rosters))
    staging.stage(store, config.feeds, files, files_per_commit=3)
    reconciliations = store.read(tables.RECONCILIATIONS)
    assert collect_sorted_rows(
        reconciliations.selectExpr("count(DISTINCT staged_at)", "sum(loaded_rows)")
    ) == [(2, 30)]


@pytest.mark.parametrize("dataset", ["students", "attendance"])
def test_chunked_parsing_matches_whole_file_parsing(spark, store, config, dataset):
    feed = config.feed(dataset)
    raw_zone = RawZone(spark, store.root, piece_bytes=97)
    corrupted_files = [
        row
        for row in generate_corrupted_inbox(seed=2)
        if row["file_name"] == feed.file_pattern
    ]
    deliveries = {
        n: {feed.file_pattern: row["content"]} for n, row in enumerate(corrupted_files)
    }
    files = staging.to_landed_files(builders.inbox(spark, deliveries)).selectExpr(
        "*",
        "run_id AS inbox_file_id",
        "string(run_id) AS object_path",
        "false AS contested",
    )
    assert raw_zone.upload(files).filter("upload_error IS NOT NULL").count() == 0

    def summarise_by_file(parsed) -> list[tuple]:
        rows_expr = expr("collect_list(struct(*)) FILTER (WHERE source_row_number > 0)")
        by_file = parsed.groupBy("source_file_id").agg(
            records.aggregate_file_structure(), rows_expr
        )
        return [
            (
                file_id,
                structure,
                structure == "ok" and sorted(map(drop_structure_field, rows)),
            )
            for file_id, structure, rows in sorted(by_file.collect())
        ]

    def drop_structure_field(record) -> tuple:
        return tuple(
            value for name, value in record.asDict().items() if name != "structure"
        )

    expected = summarise_by_file(records.parse_files(files, feed))
    assert (
        summarise_by_file(records.parse_landed(raw_zone, files.drop("content"), feed))
        == expected
    )
    assert len({structure for _, structure, _ in expected}) > 2
