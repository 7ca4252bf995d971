"""Ingestion tests: files are deduplicated by content, stored unchanged and audited per attempt."""

from hashlib import sha256
from pathlib import Path

import pytest
from pyspark import TaskContext

from rollbook.errors import RequestError
from rollbook.jobs import maintenance, recovery
from rollbook.jobs.intake import ingest
from rollbook.sources.folders import RawZone, read_deliveries
from rollbook.storage import tables
from tests.support import builders
from tests.support.builders import (
    ATTENDANCE_FILE,
    ENROLLMENTS_FILE,
    MANIFEST_FILE,
    STUDENTS_FILE,
    build_valid_delivery,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def land(spark, store, config):
    return lambda deliveries, **kwargs: ingest(
        store, config, builders.inbox(spark, deliveries), **kwargs
    )


def read_raw_files(store) -> dict[str, bytes]:
    raw_dir = Path(store.root.removeprefix("file:"), "raw")
    return {
        str(f.relative_to(raw_dir)): f.read_bytes()
        for f in raw_dir.rglob("*")
        if f.is_file()
    }


def get_run_totals(report) -> list[tuple]:
    return collect_sorted_rows(
        report.runs.select("status", "uploaded_files", "skipped_files", "failed_files")
    )


def test_ingest_preserves_content_and_skips_duplicates(store, land):
    files = build_valid_delivery()
    assert get_run_totals(land({1: files})) == [("completed", 4, 0, 0)]
    raw_files = read_raw_files(store)
    assert (
        raw_files[f"simulated_sis/2025-2026/2026-03-02/1/{STUDENTS_FILE}"]
        == files[STUDENTS_FILE]
    )
    assert collect_sorted_rows(
        store.read(tables.SOURCE_FILES).select("object_path")
    ) == collect_sorted_rows(zip(raw_files))

    assert get_run_totals(land({1: files, 2: files})) == [("completed", 0, 4, 0)] * 2
    assert read_raw_files(store) == raw_files
    assert store.read(tables.SOURCE_SYSTEMS).count() == 3
    assert store.read(tables.RUN_ATTEMPTS).count() == 3
    runs = store.read(tables.LOAD_RUNS).select("run_id", "records_loaded")
    assert collect_sorted_rows(runs) == [(1, 4), (2, 0)]


def test_changed_content_with_same_file_name_creates_new_version(store, land):
    files = build_valid_delivery()
    land({1: files})
    changed_files = files | {STUDENTS_FILE: files[STUDENTS_FILE] + b"\n"}
    assert get_run_totals(land({2: changed_files})) == [("completed", 1, 3, 0)]
    assert sum(path.endswith(STUDENTS_FILE) for path in read_raw_files(store)) == 2


def test_unreadable_file_fails_run_without_rolling_back_other_files(store, land):
    report = land({1: build_valid_delivery() | {ENROLLMENTS_FILE: None}})
    assert get_run_totals(report) == [("failed", 3, 0, 1)]
    assert ENROLLMENTS_FILE in report.runs.first().error_message
    assert len(read_raw_files(store)) == 3


def test_invalid_manifest_uploads_no_files(store, land):
    assert get_run_totals(
        land({1: build_valid_delivery() | {MANIFEST_FILE: b"{}"}})
    ) == [("failed", 0, 0, 1)]
    assert read_raw_files(store) == {}


def test_source_filter_limits_ingested_files(store, land):
    with pytest.raises(RequestError):
        land({1: build_valid_delivery()}, source="nobody")
    land({1: build_valid_delivery()}, source="simulated_sis")
    assert {Path(path).name for path in read_raw_files(store)} == {
        STUDENTS_FILE,
        ENROLLMENTS_FILE,
    }


def test_file_matching_multiple_feeds_fails_job(spark, store, tmp_path):
    config = builders.edit_and_load_config(tmp_path, "feeds", ENROLLMENTS_FILE, "*.csv")
    with pytest.raises(Exception, match="students.csv matches more than one feed"):
        ingest(store, config, builders.inbox(spark, {1: build_valid_delivery()}))
    assert read_raw_files(store) == {}


def test_manifest_path_traversal_cannot_escape_raw_zone(store, land):
    # Simulate a path traversal attack through the school year.
    manifest = builders.VALID_MANIFEST.replace(b"2025-2026", b"../.-/../")
    land({1: build_valid_delivery() | {MANIFEST_FILE: manifest}})
    assert [path.startswith("simulated_") for path in read_raw_files(store)] == [
        True
    ] * 4


def test_audit_tables_retain_failed_attempts(spark, store, config):
    inbox = builders.inbox(spark, {1: build_valid_delivery()})
    recovery.simulate_intake_recovery(store, config, inbox, ATTENDANCE_FILE)
    attempts = store.read(tables.FILE_ATTEMPTS).filter(
        f"file_name = '{ATTENDANCE_FILE}'"
    )
    sorted_attempts = attempts.orderBy("attempted_at").collect()
    assert [row.outcome for row in sorted_attempts] == ["failed", "loaded"]
    runs = store.read(tables.RUN_ATTEMPTS)
    assert collect_sorted_rows(runs.select("status")) == [("completed",), ("failed",)]
    assert (
        collect_sorted_rows(store.read(tables.SOURCE_FILES).select("status"))
        == [("loaded",)] * 4
    )


def test_task_retry_after_upload_does_not_duplicate_files(store, land):
    def put_then_fail_first_attempt(client, *args) -> None:
        client.put(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    report = land(
        {1: build_valid_delivery()},
        raw=RawZone(store.spark, store.root, put_then_fail_first_attempt),
    )
    assert get_run_totals(report) == [("completed", 4, 0, 0)]
    assert len(read_raw_files(store)) == 4


def test_falls_back_to_duplicate_file_when_first_upload_fails(store, land):
    def put_unless_first_run(client, paths, *args) -> None:
        if "/1/" in paths[0]:
            raise OSError("this folder is read-only")
        client.put(paths, *args)

    raw_zone = RawZone(store.spark, store.root, put_unless_first_run)
    report = land(dict.fromkeys((1, 2, 3), build_valid_delivery()), raw=raw_zone)
    assert get_run_totals(report) == [
        ("completed", 0, 4, 0),
        ("completed", 4, 0, 0),
        ("failed", 0, 0, 4),
    ]
    assert len(read_raw_files(store)) == 4


def test_read_deliveries_includes_empty_files(spark, tmp_path):
    files = build_valid_delivery() | {ENROLLMENTS_FILE: b"", "_read me.txt": b"hello"}
    builders.write_delivery(tmp_path / "in box" / "north" / "march", files)
    inbox = read_deliveries(spark, str(tmp_path / "in box"), MANIFEST_FILE)
    expected = [
        (
            "north",
            name,
            sha256(content).hexdigest(),
            content if name == MANIFEST_FILE else None,
        )
        for name, content in files.items()
    ]
    actual = inbox.select("job_name", "file_name", "sha256_checksum", "content")
    assert collect_sorted_rows(actual) == sorted(expected)
    assert set(inbox.dtypes) > set(tables.INBOX_FILES.fields)
    with pytest.raises(RequestError):
        read_deliveries(spark, str(tmp_path / "absent"), MANIFEST_FILE)


def test_rewritten_file_does_not_overwrite_previous_version(
    spark, store, config, tmp_path
):
    original_files = build_valid_delivery()
    for files in (original_files, {STUDENTS_FILE: b"second version"}):
        builders.write_delivery(tmp_path / "inbox" / "north" / "march", files)
        ingest(
            store,
            config,
            read_deliveries(spark, str(tmp_path / "inbox"), MANIFEST_FILE),
        )
    rosters = {
        content
        for path, content in read_raw_files(store).items()
        if STUDENTS_FILE in path
    }
    assert rosters == {original_files[STUDENTS_FILE], b"second version"}


def test_audit_detects_modified_and_moved_objects(store, land):
    land({1: build_valid_delivery()})
    raw_dir = Path(store.root.removeprefix("file:"), "raw")
    enrollments_path, students_path = sorted(
        path for path in read_raw_files(store) if path.endswith(".csv")
    )
    # Simulate tampering by writing content that was never delivered.
    (raw_dir / students_path).write_bytes(b"tampered")
    (raw_dir / enrollments_path).rename(raw_dir / f"{enrollments_path}.old")
    findings = maintenance.audit_raw_area(store).select("status", "object_path")
    assert findings.filter("status = 'intact'").count() == 2
    assert collect_sorted_rows(findings)[2:] == [
        *[("lost", enrollments_path), ("lost", students_path)],
        *[("unrecorded", f"{enrollments_path}.old"), ("unrecorded", students_path)],
    ]
