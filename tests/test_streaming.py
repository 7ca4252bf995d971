"""Streaming tests: restarting after a crash gives the same results as an uninterrupted run."""

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.errors import StoreError
from rollbook.jobs import events, flow, recovery
from rollbook.queries import flows, sql, workspace
from rollbook.storage import tables
from rollbook.storage.store import Store
from rollbook.streaming import attendance, files
from rollbook.streaming.deliveries import FolderDeliveryJob
from tests.support import builders
from tests.support.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.support.sessions import configured


def crash_and_restart(make_job, store: Store, df):
    """Crash once before and once after publishing an uncheckpointed micro-batch, then recover."""

    def make_crashing_job(crash_batch_id: int, after_publish: bool):
        job = make_job(store)
        original_publish = job.publish

        def publish_with_crash(batch, batch_id: int) -> None:
            if batch_id != crash_batch_id or after_publish:
                original_publish(batch, batch_id)
            if batch_id == crash_batch_id:
                raise RuntimeError("power cut")

        job.publish = publish_with_crash
        return job

    # Spread rows across files so duplicates and versions arrive separately and out of order.
    input_path = f"{store.root}/arrivals"
    df.repartition(9, df.columns[0]).write.parquet(input_path)
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_crashing_job(1, after_publish=False).backfill(input_path)
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_crashing_job(1, after_publish=True).backfill(input_path)
    job = make_job(Store(store.spark, store.root))
    job.backfill(input_path)
    return job


@pytest.fixture
def marks(spark, awkward, config):
    return workspace.read_table(
        spark, awkward, tables.staged(config.feed("attendance"))
    )


@pytest.fixture
def deliveries(spark):
    """Return an inbox of twelve deliveries with only three distinct sets of file contents."""
    files_by_run = {
        run_id: builders.build_valid_delivery(f"Office{run_id % 3}")
        for run_id in range(12)
    }
    return builders.inbox(spark, files_by_run)


def test_daily_attendance_job_recovers_from_crash(spark, awkward, config, marks):
    def make_job(store: Store):
        return attendance.DailyAttendanceJob(store, config, workspace.DEMO_SETTINGS)

    store = crash_and_restart(
        make_job, workspace.create_history_store(spark, awkward), marks
    ).store
    assert store.progress(attendance.DailyAttendanceJob.name) >= 2
    for table, query_name in {
        attendance.FACT_TABLE: "fact_daily_attendance",
        attendance.SCHOOL_DAILY_ATTENDANCE: "stream_daily_attendance",
    }.items():
        assert_rows_equal(
            store.read(table), run_sql(awkward, sql.load_statement(query_name))
        )


def test_duplicate_marks_job_recovers_from_crash(store, awkward, config, marks):
    job = crash_and_restart(
        lambda store: attendance.DuplicateMarksJob(store, config), store, marks
    )
    expected = run_sql(awkward, sql.load_statement("stream_duplicate_attendance"))
    assert_rows_equal(job.store.read(attendance.DUPLICATE_MARKS), expected)


def test_attendance_validation_job_recovers_from_crash(spark, awkward, config, marks):
    store = workspace.create_history_store(
        spark, awkward, [*map(tables.staged, config.feeds)]
    )
    job = crash_and_restart(
        lambda store: attendance.AttendanceValidationJob(store, config), store, marks
    )
    expected_sql = f"""SELECT source_file_id, source_row_number, raw_payload
        FROM ({sql.load_statement("stream_attendance_rules")}) NATURAL JOIN staged_attendance"""
    quarantined = job.store.read(tables.REJECTED_RECORDS).select(
        *tables.SOURCE_ROW_KEY, "raw_payload"
    )
    assert_rows_equal(quarantined, run_sql(awkward, expected_sql))


def test_file_intake_job_recovers_from_crash(store, config, deliveries):
    job = crash_and_restart(
        lambda store: files.FileIntakeJob(store, config), store, deliveries
    )
    assert (
        collect_sorted_rows(job.contents().select("arrival_count", "landed"))
        == [(4, True)] * 12
    )
    audited_files = job.store.read(tables.SOURCE_FILES).select(
        "object_path", "sha256_checksum"
    )
    stored_files = (
        files.RawZone(store.spark, store.root).inventory().drop("source_system")
    )
    assert collect_sorted_rows(stored_files) == collect_sorted_rows(audited_files)
    assert audited_files.count() == 12


def test_file_staging_job_recovers_from_crash(store, config, deliveries):
    job = crash_and_restart(
        lambda store: files.FileStagingJob(store, config), store, deliveries
    )
    summary = recovery.summarise_staged_files(job.store, config).select(
        "loaded_rows", "reconciliation_rows"
    )
    assert collect_sorted_rows(summary) == [(5, 1)] * 36 + [(50, 1)] * 12


def test_folder_delivery_job_updates_marts_after_restart(
    spark, store, config, tmp_path, monkeypatch
):
    def process_inbox() -> FolderDeliveryJob:
        inbox = str(tmp_path / "inbox")
        job = FolderDeliveryJob(
            Store(spark, store.root), config, workspace.DEMO_SETTINGS, inbox
        )
        with configured(spark, {events.LOG_LEVEL_KEY: "ERROR"}):
            job.start(inbox).awaitTermination()
        return job

    builders.write_delivery(
        tmp_path / "inbox/north/1 of 2", builders.build_valid_delivery()
    )
    builders.write_delivery(tmp_path / "inbox/south/1", {builders.MANIFEST_FILE: b"{}"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(flow, "staged_to_marts")
        process_inbox()
    # Add one student and double the days, but end the first student's enrollment on day three.
    records = builders.build_school_records("North", 6, days=20)
    records[builders.ENROLLMENTS_FILE][0]["exit_date"] = "2025-09-03"
    del records[builders.ATTENDANCE_FILE][:20]
    builders.write_delivery(
        tmp_path / "inbox/north/2 of 2", builders.build_delivery(records)
    )
    job = process_inbox()
    metrics = flows.read_attendance_metrics(store).select(
        "possible_attendance_days", "attended_days"
    )
    assert collect_sorted_rows(metrics) == [(103, 98.0)]
    assert store.read(tables.RUN_ATTEMPTS).count() == 3
    assert store.read(tables.QUALITY_RUNS).count() == 2
    assert collect_sorted_rows(events.read_log(store).select("event")) == [("refused",)]

    catalog_before_replay = store.catalog()
    job.publish(spark.range(0), batch_id=1)
    assert store.catalog() == catalog_before_replay


def test_lost_checkpoint_raises_instead_of_skipping_batches(store, config, marks):
    job = attendance.DuplicateMarksJob(store, config)
    with store.batch() as batch:
        batch.progress[job.name] = 5
    with pytest.raises(StoreError, match="behind the store"):
        job.publish(marks, batch_id=0)
