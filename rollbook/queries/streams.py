"""Queries that backfill each streaming job from an exported table and return its final output.

A file stream reads whole files, so the table is first copied with each input split divided into
``cuts`` files. With ``cuts=0``, a multi-file export is streamed as is.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64

from rollbook.config import default_config
from rollbook.config.settings import BuildSettings
from rollbook.jobs import staging
from rollbook.queries import workspace
from rollbook.queries.flows import read_attendance_metrics
from rollbook.queries.workspace import DEMO_SETTINGS
from rollbook.storage import tables
from rollbook.storage.scratch import folder_writer, partitioned_writer
from rollbook.streaming import attendance, files
from rollbook.streaming.deliveries import TableDeliveryJob
from rollbook.streaming.runner import BACKFILL_BATCHES, StreamJob

DEFAULT_BATCH_BOUNDARIES = BACKFILL_BATCHES


def stream_file_intake(
    spark: SparkSession, folder: str, cuts: int = DEFAULT_BATCH_BOUNDARIES
) -> DataFrame:
    """Ingest files on arrival and return the arrivals and single landed copy per distinct content."""
    job = files.FileIntakeJob(
        workspace.create_intake_store(spark, folder), default_config()
    )
    _backfill(job, folder, cuts)
    return job.contents()


def stream_load_staging(
    spark: SparkSession, folder: str, cuts: int = DEFAULT_BATCH_BOUNDARIES
) -> DataFrame:
    """Stage files on arrival and return stored file and row counts per sender and dataset."""
    store = workspace.create_temp_store(spark)
    config = default_config()
    inbox = _backfill(files.FileStagingJob(store, config), folder, cuts)
    return (
        staging.get_file_outcomes(store)
        .select("source_file_id", "dataset", "status")
        .join(staging.get_stored_counts(store, config.feeds), "source_file_id", "left")
        .join(
            inbox.selectExpr("inbox_file_id AS source_file_id", "job_name"),
            "source_file_id",
        )
        .groupBy("job_name", "dataset")
        .agg(
            expr("count_if(status = 'matched') AS matched_files"),
            expr("count_if(status != 'matched') AS failed_files"),
            expr("coalesce(sum(loaded_rows), 0) AS loaded_rows"),
            expr("coalesce(sum(rejected_rows), 0) AS rejected_rows"),
        )
    )


def stream_attendance_rules(
    spark: SparkSession, folder: str, cuts: int = DEFAULT_BATCH_BOUNDARIES
) -> DataFrame:
    """Validate attendance on arrival and return the entries added to an initially empty quarantine."""
    config = default_config()
    seed_tables = [*map(tables.staged, config.feeds), tables.SOURCE_FILES]
    store = workspace.create_history_store(spark, folder, seed_tables)
    _backfill(attendance.AttendanceValidationJob(store, config), folder, cuts)
    rule_codes = store.read(tables.QUALITY_RULES).select("rule_id", "rule_code")
    entries = store.read(tables.REJECTED_RECORDS).join(rule_codes, "rule_id")
    return entries.select("run_id", *tables.SOURCE_ROW_KEY, "rule_code")


def stream_duplicate_attendance(
    spark: SparkSession, folder: str, cuts: int = DEFAULT_BATCH_BOUNDARIES
) -> DataFrame:
    """Find duplicate student-day attendance records within a file, even across micro-batches."""
    store = workspace.create_temp_store(spark)
    _backfill(attendance.DuplicateMarksJob(store, default_config()), folder, cuts)
    return store.read(attendance.DUPLICATE_MARKS)


def stream_attendance_upsert(
    spark: SparkSession, folder: str, cuts: int = DEFAULT_BATCH_BOUNDARIES
) -> DataFrame:
    """Upsert out-of-order attendance records and return the final state of the fact table."""
    store = workspace.create_history_store(spark, folder)
    _backfill(
        attendance.AttendanceFactJob(store, default_config(), DEMO_SETTINGS),
        folder,
        cuts,
    )
    return store.read(attendance.FACT_TABLE).select(
        "daily_attendance_key",
        "instructional_date",
        "attendance_status",
        "minutes_attended",
        "recorded_at",
        "run_id",
        *tables.SOURCE_ROW_KEY,
    )


def stream_daily_attendance(
    spark: SparkSession, folder: str, cuts: int = DEFAULT_BATCH_BOUNDARIES
) -> DataFrame:
    """Incrementally update each school's daily attendance metrics and return their final values."""
    store = workspace.create_history_store(spark, folder)
    _backfill(
        attendance.DailyAttendanceJob(store, default_config(), DEMO_SETTINGS),
        folder,
        cuts,
    )
    return store.read(attendance.SCHOOL_DAILY_ATTENDANCE)


def stream_deliveries_to_marts(
    spark: SparkSession,
    folder: str,
    settings: BuildSettings = DEMO_SETTINGS,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay deliveries into the marts in arrival order and return the final attendance metrics."""
    store = workspace.create_intake_store(spark, folder)
    inbox = workspace.read_table(spark, folder, tables.INBOX_FILES)
    TableDeliveryJob(store, default_config(), settings, inbox).replay(num_batches)
    return read_attendance_metrics(store)


def _backfill(job: StreamJob, folder: str, cuts: int) -> DataFrame:
    """Backfill a streaming job from its exported source table and return that table."""
    path = workspace.table_path(folder, job.source)
    source_df = workspace.read_table(job.store.spark, folder, job.source)
    if cuts:
        path = f"{job.store.root}/arrivals"
        bucketed_df = source_df.withColumn(
            "cut", pmod(xxhash64(source_df.columns[0]), cuts)
        )
        partitioned_writer(bucketed_df, "cut").parquet(path)
        # Write an empty file so even an empty source triggers a batch, in which the job creates its tables.
        folder_writer(source_df.limit(0)).parquet(f"{path}/end")
    job.backfill(path)
    return source_df
