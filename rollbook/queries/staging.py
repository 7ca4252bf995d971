"""Queries that parse delivered files into typed staging rows and reconcile row counts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.config import default_config
from rollbook.config.feeds import Feed
from rollbook.functions.text import matches_glob
from rollbook.jobs import recovery, staging
from rollbook.operators.intake import match_feeds
from rollbook.operators.relations import union_all
from rollbook.queries.workspace import (
    create_temp_store,
    create_history_store,
    read_table,
)
from rollbook.sources import records
from rollbook.storage.tables import INBOX_FILES, REJECTED_RECORDS

_FILE_ID_EXPR = "source_file_id AS inbox_file_id"


def check_file_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Flag unparseable files and return the normalized headers of the remaining files."""
    inbox = read_table(spark, folder, INBOX_FILES)
    inspected = union_all(
        records.inspect_files(_select_feed_files(inbox, feed), feed)
        for feed in default_config().feeds
    )
    return inspected.join(_list_files(inbox), "source_file_id").selectExpr(
        _FILE_ID_EXPR,
        "file_name",
        "structure AS status",
        "array_join(header, ',') AS header",
    )


def parse_students_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all roster files into typed records, using each file's own header."""
    return _parse_dataset(spark, folder, "students")


def parse_enrollments_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all enrollment files into typed records. The exit date column is optional."""
    return _parse_dataset(spark, folder, "enrollments")


def parse_attendance_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all attendance files into typed records with their source line numbers."""
    return _parse_dataset(spark, folder, "attendance")


def parse_assessments_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each workbook's active sheet into typed assessment records with their row numbers."""
    return _parse_dataset(spark, folder, "assessments")


def quarantine_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every unparseable record with its source position, reason and raw payload."""
    inbox = read_table(spark, folder, INBOX_FILES)
    feeds = default_config().feeds
    files = match_feeds(_list_files(inbox), feeds)
    rejects = union_all(
        records.rejected(records.parse_files(_select_feed_files(inbox, feed), feed))
        for feed in feeds
    )
    store = create_temp_store(spark)
    with store.batch() as batch:
        staging.quarantine_rejects(
            batch, rejects.join(files, "source_file_id"), datetime.now(UTC)
        )
    entries = store.read(REJECTED_RECORDS).join(_list_files(inbox), "source_file_id")
    return entries.selectExpr(
        _FILE_ID_EXPR,
        "source_row_number",
        "file_name",
        "reason",
        "field_name",
        "raw_payload",
    )


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every readable feed file into empty tables and return per-file reconciliation results."""
    store = create_temp_store(spark)
    files = staging.to_landed_files(read_table(spark, folder, INBOX_FILES))
    staging.stage(store, default_config().feeds, files)
    return staging.get_file_outcomes(store).selectExpr(
        _FILE_ID_EXPR, "dataset", "status", *staging.ROW_COUNT_COLUMNS
    )


def resume_staging_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interrupted staging job to show that a restart neither loses nor duplicates rows."""
    files = staging.to_landed_files(read_table(spark, folder, INBOX_FILES))
    recovery_results = recovery.simulate_staging_recovery(
        create_temp_store(spark), default_config(), files
    )
    return recovery_results.withColumnRenamed("source_file_id", "inbox_file_id")


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each record of every loaded file is either staged or quarantined."""
    return staging.record_row_count_audit(
        create_history_store(spark, folder), default_config()
    )


def _parse_dataset(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    feed = default_config().feed(dataset)
    parsed = records.parse_files(
        _select_feed_files(read_table(spark, folder, INBOX_FILES), feed), feed
    )
    return records.filter_accepted_records(parsed).selectExpr(
        _FILE_ID_EXPR, "source_row_number", "fields.*"
    )


def _select_feed_files(inbox: DataFrame, feed: Feed) -> DataFrame:
    return staging.to_landed_files(inbox).filter(
        matches_glob(col("file_name"), feed.file_pattern)
    )


def _list_files(inbox: DataFrame) -> DataFrame:
    return inbox.selectExpr("inbox_file_id AS source_file_id", "file_name")
