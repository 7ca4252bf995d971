"""Queries for ingesting files from delivery folders into the raw area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import default_config
from rollbook.config.feeds import ALL_SOURCES
from rollbook.jobs import maintenance, recovery
from rollbook.jobs.intake import ingest
from rollbook.operators import intake
from rollbook.queries.workspace import create_intake_store, read_table
from rollbook.storage.tables import INBOX_FILES


def check_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivery's manifest without ingesting any files."""
    inbox = read_table(spark, folder, INBOX_FILES)
    files = intake.with_manifest(inbox, default_config().sources.manifest_name)
    return intake.summarize_deliveries(files).selectExpr(
        "delivery_id", "manifest_status AS status", "school_year"
    )


def discover_source_files(
    spark: SparkSession, folder: str, selectors: Sequence[str] = ()
) -> DataFrame:
    """List the files that each source selector would ingest. Defaults to all selectors."""
    sources = default_config().sources
    inbox = read_table(spark, folder, INBOX_FILES)
    return intake.discover_files(inbox, sources, selectors or list(sources.selectors))


def ingest_raw_files(
    spark: SparkSession, folder: str, source: str = ALL_SOURCES
) -> DataFrame:
    """Ingest deliveries and return each file's status: loaded, skipped or failed."""
    inbox = read_table(spark, folder, INBOX_FILES)
    report = ingest(create_intake_store(spark, folder), default_config(), inbox, source)
    return report.files.drop("error_message", "delivered_at", "attempted_at")


def ingest_run_audit(
    spark: SparkSession, folder: str, source: str = ALL_SOURCES
) -> DataFrame:
    """Ingest deliveries and return each delivery's status and file counts."""
    inbox = read_table(spark, folder, INBOX_FILES)
    report = ingest(create_intake_store(spark, folder), default_config(), inbox, source)
    return report.runs.drop("attempted_at")


def audit_raw_area(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest deliveries, then read back every stored object and verify it against the file audit."""
    store = create_intake_store(spark, folder)
    ingest(store, default_config(), read_table(spark, folder, INBOX_FILES))
    return maintenance.audit_raw_area(store)


def resume_ingest_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failed attendance uploads to show that a retry ingests only the missing files."""
    config = default_config()
    inbox = read_table(spark, folder, INBOX_FILES)
    failing_pattern = config.feed("attendance").file_pattern
    return recovery.simulate_intake_recovery(
        create_intake_store(spark, folder), config, inbox, failing_pattern
    )
