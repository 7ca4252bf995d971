"""Queries that run complete jobs and multi-job pipelines."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import default_config
from rollbook.config.settings import BuildSettings
from rollbook.jobs import events, flow, warehouse
from rollbook.plans.models import FACTS, MODEL_TABLES, Models, load_trusted_row_filter
from rollbook.plans.student_marts import GRAIN
from rollbook.plans.suites import STUDENT_LEVEL_MODELS
from rollbook.queries import workspace
from rollbook.queries.workspace import CUTOFF, DEMO_SETTINGS
from rollbook.storage.store import Store
from rollbook.storage.tables import INBOX_FILES


def ingest_and_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest deliveries, stage the landed files, and return each delivery's status and totals."""
    inbox = workspace.read_table(spark, folder, INBOX_FILES)
    return flow.ingest_and_stage(
        workspace.create_intake_store(spark, folder), default_config(), inbox
    )


def files_to_marts(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Run the full pipeline on the deliveries and return the attendance metrics."""
    return read_attendance_metrics(_run_all_jobs(spark, folder, settings))


def job_event_log(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Run the full pipeline on the deliveries and return the job event log."""
    return events.read_log(_run_all_jobs(spark, folder, settings)).drop("time")


def read_attendance_metrics(store: Store) -> DataFrame:
    """Read the stored attendance mart without its timestamp columns."""
    return store.read(MODEL_TABLES["mart_attendance_summary"]).select(
        *GRAIN,
        "enrolled_student_count",
        "possible_attendance_days",
        "attended_days",
        "attendance_rate",
    )


def build_warehouse(
    spark: SparkSession,
    folder: str,
    settings: BuildSettings = DEMO_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Build all fifteen models at ``target`` or in a temporary store, and return their row counts."""
    store = Store(spark, target) if target else workspace.create_temp_store(spark)
    warehouse.build(workspace.create_history_models(spark, folder, settings), store)
    return warehouse.get_row_counts(store)


def refresh_facts_incrementally(
    spark: SparkSession, folder: str, since: datetime = CUTOFF
) -> DataFrame:
    """Write the fact tables as of ``since``, merge in the current data, and report the changes."""
    models = workspace.create_history_models(spark, folder)
    store = models.source
    with store.batch() as batch:
        warehouse.write_models(
            batch,
            models.using(gate=load_trusted_row_filter(store, before=since)),
            FACTS,
        )
    return warehouse.refresh_facts(models, store)


def revalidate_and_publish(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Revalidate all runs with the current rules and return chronic absenteeism from passing data."""
    store = workspace.create_history_store(spark, folder)
    mart = flow.revalidate_and_publish(
        store, default_config(), settings, "mart_chronic_absenteeism"
    )
    return mart.select(
        *GRAIN,
        "enrolled_student_count",
        "chronically_absent_student_count",
        "chronic_absenteeism_rate",
    )


def rotate_token_salt(
    spark: SparkSession, folder: str, new_salt: str = "next-salt"
) -> DataFrame:
    """Write the student-level models, rebuild them with a new salt, and check for stale tokens."""
    old_models = workspace.create_history_models(spark, folder)
    store = old_models.source
    tokenized_tables = [MODEL_TABLES[name] for name in STUDENT_LEVEL_MODELS]
    with store.batch() as batch:
        warehouse.write_models(batch, old_models, tokenized_tables, full_refresh=True)
    new_models = Models(
        store, old_models.config, replace(old_models.settings, salt=new_salt)
    )
    return warehouse.rotate_salt(new_models, store).evidence


def _run_all_jobs(spark: SparkSession, folder: str, settings: BuildSettings) -> Store:
    store = workspace.create_intake_store(spark, folder)
    inbox = workspace.read_table(spark, folder, INBOX_FILES)
    flow.run_pipeline(store, default_config(), settings, inbox)
    return store
