"""Data governance queries: catalog, lineage, quarantine resolution and erasure."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import default_config
from rollbook.config.settings import BuildSettings
from rollbook.errors import StoreError
from rollbook.jobs import erasure, resolution, warehouse
from rollbook.jobs.validation import Validation
from rollbook.plans import governance
from rollbook.plans.models import MODEL_TABLES
from rollbook.queries.workspace import (
    DEMO_SETTINGS,
    create_history_models,
    create_history_store,
    read_table,
)
from rollbook.storage import tables
from rollbook.storage.scratch import Scratch


def governance_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog of feeds and governed metrics, including the data volume for each."""
    models = create_history_models(spark, folder)
    return models.source.replace(governance.CATALOG, governance.catalog(models))


def trace_mart_lineage(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Write the fact tables and trace each attendance metric back to its source files."""
    models = create_history_models(spark, folder, settings)
    required_models = ("fact_daily_attendance", "fact_enrollment", "dim_academic_year")
    with models.source.batch() as batch:
        warehouse.write_models(
            batch, models, [*map(MODEL_TABLES.get, required_models)], full_refresh=True
        )
    return governance.mart_lineage(models.on_stored_facts(models.source))


def resolve_quarantine(
    spark: SparkSession, folder: str, closed_at: datetime = DEMO_SETTINGS.as_of
) -> DataFrame:
    """Close the quarantine entries that a later trusted delivery has corrected."""
    return resolution.resolve_quarantine(
        create_history_store(spark, folder), default_config(), closed_at
    )


def erase_student(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> DataFrame:
    """Write the failure log and warehouse, apply all erasure requests, and return audit evidence."""
    models = create_history_models(spark, folder, settings)
    store = models.source
    validation = Validation(models.source, models.config)
    with Scratch(spark) as scratch, store.batch() as batch:
        validation.log_failures(batch, validation.failures(scratch))
        warehouse.write_all(batch, scratch, models, full_refresh=True)
    requests = read_table(spark, folder, tables.ERASURE_REQUESTS)
    evidence, unexpired = erasure.erase(store, models.config, settings, requests)
    if unexpired or not evidence.filter("traces_left > 0").isEmpty():
        raise StoreError(f"the erasure has left traces in {store.root}")
    return evidence.replace(
        tables.RULE_FAILURES.name, "validation_failure_log", "table_name"
    )
