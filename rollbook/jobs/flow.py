"""Job orchestration. Each step reads its pending work from the store, so flows are resumable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rollbook.config import Config
from rollbook.config.feeds import ALL_SOURCES
from rollbook.config.settings import BuildSettings
from rollbook.jobs import intake, staging, validation, warehouse
from rollbook.plans.models import FACTS, MODEL_TABLES, Models
from rollbook.storage import tables
from rollbook.storage.store import Store


def ingest_and_stage(
    store: Store, config: Config, inbox: DataFrame, source: str = ALL_SOURCES
) -> DataFrame:
    """Ingest deliveries, stage the landed files and return each delivery's status and totals.

    Only ``staged`` indicates success; the other statuses are ``intake_failed``, ``nothing_new``
    and ``staging_failed``.
    """
    report = intake.ingest(store, config, inbox, source)
    landed_files = report.files.filter("outcome = 'loaded'").selectExpr(
        "inbox_file_id AS source_file_id"
    )
    totals = (
        staging.stage_landed(store, config)
        .filter("status = 'matched'")
        .join(landed_files, "source_file_id", "left_semi")
        .groupBy(col("run_id").alias("delivery_id"))
        .agg(
            count("*").alias("staged_files"),
            *(F.sum(c).alias(c) for c in staging.ROW_COUNT_COLUMNS)
        )
    )
    status_expr = """CASE WHEN status != 'completed' THEN 'intake_failed'
                     WHEN uploaded_files = 0 THEN 'nothing_new'
                     WHEN staged_files < uploaded_files THEN 'staging_failed'
                     ELSE 'staged' END AS status"""
    count_columns = ["staged_files", *staging.ROW_COUNT_COLUMNS]
    deliveries = report.runs.join(totals, "delivery_id", "left").fillna(
        0, count_columns
    )
    return deliveries.selectExpr("delivery_id", status_expr, *count_columns)


def get_runs_pending_validation(store: Store) -> DataFrame:
    """Return the completed, fully staged runs that have not been validated since staging."""
    staged_files = store.read(tables.RECONCILIATIONS).select(
        "source_file_id", "staged_at"
    )
    validations_by_run = store.read(tables.QUALITY_RUNS).groupBy("run_id")
    completed_runs = store.read(tables.LOAD_RUNS).filter("status = 'completed'")
    return (
        store.read(tables.SOURCE_FILES)
        .filter("status = 'loaded'")
        .join(staged_files, "source_file_id", "left")
        .groupBy("run_id")
        .agg(
            F.max("staged_at").alias("staged_at"),
            expr("every(staged_at IS NOT NULL) AS whole"),
        )
        .join(
            validations_by_run.agg(F.max("started_at").alias("validated_at")),
            "run_id",
            "left",
        )
        .filter("whole AND (validated_at IS NULL OR validated_at < staged_at)")
        .join(completed_runs, "run_id", "left_semi")
        .select("run_id")
    )


def run_pipeline(
    store: Store,
    config: Config,
    settings: BuildSettings,
    inbox: DataFrame,
    source: str = ALL_SOURCES,
) -> DataFrame:
    """Run the pipeline end to end and return each delivery's status and new validation result."""
    deliveries = ingest_and_stage(store, config, inbox, source)
    verdicts = staged_to_marts(store, config, settings)
    delivery_verdicts = verdicts.selectExpr(
        "run_id AS delivery_id", "status AS verdict"
    )
    return deliveries.join(delivery_verdicts, "delivery_id", "left")


def staged_to_marts(store: Store, config: Config, settings: BuildSettings) -> DataFrame:
    """Validate pending runs, update the warehouse and return the validation results."""
    report = validation.validate(store, config, get_runs_pending_validation(store))
    warehouse.build(Models(store, config, settings), store)
    return report.verdicts


def revalidate_and_publish(
    store: Store, config: Config, settings: BuildSettings, mart: str
) -> DataFrame:
    """Revalidate all runs after a rule change, then republish and return one mart.

    The fact tables get a full refresh, because a merge would keep rows that are no longer trusted.
    """
    validation.validate(store, config)
    models = Models(store, config, settings)
    with store.batch() as batch:
        warehouse.write_models(batch, models, FACTS, full_refresh=True)
        refreshed_models = models.on_stored_facts(batch).using(
            enrollment_periods=models.enrollment_periods
        )
        warehouse.write_models(batch, refreshed_models, [MODEL_TABLES[mart]])
    return store.read(MODEL_TABLES[mart])
