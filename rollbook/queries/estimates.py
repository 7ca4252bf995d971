"""Approximate aggregations and predictive models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.config import default_config
from rollbook.jobs import reports
from rollbook.operators.quarantine import PARSE_RULE, filter_by_rule
from rollbook.plans import estimates, forecasts
from rollbook.queries.workspace import (
    CUTOFF,
    create_history_models,
    create_history_store,
)
from rollbook.storage import tables
from rollbook.storage.tables import Table

STUDENT_SKETCHES = Table(
    "student_sketches", ("month_start", "district_id", "school_id")
)
VOLUME_MODEL = Table("volume_model")
FAILURE_RISK_MODEL = Table("failure_risk_model")


def approx_distinct_students(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct attending students per month, district and school from stored sketches only."""
    models = create_history_models(spark, folder)
    sketches = estimates.build_student_sketches(models.trusted("attendance"))
    return estimates.estimate_distinct_students(
        models.source.replace(STUDENT_SKETCHES, sketches)
    )


def approx_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score percentiles per year, assessment and subject."""
    return estimates.estimate_score_percentiles(
        create_history_models(spark, folder).fact_assessment
    )


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for every staged field, by month."""
    return reports.feed_profile(create_history_models(spark, folder))


def learn_volume_baseline(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fit a volume baseline on runs before ``cutoff`` and flag later runs that deviate from it.

    Volume is measured in attendance records per student.
    """
    store = create_history_store(spark, folder)
    volumes = forecasts.compute_delivery_volumes(
        store.read(tables.LOAD_RUNS), store.read(tables.SOURCE_FILES), default_config()
    )
    model = store.replace(VOLUME_MODEL, forecasts.fit_volume_baseline(volumes, cutoff))
    return forecasts.score_volumes(volumes.filter(col("started_at") >= cutoff), model)


def predict_validation_failure(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train on validation results of runs before ``cutoff`` and score later runs' failure risk."""
    store = create_history_store(spark, folder)
    runs = store.read(tables.LOAD_RUNS)
    loaded_files = store.read(tables.SOURCE_FILES).filter("status = 'loaded'")
    missing_files = default_config().rule("PIPE-002").check.failing(runs, loaded_files)
    parse_rejects = filter_by_rule(
        store.read(tables.REJECTED_RECORDS),
        store.read(tables.QUALITY_RULES),
        PARSE_RULE,
    )
    features = forecasts.build_risk_features(runs, missing_files, parse_rejects)
    fitted_model = forecasts.fit_failure_risk(
        features, store.read(tables.QUALITY_RUNS), cutoff
    )
    model = store.replace(FAILURE_RISK_MODEL, fitted_model)
    return forecasts.score_failure_risk(
        features.filter(col("started_at") >= cutoff), model
    )
