"""Queries that run the warehouse assertion suites, individually or together.

The assertions are defined in :mod:`rollbook.plans.suites`; :func:`assertion_failure_log` returns
the rows that violate them.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import default_config
from rollbook.config.expected import ExpectedFigures
from rollbook.jobs import verification, warehouse
from rollbook.operators.assertions import Assertion
from rollbook.plans import suites, totals
from rollbook.plans.models import Models, StoredModels
from rollbook.queries.workspace import create_history_models, create_history_store
from rollbook.storage.scratch import Scratch, checkpoint

_log = logging.getLogger(__name__)


def assert_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each model has one row per key."""
    return _run_suite(spark, folder, suites.UNIQUE_KEYS)


def assert_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Check that required columns contain no nulls."""
    return _run_suite(spark, folder, suites.NOT_NULL)


def assert_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every foreign key references a row in its dimension."""
    return _run_suite(spark, folder, suites.RELATIONSHIPS, "parent AS parent_model")


def assert_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Check that mart rates and scores are within their valid ranges."""
    return _run_suite(spark, folder, suites.VALUE_RANGES)


def assert_no_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows whose student or school is missing from its dimension."""
    return suites.find_orphan_facts(create_history_models(spark, folder))


def assert_core_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile dimension and fact totals against expected totals derived from the feeds."""
    models = create_history_models(spark, folder)
    threshold = models.settings.chronic_absence_threshold
    reconciliation = totals.reconcile_core_totals(
        models, _build_expected_totals(models), threshold
    )
    return models.source.replace(verification.CORE_TOTALS, reconciliation)


def assert_mart_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile mart totals against expected totals derived from the feeds."""
    models = create_history_models(spark, folder)
    threshold = models.settings.chronic_absence_threshold
    expected = totals.derive_expected_totals(models.datasets, threshold)
    marts = models.using(group_attendance=checkpoint(models.group_attendance))
    return totals.reconcile_mart_totals(marts, expected)


def assert_audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Check the staging, audit and quarantine table constraints that Parquet cannot enforce."""
    results = verification.check_constraints(
        create_history_store(spark, folder), default_config()
    )
    return results.selectExpr(
        "table_name",
        "label AS check_name",
        "row_count AS checked_count",
        "violation_count",
    )


def verify_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, run all 136 assertions on the stored tables, and summarize each suite."""
    models = _build_models(spark, folder)
    expected = _build_expected_totals(models)
    threshold = models.settings.chronic_absence_threshold
    return verification.verify_warehouse(
        models.source, models.config, expected, threshold
    ).suites


def assertion_failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and return the model, column and row of each generic assertion failure."""
    store = _build_models(spark, folder).source
    with store.batch() as batch:
        for name in verification.record_assertions(batch, StoredModels(store)):
            _log.error("assertion failed: %s", name)
    return store.read(verification.ASSERTION_FAILURES)


def _build_models(spark: SparkSession, folder: str) -> Models:
    models = create_history_models(spark, folder)
    with Scratch(spark) as scratch, models.source.batch() as batch:
        warehouse.write_all(batch, scratch, models, full_refresh=True)
    return models


def _run_suite(
    spark: SparkSession, folder: str, suite: Sequence[Assertion], *extra_columns: str
) -> DataFrame:
    results = verification.check_before_build(
        create_history_models(spark, folder), suite
    )
    columns = ["table_name AS model_name", "label AS column_name", *extra_columns]
    return results.selectExpr(*columns, "checked_count", "violation_count")


def _build_expected_totals(models: Models) -> ExpectedFigures:
    """Derive substitute expected totals and round-trip them through the senders' document format."""
    derived_totals = totals.derive_expected_totals(
        models.datasets, models.settings.chronic_absence_threshold
    )
    document = verification.write_expected(models.source, derived_totals)
    return verification.read_expected(models.source.spark, document, derived=True)
