"""Data tests for a built warehouse. A failed assertion is recorded and does not stop the others."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rollbook.config import Config
from rollbook.config.expected import ExpectedFigures
from rollbook.errors import RequestError
from rollbook.operators import assertions
from rollbook.operators.relations import union_all
from rollbook.plans import suites, totals
from rollbook.plans.models import (
    MODEL_TABLES,
    SHARED_STEPS,
    Models,
    ModelSource,
    StoredModels,
)
from rollbook.session import create_local_df
from rollbook.storage import tables
from rollbook.storage.batch import WriteBatch
from rollbook.storage.files import Location
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store
from rollbook.storage.tables import Table

SUITE_RESULTS = Table("suite_results", ("suite",))
ASSERTION_RESULTS = Table("assertion_results", ("suite", "table_name", "label"))
ASSERTION_FAILURES = Table(
    "assertion_failures", ("suite", "model_name", "column_name", "row_key")
)
CORE_TOTALS = Table("core_totals", ("metric_name",))
MART_TOTALS = Table("mart_totals", ("metric_name",))

_FAILURE_SCHEMA = """suite string, model_name string, column_name string, row_key string,
    missing_key string, bad_number double, source_file_id bigint, source_row_number bigint"""

_GENERIC_SUITES = {
    "assert_unique_keys": suites.UNIQUE_KEYS,
    "assert_not_null": suites.NOT_NULL,
    "assert_relationships": suites.RELATIONSHIPS,
    "assert_value_ranges": suites.VALUE_RANGES,
}


@dataclass(frozen=True)
class WarehouseReport:
    """Stored test results: one row per suite, per assertion and per generic assertion violation."""

    suites: DataFrame
    results: DataFrame
    failures: DataFrame


def verify_warehouse(
    target: Store, config: Config, expected: ExpectedFigures, threshold: float
) -> WarehouseReport:
    """Run every assertion on the stored models and commit the results atomically."""
    models = StoredModels(target)
    pii_result = "no_direct_identifiers", len(
        suites.find_exposed_identifiers(models, config.privacy)
    )
    with target.batch() as batch:
        batch.replace(
            CORE_TOTALS, totals.reconcile_core_totals(models, expected, threshold)
        )
        batch.replace(MART_TOTALS, totals.reconcile_mart_totals(models, expected))
        violations_by_suite = {
            "assert_no_orphans": suites.find_orphan_facts(models),
            "assert_core_totals": batch.read(CORE_TOTALS).filter("NOT passed"),
            "assert_mart_totals": batch.read(MART_TOTALS).filter("NOT passed"),
        }
        other_results = [
            create_local_df(
                target.spark, [pii_result], "suite string, violation_count bigint"
            ),
            *(
                violations.selectExpr(
                    f"'{suite}' AS suite", "count(*) AS violation_count"
                )
                for suite, violations in violations_by_suite.items()
            ),
        ]
        record_assertions(batch, models, other_results)
        results_by_suite = batch.read(ASSERTION_RESULTS).groupBy("suite")
        suite_summary = results_by_suite.agg(
            expr("count(*) AS assertion_count"),
            expr("count_if(violation_count > 0) AS failed_assertion_count"),
            expr("sum(violation_count) AS violation_count"),
            expr("every(violation_count = 0) AS passed"),
        )
        batch.replace(SUITE_RESULTS, suite_summary)
    report_dfs = map(
        target.read, (SUITE_RESULTS, ASSERTION_RESULTS, ASSERTION_FAILURES)
    )
    return WarehouseReport(*report_dfs)


def record_assertions(
    batch: WriteBatch, models: ModelSource, other_results: Sequence[DataFrame] = ()
) -> list[str]:
    """Write generic assertion results and violations, and return the names of failed assertions.

    Violations are counted for all assertions together. Violating rows are queried only for the
    assertions that fail.
    """
    results = assertions.evaluate(_GENERIC_SUITES, models, stored=True)
    batch.replace(ASSERTION_RESULTS, union_all([results, *other_results]))
    failed_results = batch.read(ASSERTION_RESULTS).filter("violation_count > 0")
    failed_keys = set(
        map(tuple, failed_results.select(*ASSERTION_RESULTS.key).collect())
    )
    failure_dfs = [create_local_df(batch.spark, [], _FAILURE_SCHEMA)]
    for suite, suite_assertions in _GENERIC_SUITES.items():
        for assertion in suite_assertions:
            if (result_key := (suite, assertion.table, assertion.label)) in failed_keys:
                primary_key = MODEL_TABLES[assertion.table].key
                violations = assertions.describe_violations(
                    assertion, models, primary_key, tables.SOURCE_ROW_KEY
                )
                failure_dfs.append(
                    violations.withColumns(
                        dict(zip(ASSERTION_FAILURES.key, map(lit, result_key)))
                    )
                )
    batch.replace(ASSERTION_FAILURES, union_all(failure_dfs))
    return sorted(" ".join(filter(None, result_key)) for result_key in failed_keys)


def check_before_build(
    models: Models, suite: Sequence[assertions.Assertion]
) -> DataFrame:
    """Run one suite on the models that a full build would produce, without writing the models."""
    tested_tables = assertions.get_referenced_tables(suite)
    shared_steps = [
        step
        for step, consumers in SHARED_STEPS.items()
        if len(tested_tables.intersection(consumers)) > 1
    ]
    with Scratch(models.source.spark) as scratch:
        prepared_models = models.keeping_gate(scratch).keeping(scratch, *shared_steps)
        results = assertions.evaluate({"before_build": suite}, prepared_models)
        return models.source.replace(ASSERTION_RESULTS, results)


def write_expected(target: Store, figures: ExpectedFigures) -> str:
    """Write expected figures to a JSON file under the warehouse root and return its path."""
    path = f"{target.root}/expected/{uuid.uuid4().hex}.json"
    Location(target.spark, path).create_text(figures.to_json())
    return path


def read_expected(
    spark: SparkSession, path: str, derived: bool = False
) -> ExpectedFigures:
    """Read and validate expected figures from a JSON file."""
    location = Location(spark, path)
    if not location.exists():
        raise RequestError(f"there are no expected figures at {path}")
    return ExpectedFigures.from_json(location.read_text(), derived)


def check_constraints(store: Store, config: Config) -> DataFrame:
    """Count integrity constraint violations in the staging, audit and quarantine tables."""
    checked_tables = [*map(tables.staged, config.feeds), *tables.AUDIT_TABLES]
    table_dfs = {table.name: store.read(table) for table in checked_tables}
    return assertions.evaluate(
        {"constraints": suites.build_audit_constraints(config.feeds)}, table_dfs
    )
