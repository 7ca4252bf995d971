"""Validation job: evaluate the configured quality rules on staged runs and record the results."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from rollbook.config import Config
from rollbook.config.strict import require
from rollbook.errors import RequestError
from rollbook.functions.keys import audit_id
from rollbook.jobs import events
from rollbook.operators import quarantine, validation
from rollbook.operators.relations import union_all
from rollbook.operators.sieve import among
from rollbook.operators.validation import StagedRuns
from rollbook.storage import tables
from rollbook.storage.batch import WriteBatch
from rollbook.storage.contents import TableSnapshot
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store


@dataclass(frozen=True)
class ValidationReport:
    """The rows that one validation appended to the audit tables."""

    verdicts: DataFrame
    results: DataFrame
    failures: DataFrame


def load_staged_runs(
    store: Store, config: Config, runs: DataFrame | None = None
) -> StagedRuns:
    """Load the rule inputs for all runs or for the given ``run_id`` values.

    Regardless of how many runs are given, staging is pruned to the dates their files were staged,
    and the rules scan only the folders that contain their rows.
    """
    snapshots = {
        feed.dataset: store.contents(tables.staged(feed)) for feed in config.feeds
    }
    if runs is not None:
        run_files = store.read(tables.RECONCILIATIONS).join(runs, "run_id", "left_semi")
        days = run_files.selectExpr(
            f"collect_set({tables.epoch_day_sql('staged_at')})"
        ).first()[0]
        snapshots = {
            dataset: snapshot.holding(days) for dataset, snapshot in snapshots.items()
        }
        snapshots |= _find_run_folders(runs, snapshots)
    staged_runs = StagedRuns(
        config.feeds,
        store.read(tables.LOAD_RUNS),
        store.read(tables.SOURCE_FILES).filter("status = 'loaded'"),
        {
            dataset: snapshot.scan(store.spark)
            for dataset, snapshot in snapshots.items()
        },
    )
    return staged_runs if runs is None else staged_runs.only(runs)


def _find_run_folders(
    runs: DataFrame, snapshots: Mapping[str, TableSnapshot]
) -> dict[str, TableSnapshot]:
    """Prune each multi-folder snapshot to the folders that may contain rows of ``runs``.

    Streaming stages many times a day. Without pruning, each rule would rescan the whole day for
    every micro-batch.
    """
    multi_folder = {
        dataset: snapshot
        for dataset, snapshot in snapshots.items()
        if len(snapshot.folders) > 1
    }
    if not multi_folder:
        return {}
    row_locations = union_all(
        snapshot.scan_by_folder(runs.sparkSession).select(
            lit(dataset).alias("dataset"), "folder_id", "run_id"
        )
        for dataset, snapshot in multi_folder.items()
    )
    folders = (
        among(runs, "run_id")(row_locations)
        .select("dataset", "folder_id")
        .distinct()
        .collect()
    )
    return {
        dataset: snapshot.with_ids(
            sorted(row.folder_id for row in folders if row.dataset == dataset)
        )
        for dataset, snapshot in multi_folder.items()
    }


def validate(
    store: Store, config: Config, runs: DataFrame | int | None = None
) -> ValidationReport:
    """Validate one run, a DataFrame of ``run_id`` values, or all runs.

    Registry, verdicts, results, failures and quarantine entries are committed atomically. Previous
    validations are retained, and this one becomes the latest for each of its runs.
    """
    with Scratch(store.spark) as scratch, store.batch() as batch:
        job = Validation(
            store, config, scratch.keep(runs) if isinstance(runs, DataFrame) else runs
        )
        batch.upsert(tables.QUALITY_RULES, job.registry_rows())
        failures = job.failures(scratch)
        job.log_failures(batch, failures)
        run_counts = scratch.keep(job.tallies(failures))
        job.record_verdicts(batch, run_counts)
        job.record_results(batch, run_counts)
        job.quarantine(batch, batch.written(tables.RULE_FAILURES))
    written = map(
        batch.written, (tables.QUALITY_RUNS, tables.RULE_RESULTS, tables.RULE_FAILURES)
    )
    report = ValidationReport(*written)
    events.log_validation(store, report.verdicts)
    return report


class Validation:
    """The individual steps of a validation, for callers that need only some of its outputs."""

    def __init__(
        self, store: Store, config: Config, runs: DataFrame | int | None = None
    ):
        require(config.rules, "no rule is enabled")
        self._rules = config.rules
        self._definitions = quarantine.build_rule_definitions(store.spark, config.rules)
        self._registry = store.read(tables.QUALITY_RULES)
        self._now = datetime.now(UTC)
        self._id = audit_id("run_id", lit(self._now))
        if isinstance(runs, int):
            run_id = runs
            runs = store.read(tables.LOAD_RUNS).filter(col("run_id") == runs)
            if runs.isEmpty():
                raise RequestError(f"run {run_id} is unknown")
        self._staged = load_staged_runs(store, config, runs)

    def registry_rows(self) -> DataFrame:
        """Build the registry rows for the evaluated rules."""
        return quarantine.build_registry_rows(self._definitions, self._registry)

    def failures(self, scratch: Scratch) -> DataFrame:
        """Evaluate every rule and return the materialized failures."""
        return scratch.keep_union(
            validation.iter_failure_queries(self._staged, self._rules)
        )

    def tallies(self, failures: DataFrame) -> DataFrame:
        """Return each run's validation counts with its ``quality_run_id``."""
        run_counts = validation.summarize_validation(
            self._staged, failures, self._rules
        )
        return run_counts.withColumn("quality_run_id", self._id)

    def log_failures(self, batch: WriteBatch, failures: DataFrame) -> None:
        """Append every failure with its message, remediation and payload."""
        run_failures = failures.join(self._staged.runs, "run_id", "left_semi")
        failure_log = validation.build_failure_log(
            run_failures, self._staged.datasets, self._definitions
        )
        batch.append(
            tables.RULE_FAILURES, failure_log.withColumn("quality_run_id", self._id)
        )

    def record_verdicts(self, batch: WriteBatch, run_counts: DataFrame) -> None:
        """Append one verdict per run, timestamped after its previous ones even under clock skew."""
        history = batch.read(tables.QUALITY_RUNS).groupBy("run_id")
        lower_bounds = history.agg(
            expr("max(started_at) + INTERVAL 1 MICROSECOND AS not_before")
        )
        timestamp = greatest(lit(self._now), "not_before")
        verdicts = validation.verdicts(run_counts).join(lower_bounds, "run_id", "left")
        batch.append(
            tables.QUALITY_RUNS,
            verdicts.withColumns({"started_at": timestamp, "finished_at": timestamp}),
        )

    def record_results(self, batch: WriteBatch, run_counts: DataFrame) -> None:
        """Append one result per run and rule."""
        results = quarantine.with_rule_id(
            validation.rule_results(run_counts), self._registry
        )
        result_id = audit_id("quality_run_id", "rule_code")
        batch.append(
            tables.RULE_RESULTS, results.withColumn("rule_result_id", result_id)
        )

    def quarantine(self, batch: WriteBatch, failure_log: DataFrame) -> DataFrame:
        """Quarantine new blocking failures and return entry counts per run and rule."""
        candidates = quarantine.flag_already_quarantined(
            failure_log, batch.read(tables.REJECTED_RECORDS), self._registry
        )
        files = batch.read(tables.SOURCE_FILES)
        new_failures = quarantine.with_source_system(
            candidates.filter("NOT held"), files
        )
        entries = quarantine.build_quarantine_entries(
            new_failures, self._registry, self._now
        )
        batch.append(tables.REJECTED_RECORDS, entries)
        return candidates.groupBy("run_id", "rule_code").agg(
            expr("count(*) AS entry_count"),
            expr("count_if(held) AS held_count"),
            expr("count_if(NOT held) AS added_count"),
        )
