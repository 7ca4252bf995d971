"""Command-line interface with one subcommand per job, intended for use by a scheduler.

The exit status is 0 on success, 1 if the job ran but data checks failed, and 2 if the job was
rejected.
"""

import csv
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import load_config
from rollbook.config.feeds import ALL_SOURCES
from rollbook.config.settings import BuildSettings
from rollbook.errors import RequestError, RollbookError
from rollbook.jobs import (
    erasure,
    events,
    flow,
    intake,
    maintenance,
    resolution,
    staging,
    validation,
    verification,
    warehouse,
)
from rollbook.jobs.reports import REPORTS
from rollbook.plans import metrics
from rollbook.plans.models import Models, StoredModels
from rollbook.session import build_session
from rollbook.sources.folders import read_deliveries
from rollbook.storage.store import Store
from rollbook.streaming import attendance, deliveries, files
from rollbook.streaming.runner import StreamJob

# Read the salt from the environment, because arguments are visible in process lists and job logs.
SALT_ENV_VAR = "ROLLBOOK_SALT"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return 0 if args.command(_CommandContext(args)) else 1
    except RollbookError as error:
        print(f"rollbook: {error}", file=sys.stderr)
        return 2


class _CommandContext:
    """Arguments and resources for one CLI invocation. The Spark session is created lazily."""

    def __init__(self, args: Namespace):
        self.args = args
        self.config = load_config(args.config)

    @cached_property
    def store(self) -> Store:
        spark = SparkSession.getActiveSession() or build_session()
        if self.args.log_level:
            spark.conf.set(events.LOG_LEVEL_KEY, self.args.log_level)
        return Store(spark, self.args.store)

    @cached_property
    def target(self) -> Store:
        return (
            Store(self.store.spark, self.args.target)
            if self.args.target
            else self.store
        )

    @cached_property
    def inbox(self) -> DataFrame:
        return read_deliveries(
            self.store.spark, self.args.inbox, self.config.sources.manifest_name
        )

    @cached_property
    def settings(self) -> BuildSettings:
        salt = os.environ.get(SALT_ENV_VAR, "")
        as_of = self.args.as_of or datetime.now(UTC)
        return BuildSettings(
            salt, as_of, self.args.absence_threshold, self.args.freshness_hours
        )

    @cached_property
    def models(self) -> Models:
        return Models(self.store, self.config, self.settings)


def _cmd_check_config(call: _CommandContext) -> bool:
    """Validate the configuration without starting a job."""
    print(
        f"usable: {len(call.config.feeds)} feeds and {len(call.config.rules)} enabled rules"
    )
    return True


def _cmd_catalog(call: _CommandContext) -> bool:
    """Print the governed metrics as Markdown."""
    print(call.config.metrics.to_markdown())
    return True


def _cmd_ingest(call: _CommandContext) -> bool:
    """Ingest delivered files, deduplicating by content."""
    report = intake.ingest(call.store, call.config, call.inbox, call.args.source)
    return _check_and_report(report.runs, "status = 'completed'")


def _stage(call: _CommandContext) -> bool:
    """Parse landed files into the staging tables."""
    outcomes = staging.stage_landed(call.store, call.config, call.args.run)
    return _check_and_report(outcomes, "status = 'matched'")


def _cmd_load(call: _CommandContext) -> bool:
    """Ingest and stage delivered files."""
    deliveries = flow.ingest_and_stage(
        call.store, call.config, call.inbox, call.args.source
    )
    return _check_and_report(deliveries, "status = 'staged'")


def _cmd_validate(call: _CommandContext) -> bool:
    """Validate staged runs against the data quality rules."""
    report = validation.validate(call.store, call.config, call.args.run)
    if call.args.run is not None:
        results = report.results.drop("rule_result_id", "quality_run_id", "rule_id")
        _print_csv(results)
    return _check_and_report(report.verdicts, "status = 'passed'")


def _cmd_build(call: _CommandContext) -> bool:
    """Build dimensions, facts and marts from the trusted rows."""
    warehouse.build(call.models, call.target, call.args.full_refresh)
    _print_csv(warehouse.get_row_counts(call.target))
    return True


def _cmd_run(call: _CommandContext) -> bool:
    """Ingest, stage, validate and build."""
    deliveries = flow.run_pipeline(
        call.store, call.config, call.settings, call.inbox, call.args.source
    )
    pass_condition = (
        "status IN ('staged', 'nothing_new') AND verdict IS DISTINCT FROM 'failed'"
    )
    return _check_and_report(deliveries, pass_condition)


def _cmd_stream(call: _CommandContext) -> bool:
    """Run a streaming job on incoming delivery folders or Parquet files."""
    job = _STREAM_FACTORIES[call.args.job](call)
    job.start(call.args.arrivals, interval=call.args.every).awaitTermination()
    return True


def _cmd_verify(call: _CommandContext) -> bool:
    """Run all assertions on a built warehouse."""
    expected = verification.read_expected(call.store.spark, call.args.expected)
    report = verification.verify_warehouse(
        call.store, call.config, expected, call.args.absence_threshold
    )
    passed = _check_and_report(report.results, "violation_count = 0")
    if not passed:
        for totals_table in (verification.CORE_TOTALS, verification.MART_TOTALS):
            _check_and_report(call.store.read(totals_table), "passed")
        _output_rows(report.failures, call)
    return passed


def _cmd_audit(call: _CommandContext) -> bool:
    """Check raw file integrity, row counts, and staging and audit table constraints."""
    check_results = [
        _check_and_report(maintenance.audit_raw_area(call.store), "status = 'intact'"),
        _check_and_report(
            staging.record_row_count_audit(call.store, call.config),
            "status != 'mismatched'",
        ),
        _check_and_report(
            verification.check_constraints(call.store, call.config),
            "violation_count = 0",
        ),
    ]
    return all(check_results)


def _cmd_rotate_salt(call: _CommandContext) -> bool:
    """Rebuild the student-level tables with a new salt."""
    return _verify_purge(
        warehouse.rotate_salt(call.models, call.target), "old_key_count = 0"
    )


def _cmd_erase(call: _CommandContext) -> bool:
    """Erase the requested students from all tables and rebuild the warehouse."""
    if bool(call.args.student) == bool(call.args.requests):
        raise RequestError("name either --student or --requests")
    requests = call.args.student or call.store.spark.read.parquet(call.args.requests)
    purge_result = erasure.erase(call.store, call.config, call.settings, requests)
    return _verify_purge(purge_result, "traces_left = 0")


def _cmd_resolve(call: _CommandContext) -> bool:
    """Close quarantine entries corrected by a later trusted delivery."""
    closed_at = call.args.as_of or datetime.now(UTC)
    entries = resolution.resolve_quarantine(call.store, call.config, closed_at)
    _print_csv(entries.groupBy("outcome").count())
    return True


def _cmd_metric(call: _CommandContext) -> bool:
    """Query governed metrics from a built warehouse."""
    models = StoredModels(call.store)
    return _output_rows(
        metrics.query_metrics(
            models, call.config.metrics, call.args.names, call.args.by
        ),
        call,
    )


def _cmd_report(call: _CommandContext) -> bool:
    """Compute a report from the staging, audit and stored fact tables."""
    return _output_rows(
        REPORTS[call.args.report](call.models.on_stored_facts(call.target)), call
    )


def _cmd_compact(call: _CommandContext) -> bool:
    """Compact the small data folders created by frequent writes."""
    for table, folder_count in maintenance.compact(
        call.store, call.config.feeds
    ).items():
        print(f"{table}: gathered {folder_count} folders")
    return True


def _cmd_retired(call: _CommandContext) -> bool:
    """List folders that are no longer referenced by any table."""
    for folder in call.store.retired_folders():
        print(folder)
    return True


def _check_and_report(df: DataFrame, pass_condition: str) -> bool:
    """Print the failing rows and the pass count, and return whether all rows passed."""
    passed_count, total_count = df.selectExpr(
        f"count_if({pass_condition})", "count(*)"
    ).first()
    if passed_count < total_count:
        _print_csv(df.filter(f"({pass_condition}) IS NOT TRUE"))
    print(f"{passed_count} of {total_count} have {pass_condition}")
    return passed_count == total_count


def _verify_purge(purge_result: warehouse.PurgeResult, pass_condition: str) -> bool:
    for folder in purge_result.unexpired:
        print(f"still to expire: {folder}")
    return (
        _check_and_report(purge_result.evidence, pass_condition)
        and not purge_result.unexpired
    )


def _output_rows(df: DataFrame, call: _CommandContext) -> bool:
    if call.args.output:
        df.write.parquet(call.args.output)
    else:
        _print_csv(df)
    return True


def _print_csv(df: DataFrame) -> None:
    """Print all rows as sorted CSV, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.orderBy(*df.columns).toLocalIterator())


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_STREAM_FACTORIES: dict[str, Callable[[_CommandContext], StreamJob]] = {
    "deliveries": lambda call: deliveries.FolderDeliveryJob(
        call.store, call.config, call.settings, call.args.arrivals
    ),
    "intake": lambda call: files.FileIntakeJob(call.store, call.config),
    "staging": lambda call: files.FileStagingJob(call.store, call.config),
    "rules": lambda call: attendance.AttendanceValidationJob(call.store, call.config),
    "repeats": lambda call: attendance.DuplicateMarksJob(call.store, call.config),
    "fact": lambda call: attendance.AttendanceFactJob(
        call.store, call.config, call.settings
    ),
    "daily": lambda call: attendance.DailyAttendanceJob(
        call.store, call.config, call.settings
    ),
}

_OPTIONS = {
    "--store": {
        "required": True,
        "help": "the folder that holds the tables and the raw area",
    },
    "--config": {"help": "a folder of TOML files that replace the packaged ones"},
    "--log-level": {
        "choices": events.LOG_LEVELS,
        "help": "the least level that jobs log",
    },
    "--student": {"help": "one student id"},
    "--requests": {"help": "a Parquet table with a student_id for each request"},
    "--inbox": {
        "required": True,
        "help": "the folder that holds <job>/<delivery>/<file>",
    },
    "--source": {"default": ALL_SOURCES, "help": "a feed, a source system, or all"},
    "--run": {"type": int, "help": "one run id instead of all runs"},
    "--target": {"help": "a separate store for the warehouse"},
    "--full-refresh": {
        "action": "store_true",
        "help": "replace the facts instead of merging",
    },
    "--as-of": {
        "type": _parse_timestamp,
        "help": "when freshness is measured; now by default",
    },
    "--absence-threshold": {
        "type": float,
        "default": BuildSettings.chronic_absence_threshold,
        "help": "the share of missed time at which absence is chronic",
    },
    "--freshness-hours": {
        "type": float,
        "default": BuildSettings.freshness_sla_hours,
        "help": "the age up to which a load counts as fresh",
    },
    "--expected": {"required": True, "help": "the JSON document of expected figures"},
    "names": {"nargs": "+", "metavar": "METRIC", "help": "metrics of one subject"},
    "--by": {
        "nargs": "*",
        "default": [],
        "metavar": "DIMENSION",
        "help": "what to group by",
    },
    "--output": {"help": "a new folder for the whole result, as Parquet"},
    "report": {"choices": REPORTS, "metavar": "REPORT", "help": "one of %(choices)s"},
    "job": {
        "choices": _STREAM_FACTORIES,
        "metavar": "JOB",
        "help": "one of %(choices)s",
    },
    "--arrivals": {
        "required": True,
        "help": "the inbox, or the folder in which Parquet appears",
    },
    "--every": {
        "help": "how often to look, like '5 minutes'; without it, drain and stop"
    },
}
_INTAKE_OPTIONS = ("--store", "--inbox", "--source")
_BUILD_OPTIONS = ("--as-of", "--absence-threshold", "--freshness-hours")

_COMMANDS: dict[str, tuple[Callable[[_CommandContext], bool], Sequence[str]]] = {
    "check-config": (_cmd_check_config, []),
    "catalog": (_cmd_catalog, []),
    "ingest": (_cmd_ingest, _INTAKE_OPTIONS),
    "stage": (_stage, ["--store", "--run"]),
    "load": (_cmd_load, _INTAKE_OPTIONS),
    "validate": (_cmd_validate, ["--store", "--run"]),
    "build": (_cmd_build, ["--store", "--target", "--full-refresh", *_BUILD_OPTIONS]),
    "run": (_cmd_run, [*_INTAKE_OPTIONS, *_BUILD_OPTIONS]),
    "stream": (
        _cmd_stream,
        ["job", "--store", "--arrivals", "--every", *_BUILD_OPTIONS],
    ),
    "verify": (
        _cmd_verify,
        ["--store", "--expected", "--output", "--absence-threshold"],
    ),
    "audit": (_cmd_audit, ["--store"]),
    "rotate-salt": (_cmd_rotate_salt, ["--store", "--target", *_BUILD_OPTIONS]),
    "erase": (_cmd_erase, ["--store", "--student", "--requests", *_BUILD_OPTIONS]),
    "resolve": (_cmd_resolve, ["--store", "--as-of"]),
    "metric": (_cmd_metric, ["names", "--store", "--by", "--output"]),
    "report": (
        _cmd_report,
        ["report", "--store", "--target", "--output", *_BUILD_OPTIONS],
    ),
    "compact": (_cmd_compact, ["--store"]),
    "retired": (_cmd_retired, ["--store"]),
}


def _build_parser() -> ArgumentParser:
    epilog = f"Commands that make tokens read their salt from ${SALT_ENV_VAR}."
    parser = ArgumentParser(prog="rollbook", description=__doc__, epilog=epilog)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*options, "--config", "--log-level"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
