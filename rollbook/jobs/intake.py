"""Intake: land delivered files, deduplicated by content, and record file and run audit trails."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollbook.config import Config
from rollbook.config.feeds import ALL_SOURCES, System
from rollbook.jobs import events
from rollbook.operators import intake
from rollbook.operators.relations import join_summary, repartition_for_parallelism
from rollbook.operators.sieve import prefiltered_join
from rollbook.session import create_local_df
from rollbook.sources.folders import RawZone
from rollbook.storage import tables
from rollbook.storage.batch import WriteBatch
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store

# Maximum number of identical files to try uploading before their content is marked as failed.
_MAX_COPY_ATTEMPTS = 3


@dataclass(frozen=True)
class IntakeReport:
    """The file and run audit records written by one intake."""

    files: DataFrame
    runs: DataFrame


def ingest(
    store: Store,
    config: Config,
    inbox: DataFrame,
    source: str = ALL_SOURCES,
    raw: RawZone | None = None,
    progress: Mapping[str, int] | None = None,
) -> IntakeReport:
    """Land the files for the feeds selected by ``source``. Each delivery is one run.

    A delivery with an invalid manifest is rejected entirely. Otherwise files are independent: a
    failed file is recorded, does not roll back the others, and is retried by the next intake.

    Streaming callers pass ``progress``, which is committed with the audit records. Their
    deliveries arrive complete, so duplicate files are ordered by delivery start, not file time.
    """
    feeds = config.sources.select(source)
    raw = raw or RawZone(store.spark, store.root)
    now = datetime.now(UTC)
    with Scratch(store.spark) as scratch, store.batch() as batch:
        register_systems(batch, config.sources.systems)
        fingerprinted = intake.fingerprint_files(inbox, feeds)
        files = scratch.keep(
            intake.with_manifest(fingerprinted, config.sources.manifest_name)
        )
        deliveries = intake.summarize_deliveries(files)
        valid_deliveries = deliveries.filter("manifest_status = 'ok'").drop(
            "job_name", "manifest_status"
        )
        matched_files = files.filter("source_system IS NOT NULL").drop("manifest")
        arrived_at = col("started_at" if progress else "delivered_at")
        eligible_files = join_summary(
            matched_files, valid_deliveries, ["delivery_id"]
        ).withColumn("arrived_at", arrived_at)
        outcomes = land_files(batch, scratch, raw, inbox, eligible_files, now)
        _close_runs(batch, intake.compute_run_outcomes(deliveries, outcomes), now)
        batch.progress.update(progress or {})
    report = IntakeReport(outcomes, batch.written(tables.RUN_ATTEMPTS))
    events.log_intake(store, report.runs, report.files)
    return report


def register_systems(batch: WriteBatch, systems: Sequence[System]) -> None:
    """Insert the configured source systems that are not yet in the store."""
    rows = [
        (s.code, s.name, s.description, s.data_category, s.enabled) for s in systems
    ]
    configured_systems = create_local_df(
        batch.spark, rows, tables.SOURCE_SYSTEMS.columns
    )
    batch.append_absent(tables.SOURCE_SYSTEMS, configured_systems)


def land_files(
    batch: WriteBatch,
    scratch: Scratch,
    raw: RawZone,
    inbox: DataFrame,
    files: DataFrame,
    now: datetime,
) -> DataFrame:
    """Upload the fingerprinted ``files`` with new content, then record and return every outcome.

    Files are uploaded before the audit records are committed. If the job fails in between, the
    next intake finds the content already stored and only writes the audit records.
    """
    known_files = batch.read(tables.SOURCE_FILES).unionByName(
        batch.read(tables.ARCHIVED_FILES)
    )
    uploads = create_local_df(
        batch.spark, [], "inbox_file_id bigint, upload_error string"
    )
    for _ in range(_MAX_COPY_ATTEMPTS):
        files_with_uploads = files.join(uploads, "inbox_file_id", "left")
        landing_plan = scratch.keep(
            intake.plan_landing(files_with_uploads, known_files)
        )
        pending_files = intake.select_upload_candidates(landing_plan).join(
            uploads, "inbox_file_id", "left_anti"
        )
        results = scratch.keep(raw.upload(_attach_file_content(pending_files, inbox)))
        uploads = uploads.union(results)
        if results.filter("upload_error IS NOT NULL").isEmpty():
            break
    outcomes = intake.compute_file_outcomes(
        landing_plan, uploads.filter("upload_error IS NOT NULL")
    )
    batch.append(tables.FILE_ATTEMPTS, outcomes.withColumn("attempted_at", lit(now)))
    attempts = batch.written(tables.FILE_ATTEMPTS)
    batch.upsert(
        tables.SOURCE_FILES,
        attempts.filter("outcome != 'skipped'").selectExpr(
            "*",
            "inbox_file_id AS source_file_id",
            "delivery_id AS run_id",
            "file_name AS original_filename",
            "delivered_at AS discovered_at",
            "if(outcome = 'loaded', attempted_at, NULL) AS loaded_at",
            "outcome AS status",
            "NULL AS row_count",
        ),
    )
    return attempts


def _attach_file_content(files: DataFrame, inbox: DataFrame) -> DataFrame:
    """Select each file's source path, or join in table-held content, shuffling it at most once."""
    upload_columns = ["inbox_file_id", "object_path", "sha256_checksum", "contested"]
    if "origin" in files.columns:
        return repartition_for_parallelism(
            files.select(*upload_columns, "origin"), "inbox_file_id"
        )
    contents = inbox.select("inbox_file_id", "content")
    return prefiltered_join(contents, files.select(upload_columns), ["inbox_file_id"])


def _close_runs(batch: WriteBatch, outcomes: DataFrame, now: datetime) -> None:
    attempts = outcomes.withColumn("attempted_at", lit(now))
    batch.append(tables.RUN_ATTEMPTS, attempts)
    existing_runs = batch.read(tables.LOAD_RUNS).selectExpr(
        "run_id AS delivery_id", "records_loaded"
    )
    batch.upsert(
        tables.LOAD_RUNS,
        attempts.join(existing_runs, "delivery_id", "left").selectExpr(
            "delivery_id AS run_id",
            "job_name",
            "started_at",
            "attempted_at AS finished_at",
            "status",
            "discovered_files AS records_discovered",
            "coalesce(records_loaded, 0) + uploaded_files AS records_loaded",
            "failed_files AS records_rejected",
            "error_message",
        ),
    )
