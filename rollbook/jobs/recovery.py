"""Recovery drills: inject a failure into a job, rerun it, and report the resulting store state."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.config import Config
from rollbook.jobs import intake, staging
from rollbook.operators.intake import CONTENT_KEY
from rollbook.operators.relations import union_all
from rollbook.sources.folders import RawZone
from rollbook.sources.objects import FolderClient
from rollbook.storage import tables
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store


class _SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def simulate_intake_recovery(
    store: Store, config: Config, inbox: DataFrame, failing_name: str
) -> DataFrame:
    """Ingest with uploads of ``failing_name`` forced to fail, then retry with healthy storage.

    Returns each file's outcome for both attempts and its number of copies in the raw zone.
    """

    def put_with_failure(client: FolderClient, paths: Sequence[str], *content) -> None:
        if paths[0].rpartition("/")[2].startswith(failing_name):
            raise OSError("the upload was refused, as part of a recovery drill")
        client.put(paths, *content)

    failing_raw_zone = RawZone(store.spark, store.root, put_with_failure)
    first_attempt = intake.ingest(store, config, inbox, raw=failing_raw_zone).files
    second_attempt = intake.ingest(store, config, inbox).files
    copy_counts = (
        RawZone(store.spark, store.root).inventory().groupBy(*CONTENT_KEY).count()
    )
    return (
        first_attempt.selectExpr(
            "inbox_file_id", *CONTENT_KEY, "outcome AS first_outcome"
        )
        .join(
            second_attempt.selectExpr("inbox_file_id", "outcome AS second_outcome"),
            "inbox_file_id",
        )
        .join(copy_counts, list(CONTENT_KEY), "left")
        .selectExpr(
            "inbox_file_id",
            "first_outcome",
            "second_outcome",
            "coalesce(count, 0) AS stored_copies",
        )
    )


def simulate_staging_crash(store: Store, config: Config, files: DataFrame) -> None:
    """Simulate a crash that leaves one feed staged and the next written but not reconciled."""
    staging.stage(store, config.feeds[:1], files)
    with suppress(_SimulatedCrash), Scratch(
        store.spark
    ) as scratch, store.batch() as batch:
        for parsed in staging.parse_pending(store, scratch, config.feeds[1:2], files):
            staging.write_records(batch, parsed, datetime.now(UTC))
            raise _SimulatedCrash


def simulate_staging_recovery(
    store: Store, config: Config, files: DataFrame
) -> DataFrame:
    """Interrupt staging, rerun it twice, and return the result of :func:`summarise_staged_files`."""
    simulate_staging_crash(store, config, files)
    for _ in range(2):
        staging.stage(Store(store.spark, store.root), config.feeds, files)
    return summarise_staged_files(store, config)


def summarise_staged_files(store: Store, config: Config) -> DataFrame:
    """Return the row counts, row number sum and reconciliation count per file with stored data."""
    stored_dfs = [
        store.read(tables.RECONCILIATIONS).select("source_file_id", "dataset"),
        store.read(tables.REJECTED_RECORDS).selectExpr(
            *tables.SOURCE_ROW_KEY, "false AS loaded"
        ),
        *(
            store.read(tables.staged(feed)).selectExpr(
                *tables.SOURCE_ROW_KEY, "true AS loaded"
            )
            for feed in config.feeds
        ),
    ]
    return (
        union_all(stored_dfs)
        .groupBy("source_file_id")
        .agg(
            expr("max(dataset) AS dataset"),
            expr("count_if(loaded) AS loaded_rows"),
            expr("count_if(NOT loaded) AS rejected_rows"),
            expr("coalesce(sum(source_row_number), 0) AS row_number_sum"),
            expr("count(dataset) AS reconciliation_rows"),
        )
    )
