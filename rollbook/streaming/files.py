"""Per-file streaming jobs, which don't finalize runs. Complete deliveries use a separate stream."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rollbook.config.feeds import ALL_SOURCES
from rollbook.jobs import staging
from rollbook.jobs.intake import land_files
from rollbook.operators import intake
from rollbook.sources.folders import RawZone
from rollbook.storage import tables
from rollbook.storage.batch import WriteBatch
from rollbook.storage.scratch import Scratch
from rollbook.streaming.runner import IdempotentStreamJob, StreamJob

# Placeholder for the school year in object paths, since only a delivery's manifest provides it.
_UNKNOWN_YEAR = "unassigned"


class FileIntakeJob(IdempotentStreamJob):
    """Lands files on arrival, deduplicated by content, without waiting for a manifest.

    The file audit table holds the deduplication state, so unlike streaming state it never expires.
    """

    name = "file_intake"
    source = tables.INBOX_FILES

    def write(self, batch: WriteBatch, scratch: Scratch, df: DataFrame) -> None:
        feeds = self.config.sources.select(ALL_SOURCES)
        files_df = intake.fingerprint_files(
            df.filter("content IS NOT NULL"), feeds
        ).drop("content")
        matched_df = files_df.filter("source_system IS NOT NULL")
        raw_zone = RawZone(self.store.spark, self.store.root)
        incoming_df = scratch.keep(matched_df).withColumns(
            {"school_year": lit(_UNKNOWN_YEAR), "arrived_at": col("delivered_at")}
        )
        land_files(batch, scratch, raw_zone, df, incoming_df, datetime.now(UTC))

    def contents(self) -> DataFrame:
        """Return the arrival count and landed file for each distinct file content seen so far."""
        return (
            self.store.read(tables.FILE_ATTEMPTS)
            .groupBy(*intake.CONTENT_KEY)
            .agg(
                expr("max(file_size_bytes) AS file_size_bytes"),
                expr("count(*) AS arrival_count"),
                expr("any(outcome = 'loaded') AS landed"),
                expr(
                    "min(inbox_file_id) FILTER (WHERE outcome = 'loaded') AS landed_file_id"
                ),
            )
        )


class FileStagingJob(StreamJob):
    """Parses, stages and reconciles each file as it arrives."""

    name = "file_staging"
    source = tables.INBOX_FILES

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return staging.to_landed_files(stream_df)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Stage the files. Staging skips processed files, so replays need no batch id check."""
        staging.stage(self.store, self.config.feeds, df)
