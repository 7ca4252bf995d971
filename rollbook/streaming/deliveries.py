"""Streaming jobs that process complete deliveries end to end, from intake to the marts."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from rollbook.config import Config
from rollbook.config.settings import BuildSettings
from rollbook.jobs import flow, intake, staging
from rollbook.sources.folders import read_deliveries
from rollbook.storage import tables
from rollbook.storage.scratch import folder_writer
from rollbook.storage.store import Store
from rollbook.streaming.runner import BACKFILL_BATCHES, StreamJob


class _DeliveryJob[Inbox](StreamJob):
    """Lands, stages and validates each batch of deliveries, and then updates the warehouse.

    Intake is committed with the batch id, and later steps read their pending work from the store.
    An interrupted batch therefore resumes where it stopped, and a completed batch is skipped.
    """

    name = "deliveries"
    source = tables.INBOX_FILES.only(["delivery_id"])

    def __init__(
        self, store: Store, config: Config, settings: BuildSettings, inbox: Inbox
    ):
        super().__init__(store, config)
        self._settings = settings
        self._inbox = inbox

    @abstractmethod
    def files_of(self, notifications_df: DataFrame) -> DataFrame:
        """Return all files of the deliveries listed in a micro-batch of notifications."""

    def publish(self, df: DataFrame, batch_id: int) -> None:
        if self.is_repeat(self.name, batch_id):
            return
        if not self.is_repeat(step := f"{self.name}/intake", batch_id):
            intake.ingest(
                self.store, self.config, self.files_of(df), progress={step: batch_id}
            )
        staging.stage_landed(self.store, self.config)
        flow.staged_to_marts(self.store, self.config, self._settings)
        with self.store.batch() as batch:
            batch.progress[self.name] = batch_id


class FolderDeliveryJob(_DeliveryJob[str]):
    """Watches ``<inbox>/<job name>/<delivery>``. A delivery's manifest must be written last."""

    def watch(self, source_path: str, files_per_batch: int) -> DataFrame:
        schema_ddl = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        reader = self.store.spark.readStream.format("binaryFile").schema(schema_ddl)
        manifest_glob = f"{source_path}/*/*/{self.config.sources.manifest_name}"
        df = reader.option("maxFilesPerTrigger", files_per_batch).load(manifest_glob)
        return df.selectExpr(
            "substring_index(substring_index(path, '/', -3), '/', 2) AS path"
        )

    def files_of(self, notifications_df: DataFrame) -> DataFrame:
        manifest_name = self.config.sources.manifest_name
        return read_deliveries(
            self.store.spark, self._inbox, manifest_name, only=notifications_df
        )


class TableDeliveryJob(_DeliveryJob[DataFrame]):
    """Reads deliveries from a table of files, driven by a stream of delivery id notifications."""

    def files_of(self, notifications_df: DataFrame) -> DataFrame:
        return self._inbox.join(notifications_df, "delivery_id", "left_semi")

    def replay(self, num_batches: int = BACKFILL_BATCHES) -> None:
        """Replay the deliveries in arrival order, restarting the stream for each batch."""
        arrivals_df = self._inbox.groupBy("delivery_id").agg(
            unix_seconds(F.min("delivered_at")).alias("second")
        )
        cutoffs = arrivals_df.approxQuantile(
            "second", [n / num_batches for n in range(1, num_batches)], 0.01
        )
        bucket = sum(
            ((col("second") > cutoff).cast("int") for cutoff in cutoffs), lit(0)
        )
        notifications_path = f"{self.store.root}/notices"
        for batch_number in range(len(cutoffs) + 1):
            notifications_df = arrivals_df.filter(bucket == batch_number).select(
                "delivery_id"
            )
            folder_writer(notifications_df).parquet(
                f"{notifications_path}/{batch_number}"
            )
            self.start(
                notifications_path, files_per_batch=(1 << 31) - 1
            ).awaitTermination()
