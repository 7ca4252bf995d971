"""Structured Streaming job base classes with exactly-once micro-batch semantics."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.config import Config
from rollbook.errors import StoreError
from rollbook.storage.batch import WriteBatch
from rollbook.storage.files import Location
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store
from rollbook.storage.tables import Table

FILES_PER_BATCH = 1000
BACKFILL_BATCHES = 3


class StreamJob(ABC):
    """Base class for jobs that stream rows from one source table and publish to a store.

    Spark's checkpoint, located inside the store, guarantees at-least-once delivery. The last
    micro-batch may be replayed after a restart, so :meth:`publish` must be idempotent.
    """

    name: str

    def __init__(self, store: Store, config: Config):
        self.store = store
        self.config = config

    @property
    @abstractmethod
    def source(self) -> Table:
        """The source table of the input files, with the columns that the job reads."""

    def watch(self, input_dir: str, files_per_batch: int) -> DataFrame:
        """Stream files from ``input_dir``, by default as Parquet with the source schema."""
        reader = self.store.spark.readStream.schema(self.source.columns)
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(input_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""
        return stream_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of :meth:`transform`'s output to the store."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Poll ``input_dir`` every ``interval``; if unset, process available files and stop."""
        stream_df = self.watch(input_dir, files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.option(
                "checkpointLocation", f"{self.store.root}/streams/{self.name}"
            )
            .trigger(**trigger)
            .foreachBatch(self.publish)
            .start()
        )

    def backfill(self, input_dir: str, num_batches: int = BACKFILL_BATCHES) -> None:
        """Process the existing files in ``input_dir``, targeting ``num_batches`` micro-batches."""
        file_count = Location(self.store.spark, input_dir).file_count()
        files_per_batch = min(math.ceil(file_count / num_batches), FILES_PER_BATCH)
        self.start(input_dir, max(files_per_batch, 1)).awaitTermination()

    def is_repeat(self, step: str, batch_id: int) -> bool:
        """Return whether ``batch_id`` has already been committed to the store for ``step``."""
        last_batch_id = self.store.progress(step)
        if batch_id < last_batch_id:
            raise StoreError(
                f"the checkpoint of {self.name} is behind the store; restore it"
            )
        return batch_id == last_batch_id


class IdempotentStreamJob(StreamJob):
    """Streaming job that commits each batch ID with its writes and skips replayed batches."""

    @abstractmethod
    def write(self, batch: WriteBatch, scratch: Scratch, batch_df: DataFrame) -> None:
        """Write the output of one micro-batch."""

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_repeat(self.name, batch_id):
            return
        with Scratch(self.store.spark) as scratch, self.store.batch() as batch:
            self.write(batch, scratch, batch_df)
            batch.progress[self.name] = batch_id
