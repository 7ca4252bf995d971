"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import gc
import uuid
from collections.abc import Iterable
from typing import Self

from pyspark import SparkFiles
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rollbook.errors import ConfigError
from rollbook.session import run_concurrently, set_conf_if_unset
from rollbook.storage.files import ManagedFolder

# Maximum partitions a task writes concurrently. Only rows for additional partitions are sorted.
_MAX_OPEN_FILES = 32


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        # Use Spark's working directory, which is under spark.local.dir and is cleared on shutdown.
        checkpoint_dir = SparkFiles.getRootDirectory()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` eagerly and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def folder_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that omits ``_SUCCESS``, for a new folder read only after the write ends."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def partitioned_writer(df: DataFrame, column: str) -> DataFrameWriter:
    """Return a :func:`folder_writer` partitioned by ``column``.

    Without concurrent output writers, Spark would first sort each task's rows, spilling to disk.
    """
    set_conf_if_unset(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    )
    return folder_writer(df).partitionBy(column)


def session_path(spark: SparkSession) -> str:
    """Return an unused path on shared storage that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "scratch-")
    folder.remove_at_exit()
    return f"{folder.absolute()}/data"


def materialize_for_session(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that it stays readable after the job that produced it returns."""
    path = session_path(df.sparkSession)
    folder_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger GC, as Spark keeps a finished shuffle's files until its plan is garbage collected."""
    gc.collect()
    spark._jvm.System.gc()


class Scratch:
    """A job's temporary tables, deleted when the job ends because they can hold personal data."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), "scratch-")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet for reuse by multiple readers.

        Unlike a checkpoint, the copy is columnar and has size statistics, so readers can prune it
        and Spark broadcasts it exactly when it is small enough.
        """
        return self.keep_union([df])

    def keep_each(self, dfs: Iterable[DataFrame]) -> list[DataFrame]:
        """Materialize several DataFrames concurrently with :meth:`keep`."""
        return run_concurrently(self._spark, self.keep, dfs)

    def keep_union(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Materialize DataFrames with the same schema and return their union; see :meth:`keep`.

        They are written concurrently. In a single plan, a branch that needs no shuffle would wait
        for the shuffles of all the others.
        """

        def write(df: DataFrame) -> tuple[str, StructType]:
            path = f"{self._folder.absolute()}/{uuid.uuid4().hex}"
            folder_writer(df).parquet(path)
            return path, df.schema

        paths, schemas = zip(*run_concurrently(self._spark, write, dfs))
        return self._spark.read.schema(schemas[0]).parquet(*paths)
