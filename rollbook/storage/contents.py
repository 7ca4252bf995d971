"""Table snapshots, made up of immutable Parquet folders.

Folders are stored at ``<store root>/tables/<table>/<write id>``, or, for a partitioned table, one
level further down in ``part=<value>``.
"""

from collections.abc import Collection, Iterable
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.errors import StoreError
from rollbook.storage.files import Location
from rollbook.storage.scratch import folder_writer, partitioned_writer
from rollbook.storage.tables import Table, to_ddl

_PARTITION_COLUMN = "part"

# Fact tables are mostly hex keys. zstd halves their size; Spark's default codec saves nothing.
_CODEC = "zstd"

# Partition value for folders written or seeded without partitioning. They can contain any rows.
UNPARTITIONED = ""


class TableSnapshot(NamedTuple):
    """A table's schema, as DDL, and the folders that contain its data."""

    columns: str
    folders: list[str]

    @classmethod
    def nothing(cls, table: Table) -> Self:
        """Return an empty snapshot for a table that has never been written."""
        if not table.columns:
            raise StoreError(f"{table.name} has not been built yet")
        return cls(table.columns, [])

    @classmethod
    def write(cls, folder: str, table: Table, df: DataFrame) -> Self:
        """Write ``df`` to a new folder and return its snapshot."""
        schema_ddl = to_ddl(df.dtypes)
        if not table.partition:
            folder_writer(df).parquet(folder, compression=_CODEC)
            return cls(schema_ddl, [folder])
        df = df.withColumn(_PARTITION_COLUMN, expr(table.partition))
        partitioned_writer(df, _PARTITION_COLUMN).parquet(folder, compression=_CODEC)
        partition_names = Location(df.sparkSession, folder).subfolders()
        return cls(schema_ddl, [f"{folder}/{name}" for name in partition_names])

    @property
    def partitions(self) -> set[str]:
        """The partition values; only the empty string for an unpartitioned table."""
        return set(map(partition_of, self.folders))

    def within(self, partitions: Collection[str]) -> Self:
        return self.in_folders(
            [f for f in self.folders if partition_of(f) in partitions]
        )

    def holding(self, partitions: Iterable[int]) -> Self:
        """Prune the snapshot to these partitions, keeping any unpartitioned folders."""
        return self.within({UNPARTITIONED, *map(str, partitions)})

    def in_folders(self, folders: list[str]) -> Self:
        return self._replace(folders=folders)

    def plus(self, other: Self) -> Self:
        return self.in_folders(self.folders + other.folders)

    def minus(self, other: Self) -> Self:
        excluded = set(other.folders)
        return self.in_folders(
            [folder for folder in self.folders if folder not in excluded]
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        if not self.folders:
            # LIMIT 0 lets the optimizer eliminate joins against a table that is known to be empty.
            return spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{self.columns}>>)) LIMIT 0"
            )
        return spark.read.schema(self.columns).parquet(*self.folders)

    def scan_by_folder(self, spark: SparkSession) -> DataFrame:
        """Read the rows with ``folder_id``, the last two path segments of each file's folder."""
        folder_id_sql = (
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)"
        )
        return self.scan(spark).withColumn("folder_id", expr(folder_id_sql))

    def with_ids(self, folder_ids: Collection[str]) -> Self:
        """Select folders by id, or all folders if any id is unknown (e.g. for a seeded file)."""
        folders_by_id = {
            "/".join(folder.split("/")[-2:]): folder for folder in self.folders
        }
        if not folders_by_id.keys() >= set(folder_ids):
            return self
        return self.in_folders([folders_by_id[folder_id] for folder_id in folder_ids])


def rebalance_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance ``df`` so that it is written as a small number of evenly sized files.

    Small partitions are coalesced and large ones split. Without this step, each task would write
    a file to every partition. ``df`` only needs the columns used by the partition expression.
    """
    if not table.partition:
        return df.hint("rebalance")
    with_partition_df = df.withColumn(_PARTITION_COLUMN, expr(table.partition))
    return with_partition_df.hint("rebalance", _PARTITION_COLUMN).drop(
        _PARTITION_COLUMN
    )


def partition_of(folder: str) -> str:
    """Return the partition value in a folder's name, or an empty string if unpartitioned."""
    return folder.rpartition("/")[2].partition(f"{_PARTITION_COLUMN}=")[2]
