"""A set of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so jobs commit as their last step: Spark writes every change to
a new folder, and one small commit marker then lists the folders that make up each table. A job
that fails before writing its marker has no visible effect, and no folder is ever overwritten.
A store supports any number of readers and one writer at a time.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import StoreError
from rollbook.session import MAX_CONCURRENT_ACTIONS
from rollbook.storage.batch import WriteBatch
from rollbook.storage.contents import TableSnapshot
from rollbook.storage.files import Location, ManagedFolder
from rollbook.storage.scratch import session_path
from rollbook.storage.tables import Table


class Store:
    """The tables under ``root``.

    Without a root the store is temporary: its first write allocates a folder on shared storage,
    which is deleted when the application exits. ``seed`` references existing Parquet data to
    initialize a new store with. That data is never modified, so seeding is a zero-copy clone.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        seed: Mapping[str, TableSnapshot] | None = None,
    ):
        self.spark = spark
        self._root = root and Location(spark, root).absolute()
        self._version = 0
        self._progress: dict[str, int] = {}
        self._tables = dict(seed or {})
        self._written: dict[str, ManagedFolder] = {}

    @property
    def root(self) -> str:
        self._root = self._root or session_path(self.spark)
        return self._root

    def read(self, table: Table) -> DataFrame:
        """Read the table's committed rows. Later writes don't affect the result."""
        return self.contents(table).scan(self.spark)

    def catalog(self) -> Mapping[str, TableSnapshot]:
        """Return the latest committed snapshot of every table, keyed by table name."""
        self._refresh()
        return self._tables

    def contents(self, table: Table) -> TableSnapshot:
        """Return the table's latest committed snapshot."""
        return self.catalog().get(table.name) or TableSnapshot.nothing(table)

    def has(self, table: Table) -> bool:
        """Return whether the table has been written or seeded."""
        return table.name in self.catalog()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table and read it back from storage."""
        with self.batch() as batch:
            batch.replace(table, df)
        return self.read(table)

    def progress(self, stream_name: str) -> int:
        """Return the id of the stream's last committed micro-batch, or -1 if there is none."""
        self._refresh()
        return self._progress.get(stream_name, -1)

    @contextmanager
    def batch(self) -> Iterator[WriteBatch]:
        """Group writes atomically: all are committed when the block exits, none if it raises."""
        self._refresh()
        version = self._version
        snapshots = self._tables
        progress = self._progress
        next_marker = self._marker(version + 1)
        with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
            batch = WriteBatch(self.spark, self._new_folder, snapshots, pool)
            yield batch
            commit = {"tables": batch.finish(), "progress": progress | batch.progress}
        if not next_marker.create_text(json.dumps(commit)):
            raise StoreError(f"another writer changed {self.root}; run the job again")

    def retired_folders(self, tables: Iterable[Table] | None = None) -> list[str]:
        """List folders orphaned by rewrites or failed jobs, for the deployment's retention job."""

        def list_dirs(folder: str) -> list[str]:
            location = Location(self.spark, folder)
            return (
                [f"{folder}/{name}" for name in location.subfolders()]
                if location.exists()
                else []
            )

        active = {
            folder
            for snapshot in self.catalog().values()
            for folder in snapshot.folders
        }
        base_dir = f"{self.root}/tables"
        table_dirs = (
            list_dirs(base_dir)
            if tables is None
            else [f"{base_dir}/{t.name}" for t in tables]
        )
        write_dirs = [path for table_dir in table_dirs for path in list_dirs(table_dir)]
        return [
            leaf
            for path in write_dirs
            for leaf in list_dirs(path) or [path]
            if leaf not in active
        ]

    def expire(self, tables: Iterable[Table]) -> list[str]:
        """Delete the tables' orphaned folders that were written through this instance.

        Return the remaining ones. An earlier run created them, so Rollbook must not delete them.
        """
        remaining = []
        for folder in self.retired_folders(tables):
            parent, _, subfolder = folder.rpartition("/")
            if folder in self._written:
                self._written[folder].remove()
            elif parent in self._written:
                self._written[parent].remove(subfolder)
                if not self._written[parent].subfolders():
                    self._written[parent].remove()
            elif Location(self.spark, folder).file_count():
                remaining.append(folder)
        return remaining

    def _new_folder(self, table: Table) -> str:
        folder = ManagedFolder(self.spark, f"{self.root}/tables/{table.name}")
        self._written[path := folder.absolute()] = folder
        return path

    def _marker(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/published/{version:012d}.json")

    def _refresh(self) -> None:
        """Load the latest commit marker. Versions have no gaps, so exponential search finds it."""
        version = self._version
        step = 1 if self._root else 0
        while step:
            if self._marker(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._version:
            commit = json.loads(self._marker(version).read_text())
            self._tables = {
                name: TableSnapshot(*entry) for name, entry in commit["tables"].items()
            }
            self._progress, self._version = commit["progress"], version
