"""Batched table writes: overwrite, append, and upsert by key."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rollbook.errors import StoreError
from rollbook.operators.relations import Narrowing, null_safe_join, anti_join
from rollbook.operators.sieve import build_common_key_filter, split_by_candidate_keys
from rollbook.storage.contents import TableSnapshot, rebalance_for_write
from rollbook.storage.tables import Table, to_ddl

# Maximum number of superseded keys a merge broadcasts. Above this, it shuffles candidate matches.
_BROADCAST_KEYS = 500_000


class _TableChange(NamedTuple):
    """The data added by one write, and the resulting snapshot of the full table."""

    added: TableSnapshot
    table: TableSnapshot


class WriteBatch:
    """Uncommitted writes, at most one per table, that run concurrently in the background."""

    def __init__(
        self,
        spark: SparkSession,
        folder_factory: Callable[[Table], str],
        snapshots: Mapping[str, TableSnapshot],
        pool: ThreadPoolExecutor,
    ):
        self.spark = spark
        self.progress: dict[str, int] = {}
        self._new_folder = folder_factory
        self._held = dict(snapshots)
        self._pool = pool
        self._changes: dict[str, Future[_TableChange]] = {}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._start(table, _conform_to_schema(table, df), lambda existing, added: added)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._start(table, self._fitting(table, df), TableSnapshot.plus)

    def append_absent(
        self, table: Table, df: DataFrame, within: Narrowing | None = None
    ) -> None:
        """Append the rows whose key is not yet in the table. Requires one row per key.

        ``within`` filters the existing rows to those that can share a key with ``df``.
        """
        if self.has(table):
            existing_df = self.read(table)
            df = anti_join(
                df, within(existing_df) if within else existing_df, table.key
            )
        self.append(table, df)

    def upsert(
        self, table: Table, df: DataFrame, newest_by: Sequence[str] = ()
    ) -> None:
        """Insert new keys and update existing ones, deleting none. Requires one row per key.

        With ``newest_by``, a row replaces the existing one only if it is greater in those columns.
        """

        def merge(existing: TableSnapshot, added: TableSnapshot) -> TableSnapshot:
            overlap = existing.within(added.partitions)
            if not overlap.folders:
                return existing.plus(added)
            return existing.minus(overlap).plus(
                self._settle(table, overlap, added, newest_by)
            )

        self._start(table, self._fitting(table, df), merge)

    def replace_folders(self, table: Table, old: TableSnapshot, df: DataFrame) -> None:
        """Replace the table's folders listed in ``old`` with the rows of ``df``."""
        df = self._fitting(table, df)
        self._start(table, df, lambda existing, added: existing.minus(old).plus(added))

    def drop(self, table: Table) -> None:
        """Drop the table from the store if it exists."""
        self._held.pop(table.name, None)

    def has(self, table: Table) -> bool:
        """Return whether the table existed before this batch."""
        return table.name in self._held

    def contents(self, table: Table) -> TableSnapshot:
        """Return the table's snapshot as it will be once this batch is committed."""
        if table.name in self._changes:
            return self._changes[table.name].result().table
        return self._held.get(table.name) or TableSnapshot.nothing(table)

    def read(self, table: Table) -> DataFrame:
        """Read the snapshot returned by :meth:`contents`."""
        return self.contents(table).scan(self.spark)

    def written(self, table: Table) -> DataFrame:
        """Read back from storage only the rows that this batch wrote to the table."""
        return self._changes[table.name].result().added.scan(self.spark)

    def changed_partitions(self, table: Table) -> DataFrame:
        """Read all rows, existing and new, in the partitions that this batch wrote to."""
        change = self._changes[table.name].result()
        return change.table.within(change.added.partitions).scan(self.spark)

    def finish(self) -> dict[str, TableSnapshot]:
        """Wait for every write and return the snapshots of all tables."""
        return self._held | {
            name: future.result().table for name, future in self._changes.items()
        }

    def _start(
        self,
        table: Table,
        df: DataFrame,
        combine: Callable[[TableSnapshot, TableSnapshot], TableSnapshot],
    ) -> None:
        """Write ``df`` in the background, then ``combine`` the existing and new snapshots."""
        if table.name in self._changes:
            raise StoreError(f"{table.name} is written twice in one batch")

        def write() -> _TableChange:
            added = TableSnapshot.write(self._new_folder(table), table, df)
            existing = self._held.get(table.name) or added.in_folders([])
            return _TableChange(added, combine(existing, added))

        self._changes[table.name] = self._pool.submit(
            inheritable_thread_target(self.spark)(write)
        )

    def _settle(
        self,
        table: Table,
        existing: TableSnapshot,
        added: TableSnapshot,
        newest_by: Sequence[str],
    ) -> TableSnapshot:
        """Merge two snapshots, dropping the superseded row for each key present in both.

        Only keys are joined, and only folders that contain a superseded row are rewritten.
        """
        combined = existing.plus(added)
        old_df = existing.scan_by_folder(self.spark)
        new_df = added.scan_by_folder(self.spark)
        superseded_df = _find_superseded_rows(
            old_df, new_df, table.key, newest_by
        ).persist()
        try:
            counts_by_folder = dict(
                superseded_df.groupBy("folder_id").count().collect()
            )
            if not counts_by_folder:
                return combined
            affected = combined.with_ids(counts_by_folder)
            df = affected.scan_by_folder(self.spark)
            if sum(counts_by_folder.values()) <= _BROADCAST_KEYS:
                merged_df = anti_join(
                    df, broadcast(superseded_df), superseded_df.columns
                )
            else:
                candidates_df, rest_df = split_by_candidate_keys(
                    df, superseded_df, superseded_df.columns
                )
                unmatched_df = anti_join(
                    candidates_df, superseded_df.hint("merge"), superseded_df.columns
                )
                merged_df = rest_df.unionByName(
                    rebalance_for_write(unmatched_df, table)
                )
            rewritten = TableSnapshot.write(
                self._new_folder(table), table, merged_df.drop("folder_id")
            )
            return combined.minus(affected).plus(rewritten)
        finally:
            superseded_df.unpersist()

    def _fitting(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema and check that it matches the stored schema."""
        df = _conform_to_schema(table, df)
        if self.has(table) and (stored_ddl := self._held[table.name].columns) != to_ddl(
            df.dtypes
        ):
            raise StoreError(
                f"{table.name} has columns {stored_ddl}, not {to_ddl(df.dtypes)}"
            )
        return df


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast the table's declared columns, if it has any."""
    if not table.columns:
        return df
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in table.fields)
    )


def _find_superseded_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key_columns: Sequence[str],
    newest_by: Sequence[str],
) -> DataFrame:
    """Return each key present on both sides, with the ``folder_id`` of its superseded row."""
    version_sql = (
        f"struct({', '.join(newest_by)})" if newest_by else "CAST(NULL AS int)"
    )
    filter_common_keys = build_common_key_filter(old_df, new_df, key_columns)
    old_df = filter_common_keys(old_df)
    new_df = filter_common_keys(new_df).hint("merge")
    matched_df = null_safe_join(
        old_df.selectExpr(
            *key_columns, f"{version_sql} AS old_version", "folder_id AS old_folder"
        ),
        new_df.selectExpr(
            *key_columns, f"{version_sql} AS new_version", "folder_id AS new_folder"
        ),
        key_columns,
        "inner",
    )
    superseded_folder_sql = "if(old_version >= new_version, new_folder, old_folder)"
    return matched_df.selectExpr(*key_columns, f"{superseded_folder_sql} AS folder_id")
