"""Store maintenance: small-file compaction and raw zone integrity checks."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rollbook.config.feeds import Feed
from rollbook.operators.intake import CONTENT_KEY
from rollbook.operators.relations import union_all
from rollbook.plans.models import MODEL_TABLES
from rollbook.session import run_concurrently
from rollbook.sources.folders import RawZone
from rollbook.storage import tables
from rollbook.storage.contents import UNPARTITIONED, rebalance_for_write, partition_of
from rollbook.storage.files import Location
from rollbook.storage.store import Store
from rollbook.storage.tables import Table

RAW_AREA_AUDIT = Table("raw_area_audit", (*CONTENT_KEY, "object_path"))

# Target output file size. Folders smaller than this are candidates for compaction.
TARGET_FILE_BYTES = 128 << 20


def compact(store: Store, feeds: Sequence[Feed] = ()) -> dict[str, int]:
    """Compact the small folders left by frequent writes and return the number compacted per table.

    Rows are unchanged. The replaced folders then appear in :meth:`Store.retired_folders`.
    """
    compacted_counts = {}
    known_tables = [*MODEL_TABLES.values(), *map(tables.staged, feeds)]
    tables_by_name = {
        table.name: table
        for table in [*known_tables, tables.SEEN_MARKS, tables.SCHOOL_DAILY_ATTENDANCE]
    }
    with store.batch() as batch:
        for name, contents in store.catalog().items():
            table = tables_by_name.get(name, Table(name))
            if table.partition:
                contents = contents.minus(contents.within([UNPARTITIONED]))
            if folder_sizes := _find_small_folders(store, contents.folders):
                small_folders = contents.in_folders([*folder_sizes])
                df = small_folders.scan(store.spark)
                num_files = math.ceil(sum(folder_sizes.values()) / TARGET_FILE_BYTES)
                compacted = (
                    rebalance_for_write(df, table)
                    if table.partition
                    else df.coalesce(num_files)
                )
                batch.replace_folders(table, small_folders, compacted)
                compacted_counts[name] = len(folder_sizes)
    return compacted_counts


def audit_raw_area(store: Store) -> DataFrame:
    """Read every raw zone object and reconcile it with the file audit by content and path.

    ``status`` is ``intact``; ``lost`` for a landed file that is missing, modified or moved; or
    ``unrecorded`` for content that no intake wrote to that path.
    """
    loaded_files = store.read(tables.SOURCE_FILES).filter("status = 'loaded'")
    inventory = (
        RawZone(store.spark, store.root).inventory().withColumn("found", lit(True))
    )
    status_expr = """CASE WHEN count(found) = 0 THEN 'lost'
                     WHEN count(source_file_id) = 0 THEN 'unrecorded' ELSE 'intact' END AS status"""
    objects = (
        union_all([loaded_files, inventory])
        .groupBy(*RAW_AREA_AUDIT.key)
        .agg(expr(status_expr))
    )
    return store.replace(
        RAW_AREA_AUDIT, objects.select(*CONTENT_KEY, "status", "object_path")
    )


def _find_small_folders(store: Store, folders: list[str]) -> dict[str, int]:
    """Return the size of each small folder in partitions that contain more than one."""
    sizes = run_concurrently(
        store.spark, lambda folder: Location(store.spark, folder).size(), folders
    )
    small_folders = {
        folder: size for folder, size in zip(folders, sizes) if size < TARGET_FILE_BYTES
    }
    counts_by_partition = Counter(map(partition_of, small_folders))
    return {
        folder: size
        for folder, size in small_folders.items()
        if counts_by_partition[partition_of(folder)] > 1
    }
