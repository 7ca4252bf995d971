"""Isolated temporary stores and default parameters for the queries."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import default_config
from rollbook.config.settings import BuildSettings
from rollbook.plans.models import Models
from rollbook.storage import tables
from rollbook.storage.contents import TableSnapshot
from rollbook.storage.store import Store
from rollbook.storage.tables import Table

# For synthetic data only: a known salt exposes its tokens to dictionary attacks.
DEMO_SETTINGS = BuildSettings(salt="demo-salt", as_of=datetime(2026, 6, 1, tzinfo=UTC))

# Default timestamp for splitting history into earlier and later runs.
CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)


def table_path(folder: str, table: Table) -> str:
    """Return a table's export path, which may be a single Parquet file or a directory."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an exported table using its declared schema."""
    return spark.read.schema(table.columns).parquet(table_path(folder, table))


def create_temp_store(
    spark: SparkSession, seed: Mapping[str, TableSnapshot] | None = None
) -> Store:
    """Create an isolated store containing only ``seed``, scoped to the application's lifetime."""
    return Store(spark, seed=seed)


def create_intake_store(spark: SparkSession, folder: str) -> Store:
    """Create a store seeded only with the exported file audit, which tracks already loaded content."""
    return create_temp_store(
        spark,
        {
            tables.ARCHIVED_FILES.name: _get_exported_contents(
                folder, tables.SOURCE_FILES
            )
        },
    )


def create_history_store(
    spark: SparkSession, folder: str, include: Sequence[Table] = ()
) -> Store:
    """Create a store seeded with the exported staging, audit and quarantine tables.

    If ``include`` is non-empty, only those tables are seeded.
    """
    seed_tables = include or [
        *map(tables.staged, default_config().feeds),
        *tables.AUDIT_TABLES,
    ]
    return create_temp_store(
        spark,
        {table.name: _get_exported_contents(folder, table) for table in seed_tables},
    )


def create_history_models(
    spark: SparkSession, folder: str, settings: BuildSettings = DEMO_SETTINGS
) -> Models:
    """Create the warehouse models backed by a store from :func:`create_history_store`."""
    return Models(create_history_store(spark, folder), default_config(), settings)


def _get_exported_contents(folder: str, table: Table) -> TableSnapshot:
    return TableSnapshot(table.columns, [table_path(folder, table)])
