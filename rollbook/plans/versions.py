"""Record deduplication. Each delivery adds a version of a record, and only the latest is kept."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, shiftleft

from rollbook.config.feeds import Feed
from rollbook.operators.relations import latest_per_key
from rollbook.storage.tables import SOURCE_ROW_KEY

# Columns that trace a warehouse row back to its source record.
ORIGIN_COLUMNS = ("run_id", *SOURCE_ROW_KEY, "source_system", "run_started_at")
LINEAGE_COLUMNS = (*ORIGIN_COLUMNS, "source_schema_version", "ingested_at")

# Hash bits used to order rows within a partition value: first by school, then by entity
# (the non-date fields of the natural key).
_SCHOOL_BITS, _OWNER_BITS = 24, 16

# Sorting this many rows takes about 250 MB, which avoids spilling to disk.
_ROWS_PER_TASK = 1_000_000


def record_key(feed: Feed) -> list[Column | str]:
    """Return the deduplication key: the natural key with a numeric prefix for faster sorting."""
    return [_sort_prefix(feed), *feed.natural_key]


def version_order(feed: Feed) -> list[str]:
    """Return the version ordering columns: run start, source timestamp if any, source row key."""
    timestamp_cols = ["recorded_at"] if "recorded_at" in feed.field_names else []
    return ["run_started_at", *timestamp_cols, *SOURCE_ROW_KEY]


def get_latest_versions(trusted: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest trusted row for each natural key of the feed."""
    return latest_per_key(trusted, record_key(feed), version_order(feed))


def get_latest_versions_sorted(
    trusted: DataFrame, feed: Feed, partition_expr: str, row_count: int
) -> DataFrame:
    """Deduplicate like :func:`get_latest_versions`, range-partitioning by ``partition_expr``.

    ``partition_expr`` is a SQL expression over the natural key, such as an output partition value.
    A single shuffle serves both deduplication and partitioning, and reads rows in file order,
    where their lineage columns compress best. Validation rules allow each key only once per
    trusted file, which bounds the number of versions in a task.

    Rows from one school share their lineage and most keys. Clustering them keeps compression
    stable regardless of the number of schools; a large school is still split across tasks. Inputs
    small enough to sort in one task are partitioned by ``partition_expr`` alone, so that no
    partition value is split across tasks.
    """
    key_fields = [field for field in feed.fields if field.name in feed.natural_key]
    entity_hash = F.hash(
        lit(0), *(field.name for field in key_fields if field.type != "date")
    )
    school_hash = F.hash(
        lit(0), *(field.name for field in key_fields if field.name == "school_id")
    )
    range_key = expr(partition_expr).cast("long")
    if row_count > _ROWS_PER_TASK:
        for hash_col, bits in ((school_hash, _SCHOOL_BITS), (entity_hash, _OWNER_BITS)):
            range_key = shiftleft(range_key, bits) + pmod(hash_col, 1 << bits)
    keyed = trusted.withColumn("_slot", range_key)
    num_partitions = math.ceil(row_count / _ROWS_PER_TASK)
    if num_partitions > trusted.sparkSession.sparkContext.defaultParallelism:
        partitioned = keyed.repartitionByRange(num_partitions, "_slot")
    else:
        partitioned = keyed.repartitionByRange("_slot")
    return latest_per_key(
        partitioned, ["_slot", *feed.natural_key], version_order(feed)
    ).drop("_slot")


def _sort_prefix(feed: Feed) -> Column:
    """Build a numeric sort prefix that distinguishes most keys, avoiding string comparisons.

    The date occupies the low bits, so a student's attendance records stay contiguous and
    compress well.
    """
    key_fields = [field for field in feed.fields if field.name in feed.natural_key]
    hash_args = ", ".join(
        ["0", *(f"`{field.name}`" for field in key_fields if field.type != "date")]
    )
    date_xor = "".join(
        f" ^ unix_date(`{field.name}`)" for field in key_fields if field.type == "date"
    )
    return expr(f"shiftleft(xxhash64({hash_args}), 24){date_xor}")
