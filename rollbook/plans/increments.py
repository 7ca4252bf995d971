"""Change detection and classification for incremental merges into the fact tables.

New deliveries are not the only source of change: a reversed validation result or a new quarantine
entry can reinstate a much older version of an attendance record, so a time-based watermark is not
enough. Instead, a merge keeps a small index of which files have records in which slices, along
with each file's audit state, and recomputes the slices of files whose state has changed.
Staged attendance is read only from partitions that are new or contain such a slice.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, broadcast, col, expr, lit, when, xxhash64

from rollbook.operators.relations import null_safe_join, union_all, anti_join
from rollbook.operators.sieve import prefiltered_join
from rollbook.operators.trust import TrustedRowFilter
from rollbook.session import create_local_df
from rollbook.storage.contents import UNPARTITIONED, TableSnapshot
from rollbook.storage.tables import SOURCE_ROW_KEY, ATTENDANCE_WEEK_SQL, Table

# A slice is one week of one school. All versions of an attendance record fall in the same slice,
# so slices can be merged independently.
SLICE_KEY = ("school_id", "week")

_FILE_KEY = ("run_id", "source_file_id")


def get_partition_versions(snapshot: TableSnapshot) -> dict[str, str]:
    """Map each partition to a hash of its folder list, which changes whenever its rows do."""

    def hash_partition(partition: str) -> str:
        return hashlib.sha256(
            str(sorted(snapshot.within([partition]).folders)).encode()
        ).hexdigest()

    return {partition: hash_partition(partition) for partition in snapshot.partitions}


def build_attendance_index(
    spark: SparkSession, table: Table, snapshot: TableSnapshot
) -> DataFrame:
    """Index staged attendance by partition, file and slice.

    ``marks`` is a digest of the records and ``edition`` is the partition version. Staged rows are
    immutable, so hashing their lineage columns is enough to detect changes in content.
    """
    unpartitioned = snapshot.within([UNPARTITIONED])
    attendance = union_all(
        [
            unpartitioned.scan(spark).withColumn("partition", lit(UNPARTITIONED)),
            snapshot.minus(unpartitioned)
            .scan(spark)
            .selectExpr("*", f"string({table.partition}) partition"),
        ]
    )
    lineage_hash = xxhash64("staging_row_id", "source_row_number", "ingested_at")
    versions = create_local_df(
        spark,
        get_partition_versions(snapshot).items(),
        "partition string, edition string",
    )
    return (
        attendance.withColumn("week", expr(ATTENDANCE_WEEK_SQL))
        .groupBy("partition", *_FILE_KEY, *SLICE_KEY)
        .agg(bit_xor(lineage_hash).alias("marks"))
        .join(broadcast(versions), "partition")
    )


def with_trust_digest(index: DataFrame, trust_filter: TrustedRowFilter) -> DataFrame:
    """Add ``trust``, a digest of each file's audit state, or null if the whole file is excluded."""
    quarantine_digests = trust_filter.held_blocks.groupBy("source_file_id").agg(
        bit_xor(xxhash64("block", "held_rows")).alias("held")
    )
    trust_expr = """if(run_started_at IS NULL OR source_system IS NULL, NULL,
        xxhash64(run_started_at, source_system, held)) AS trust"""
    joined = trust_filter.in_passed_runs(index, "left").join(
        quarantine_digests, "source_file_id", "left"
    )
    return joined.selectExpr(*index.columns, trust_expr)


def find_changed_slices(index: DataFrame, previous_index: DataFrame) -> DataFrame:
    """Return the slices whose trusted records have changed, with their current ``partitions``."""
    state_hash = when(col("trust").isNotNull(), xxhash64(*_FILE_KEY, "marks", "trust"))
    return (
        union_all([index, previous_index.drop("partition")])
        .groupBy(*SLICE_KEY)
        .agg(
            bit_xor(state_hash).alias("difference"),
            expr(
                "collect_set(partition) FILTER (WHERE trust IS NOT NULL) AS partitions"
            ),
        )
        .filter("difference != 0")
        .drop("difference")
    )


def find_affected_files(index: DataFrame, previous_index: DataFrame) -> DataFrame:
    """Return the ``source_file_id`` of files whose records may have become the latest version.

    Such a file is new, has changed, or shares a slice with previously trusted records whose state
    has changed. A latest record in any other file was also the latest before, so is already stored.
    """
    current, previous = (
        df.filter("trust IS NOT NULL") for df in (index, previous_index)
    )
    join_keys = [*_FILE_KEY, *SLICE_KEY, "marks", "trust"]
    added = anti_join(current, previous, join_keys)
    removed = anti_join(previous, current, join_keys)
    return union_all(
        [added, null_safe_join(current, removed, SLICE_KEY, "left_semi")]
    ).select("source_file_id")


def read_attendance_slices(slices: DataFrame, snapshot: TableSnapshot) -> DataFrame:
    """Read staged attendance for the slices returned by :func:`find_changed_slices`.

    The result includes every trusted version and may include untrusted ones. Only partition names
    and weeks are collected to the driver, and the calendar keeps their number small.
    """
    week_partitions = slices.selectExpr("week", "explode(partitions) AS partition")
    weeks, partitions = week_partitions.selectExpr(
        "collect_set(week)", "collect_set(partition)"
    ).first()
    attendance = snapshot.within(partitions).scan(slices.sparkSession)
    candidates = attendance.withColumn("week", expr(ATTENDANCE_WEEK_SQL)).filter(
        col("week").isin(weeks)
    )
    return prefiltered_join(candidates, slices, SLICE_KEY, "left_semi").select(
        attendance.columns
    )


def classify_merge_changes(
    after: DataFrame, before: DataFrame, trust_filter: TrustedRowFilter, key: str
) -> DataFrame:
    """Label each row of a merged fact table with its change type.

    ``change`` is ``inserted``, ``updated``, ``unchanged``, or ``retained`` for a row that is
    no longer trusted and has no trusted version to replace it.
    """
    source_row_expr = f"struct({', '.join(SOURCE_ROW_KEY)})"
    change_expr = f"""CASE WHEN earlier IS NULL THEN 'inserted'
                      WHEN earlier != {source_row_expr} THEN 'updated'
                      WHEN lost IS NULL THEN 'unchanged' ELSE 'retained' END AS change"""
    # Classify rows without the long fact keys, so those are shuffled once and never sorted.
    lineage_cols = ["run_id", *SOURCE_ROW_KEY]
    untrusted = trust_filter.classify(after.select(lineage_cols)).filter(
        "trust != 'trusted'"
    )
    untrusted = untrusted.selectExpr(*lineage_cols, "true AS lost").distinct()
    return (
        prefiltered_join(
            after.select(key, *lineage_cols).dropna(subset=lineage_cols),
            untrusted,
            lineage_cols,
            "left",
        )
        .join(
            before.selectExpr(key, f"{source_row_expr} AS earlier").hint(
                "shuffle_hash"
            ),
            key,
            "left",
        )
        .selectExpr(f"{key} AS fact_key", *lineage_cols, change_expr)
    )
