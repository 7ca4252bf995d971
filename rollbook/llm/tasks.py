"""Helpers for running NumPy code over partitions, a few megabytes of text at a time."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import sizes_to_offsets, iter_row_slices
from rollbook.session import limit_arrow_batches

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# A slice has at most 2 ** ROW_BITS rows, so a row index and a hash can be packed into one integer.
ROW_BITS = 14
SLICE_BYTES = 2 << 20

_BUCKETS_PER_ROW = 1 << 14


def slice_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES, texts: Sequence[str] = ("text",)
) -> Batches:
    """Slice batches so that their ``texts`` columns fit in ``max_bytes``. Texts are never split."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64) for name in texts
        )
        for row_slice in iter_row_slices(
            sizes_to_offsets(row_sizes), max_bytes, 1 << ROW_BITS
        ):
            yield batch[row_slice]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with exactly this schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. ``schema`` is the output schema as a DDL string.

    If the session has no Arrow batch size limit, this sets one suitable for text data.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    limit_arrow_batches(df.sparkSession)

    def process_partition(batches):
        release_memory()
        yield from (to_record_batch(result, arrow_schema) for result in func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release freed memory to the OS from Arrow's pool and, with glibc, from NumPy's heap.

    Workers are reused, so even idle ones would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` independently to each slice of texts, using :func:`map_partitions`."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, max_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        batch = pa.concat_batches(group.to_batches())
        return pa.Table.from_batches([to_record_batch(func(batch), arrow_schema)])

    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def count_hash_buckets(
    texts: DataFrame,
    hash_func: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> np.ndarray:
    """Count the hashes in each bucket across all texts. ``num_buckets`` must be a power of two.

    Each task pre-aggregates into a local table, and the tables are summed in chunks. The shuffle
    and result sizes depend on ``num_buckets``, not on the texts or on hot keys.
    """

    def count_partition(batches: Batches) -> Iterator[Columns]:
        bucket_counts = np.zeros(num_buckets, np.int64)
        for batch in slice_batches(batches):
            np.add.at(bucket_counts, hash_to_bucket(hash_func(batch), num_buckets), 1)
        for start in range(0, num_buckets, _BUCKETS_PER_ROW):
            chunk = bucket_counts[start : start + _BUCKETS_PER_ROW]
            if max_count := chunk.max():
                downcast = chunk.astype(np.min_scalar_type(max_count))
                yield [start], [downcast.dtype.str], [downcast.tobytes()]

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        totals = {}
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], row["type"]).astype(np.int64)
                totals[row["start"]] = totals.get(row["start"], 0) + counts
        return (([start], [total.tobytes()]) for start, total in totals.items())

    partial_counts = map_partitions(
        texts, count_partition, "start long, type string, counts binary"
    )
    merged_counts = map_partitions(
        partial_counts.repartition("start"), merge_counts, "start long, counts binary"
    )
    bucket_counts = np.zeros(num_buckets, np.int64)
    for start, counts in merged_counts.collect():
        bucket_counts[start : start + _BUCKETS_PER_ROW] = np.frombuffer(
            counts, np.int64
        )
    return bucket_counts


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to its bucket index in :func:`count_hash_buckets`."""
    return hashes.view(np.int64) & (num_buckets - 1)
