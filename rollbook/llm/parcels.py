"""Pack many small records into a few rows to reduce shuffle overhead.

A parcel is a row with a ``shard`` number and one binary column per field, holding that field's
values for all of its records. Spark then shuffles one row per slice and shard, not one per record.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.llm.arrays import (
    to_binary_array,
    flatten_strings,
    mix64,
    find_run_offsets,
)
from rollbook.llm.tasks import Batches, Columns


def pack_records(keys: np.ndarray, num_shards: int, *fields: np.ndarray) -> Columns:
    """Hash-partition records by 64-bit key into parcels, preserving their order within each shard."""
    shard_ids = (mix64(keys.view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_offsets(shard_ids[order])
    packed = (
        to_binary_array(field[order].view(np.uint8), offsets * field.itemsize)
        for field in fields
    )
    return [shard_ids[order[offsets[:-1]]].astype(np.int32), *packed]


def repartition_by_shard(parcels: DataFrame, num_shards: int) -> DataFrame:
    """Repartition parcels so that each shard has its own partition."""
    return parcels.repartitionById(num_shards, col("shard"))


def unpack_records(batches: Batches, **fields: type) -> list[np.ndarray]:
    """Unpack batches of parcels into one array per field; ``fields`` maps names to NumPy dtypes."""
    buffers = {name: [np.zeros(0, np.uint8)] for name in fields}
    for batch in batches:
        for name in fields:
            buffers[name].append(flatten_strings(batch[name])[0])
    return [np.concatenate(buffers[name]).view(dtype) for name, dtype in fields.items()]
