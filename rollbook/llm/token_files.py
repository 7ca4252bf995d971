"""Read and write a tokenized corpus as ORC files sorted by ``doc_id``.

ORC stores the token ids with integer run-length encoding, in stripes that tasks read independently.
Because files and rows are sorted, the min/max ``doc_id`` statistics of each stripe and row group
support range filters, and a Bloom filter per row group supports point lookups.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, spark_partition_id

from rollbook.llm.arrays import to_list_array
from rollbook.llm.corpus import prepare_texts
from rollbook.llm.tasks import Batches, Columns, map_partitions, slice_batches
from rollbook.llm.token_ids import Encoder

# A shard is the output of one write task; shard_start is a document's token offset within it.
_ROW_SCHEMA = "doc_id long, shard_start long, n_tokens long, ids array<int>"

_SLICE_BYTES = 7 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Encode each full text with a ``tokenizers`` file, append ``end_id`` and write the token ids.

    ``path`` must not exist. No other special token is added, so a null or empty text is stored as
    ``end_id`` alone. Texts are range-partitioned by ``doc_id`` in a single shuffle before encoding.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    encode = partial(_encode, tokenizer_broadcast, end_id)
    sorted_texts = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens_df = map_partitions(sorted_texts, encode, _ROW_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    tokens_df.write.options(**orc_options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes. Token ids are never shuffled: only one
    total per shard is accumulated and broadcast.
    """
    tokens_df = spark.read.schema(f"{_ROW_SCHEMA}, shard int").orc(path)
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets = (
        tokens_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .select(
            "shard",
            coalesce(F.sum("total").over(preceding_shards), lit(0)).alias("before"),
        )
    )
    return tokens_df.join(broadcast(shard_offsets), "shard", "left").selectExpr(
        "doc_id", "before + shard_start AS start", "n_tokens", "ids"
    )


def _encode(shared: Broadcast, end_id: int, batches: Batches) -> Iterator[Columns]:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    tokens_written = 0
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield batch["doc_id"], tokens_written + offsets[:-1], np.diff(
            offsets
        ), to_list_array(ids, offsets)
        tokens_written += len(ids)
