"""Bloom filter joins that match a few rows of a wide table without shuffling the rest.

The lookup keys are hashed into a Bloom filter, stored as a table of 64-bit words. Its size is
bounded regardless of the number of keys, so it can always be broadcast. It has no false
negatives, and a false positive rate of about 2% at three million keys. With far more keys it
saturates, which only affects performance because an exact join always follows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, xxhash64

from rollbook.operators.relations import Narrowing, join_summary, union_all

# Maximum number of 64-bit words (one per row) in a Bloom filter: 4 MB in total.
_WORDS = 1 << 19


def split_by_candidate_keys(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup`` and the rest."""
    dtypes = dict(df.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'CAST(`{name}` AS {dtypes[name]})' for name in key)})"
    )
    word_index = expr(f"{key_hash} & {_WORDS - 1}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom = lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    bloom = broadcast(bloom)
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def among(lookup: DataFrame, *key: str) -> Narrowing:
    """Return a transform that keeps rows whose key is in ``lookup``, allowing false positives."""
    return lambda df: split_by_candidate_keys(df, lookup, key)[0]


def build_common_key_filter(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> Narrowing:
    """Return a transform that keeps rows whose key is in both tables, allowing false positives.

    Only key hashes are shuffled. The key columns must have the same types in both tables.
    """
    key_hash = xxhash64(*key).alias("_hash")
    hashes = union_all(
        df.select(key_hash, lit(bit).alias("_side"))
        for bit, df in ((1, left), (2, right))
    )
    common_hashes = (
        hashes.groupBy("_hash").agg(bit_or("_side").alias("_side")).filter("_side = 3")
    )
    return lambda df: among(common_hashes, "_hash")(df.select("*", key_hash)).drop(
        "_hash"
    )


def prefiltered_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run an ``inner``, ``left_semi``, ``left`` or ``left_anti`` join, shuffling only candidates.

    Pass materialized tables: ``lookup`` is scanned twice, as is ``df`` for the last two join types.
    Use ``by`` to prefilter on other columns that are equal in matching rows. Columns with lower
    cardinality than the join key keep the Bloom filter from saturating.
    """
    candidates, unmatched = split_by_candidate_keys(df, lookup, by or key)
    joined = join_summary(candidates, lookup, key, how)
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined
