"""Duplicate key detection for large datasets in which most keys are unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rollbook.operators.sieve import split_by_candidate_keys


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key that appears in more than one row.

    The result includes ``first_row_number``, ``last_row_number`` and ``duplicate_count``, the
    number of rows after the first.
    """
    return (
        df.groupBy(*key)
        .agg(
            F.min("source_row_number").alias("first_row_number"),
            F.max("source_row_number").alias("last_row_number"),
            (count("*") - 1).alias("duplicate_count"),
        )
        .filter("duplicate_count > 0")
    )


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter to a superset of the rows with duplicate keys, at the cost of one extra scan.

    Daily rows normally have unique keys, so grouping by key would shuffle every row. Instead,
    dates are grouped into 64-day buckets with one bit per day, which are partially aggregated
    before the shuffle. Only a bucket with more rows than set bits can contain a duplicate.
    """
    date_col = next(
        (name for name, dtype in df.dtypes if name in key and dtype == "date"), None
    )
    if date_col is None:
        return df
    bucket_key = [
        f"unix_date(`{name}`) >> 6" if name == date_col else f"`{name}`" for name in key
    ]
    bucketed = df.selectExpr("*", f"xxhash64({', '.join(bucket_key)}) AS _stretch")
    distinct_days = (
        f"bit_count(bit_or(coalesce(1L << (unix_date(`{date_col}`) & 63), 0)))"
    )
    buckets = bucketed.groupBy("_stretch").agg(
        expr(f"count(*) > {distinct_days} AS crowded")
    )
    return split_by_candidate_keys(bucketed, buckets.filter("crowded"), ["_stretch"])[
        0
    ].drop("_stretch")
