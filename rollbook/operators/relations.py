"""General-purpose relational operators that tolerate data skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, desc, expr, inline, row_number, struct

type Narrowing = Callable[[DataFrame], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, *conditions: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality, plus any additional SQL ``conditions``."""
    aliases = {name: f"_right_{name}" for name in key}
    key_conditions = [f"`{name}` <=> `{alias}`" for name, alias in aliases.items()]
    join_condition = expr(" AND ".join([*key_conditions, *conditions]))
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant equi-join to a ``summary`` that was aggregated on ``key``.

    A plain join would reuse the aggregate's partitioning, which prevents adaptive query
    execution (AQE) from splitting skewed partitions or detecting that the summary is small enough
    to broadcast. A null-safe comparison forces a new shuffle of the summary, enabling both.
    """
    return null_safe_join(rows, summary.dropna(subset=list(key)), key, how)


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe equality."""
    return null_safe_join(rows, other.select(*key), key, "left_anti")


def latest_per_key(
    rows: DataFrame, key: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by ``order_by`` descending.

    Spark also applies the one-row limit before the shuffle, so a hot key shuffles one row per
    input partition. Unlike ``max_by`` on a struct, this preserves column pruning.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc, order_by))
    ranked = rows.withColumn("_rank", row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    group: Sequence[str],
    block: Column,
    position: Column,
) -> DataFrame:
    """Add column ``name`` with the aggregate of ``value`` over the group's strictly earlier rows.

    Rows are ordered by ``block``, then by the non-null integer ``position``. ``agg_func`` must
    be able to combine its own partial results, like ``max``, ``min`` and ``sum``.

    A single window over the group would sort a skewed group in one task. Instead, each block is
    pre-aggregated and only those partial results are accumulated per group. Each block is then
    windowed independently, seeded with an extra row holding the aggregate of all earlier blocks.
    """
    block_key = [*group, "_block"]
    bucketed = rows.withColumns(
        {"_block": block, "_position": position, "_value": value}
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*group).orderBy("_block").rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*block_key).orderBy("_position").rangeBetween(*frame_bounds)
    )
    seed_rows = (
        bucketed.groupBy(*block_key)
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(preceding_blocks))
        .filter("_value IS NOT NULL")
    )
    return (
        union_all([bucketed, seed_rows])
        .withColumn(name, agg_func("_value").over(preceding_rows))
        .filter("_position IS NOT NULL")
        .drop("_block", "_position", "_value")
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once.

    Predicate pushdown inlines a derived column's whole expression into the filter, evaluating it
    again. Emitting the columns from a generator acts as a pushdown barrier.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def repartition_for_parallelism(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition small rows that cost far more to process than Spark estimates from their size."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *key
    )
