"""Student privacy controls: small-cell and complementary suppression, and payload redaction."""

from collections.abc import Collection, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    format_string,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rollbook.functions.payloads import (
    parse_json_object,
    get_last_value,
    extract_raw_values,
)
from rollbook.functions.text import normalize_name, text_array
from rollbook.operators.relations import with_computed
from rollbook.storage.scratch import checkpoint


def suppress_small_groups(
    groups: DataFrame,
    group_key: Sequence[str],
    measures: Sequence[str],
    size_col: str,
    min_size: int,
) -> DataFrame:
    """Flag groups with ``size_col`` below ``min_size`` as ``suppressed`` and null their measures.

    The rows are kept so that readers can distinguish a suppressed group from a missing one.
    """
    is_small = col(size_col) < min_size
    masked_measures = [when(~is_small, col(name)).alias(name) for name in measures]
    return groups.select(*group_key, is_small.alias("suppressed"), *masked_measures)


def suppress_recoverable_cells(
    cells: DataFrame,
    table_key: Sequence[str],
    axes: Sequence[str],
    size_col: str,
    min_size: int,
) -> DataFrame:
    """Add ``hidden_round``, the round that suppressed each crosstab cell, or null if publishable.

    Round 0 suppresses the small cells. A single suppressed cell in a row or column can be derived
    from its total, so later rounds also suppress the smallest visible cell there, until nothing
    changes. All crosstabs are processed together by aggregation, so none has to fit in one task.
    """
    cell_key = [*table_key, *axes]
    stack_args = ", ".join(f"'{axis}', string({axis})" for axis in axes)
    visible_cell = when(col("hidden_round").isNull(), struct(size_col, *axes))
    state = checkpoint(
        cells.withColumn("hidden_round", when(col(size_col) < min_size, 0))
    )
    for step in count(1):
        to_suppress = (
            state.selectExpr("*", f"stack({len(axes)}, {stack_args}) AS (axis, line)")
            .groupBy(*table_key, "axis", "line")
            .agg(
                F.count("hidden_round").alias("hidden"),
                F.min(visible_cell).alias("smallest"),
            )
            .filter("hidden = 1 AND smallest IS NOT NULL")
            .select(
                *table_key,
                *(f"smallest.{axis}" for axis in axes),
                lit(step).alias("step"),
            )
            .distinct()
        )
        joined = state.join(to_suppress, cell_key, "left")
        hidden_round = coalesce("hidden_round", "step")
        state = checkpoint(joined.withColumn("hidden_round", hidden_round).drop("step"))
        if not state.filter(col("hidden_round") == step).count():
            return state


def redact_payloads(df: DataFrame, allowed_keys: Collection[str]) -> DataFrame:
    """Replace ``raw_payload`` with a copy containing only the normalised keys in ``allowed_keys``.

    An allow-list is used because undeclared keys could contain arbitrary data.
    """
    payload = col("raw_payload")

    def format_json_member(name: Column) -> Column:
        return format_string(
            '"%s":%s', name, get_last_value(col("names"), col("written"), name)
        )

    keys = coalesce(map_keys(parse_json_object(payload)), text_array([]))
    return (
        df.withColumn("names", transform(keys, normalize_name))
        .withColumn(
            "kept", sort_array(array_intersect("names", text_array(allowed_keys)))
        )
        .transform(
            with_computed, written=when(size("kept") > 0, extract_raw_values(payload))
        )
        .withColumn("members", transform("kept", format_json_member))
        .selectExpr(
            *df.drop("raw_payload").columns,
            "array_join(kept, ',') AS kept_fields",
            "size(array_distinct(names)) - size(kept) AS removed_count",
            "'{' || array_join(members, ',') || '}' AS redacted_payload",
        )
    )
