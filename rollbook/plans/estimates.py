"""Approximate aggregates from bounded-size sketches, for tables too large to recount exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from rollbook.config.feeds import Feed
from rollbook.functions.times import utc_date
from rollbook.operators.relations import union_all

# A sketch has 2^14 registers: at most 8 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

_SKETCH_GRAIN = ("month_start", "district_id", "school_id")


def _hll_sketch_expr(column: str) -> str:
    """Return SQL for a HyperLogLog sketch of any column, hashed first so empty strings count."""
    return f"hll_sketch_agg(if(`{column}` IS NULL, NULL, xxhash64(`{column}`)), {_HLL_LG_CONFIG_K})"


def build_student_sketches(attendance: DataFrame) -> DataFrame:
    """Build a row count and an HLL sketch of student IDs per month, district and school."""
    return (
        attendance.withColumn("month_start", trunc("instructional_date", "month"))
        .groupBy(*_SKETCH_GRAIN)
        .agg(
            count("*").alias("row_count"),
            expr(_hll_sketch_expr("student_id")).alias("students"),
        )
    )


def estimate_distinct_students(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per school, district, month and overall.

    Merges the sketches produced by :func:`build_student_sketches`.
    """
    return sketches.rollup(*_SKETCH_GRAIN).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("students")).alias("approx_students"),
    )


def estimate_score_percentiles(fact_assessment: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per year, assessment and subject."""
    group_cols = ["academic_year", "assessment_name", "subject"]
    percentiles = percentile_approx(
        "scale_score", [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY
    )
    return (
        fact_assessment.groupBy(*group_cols)
        .agg(count("*").alias("event_count"), percentiles.alias("cuts"))
        .selectExpr(
            *group_cols,
            "event_count",
            "cuts[0] AS p10",
            "cuts[1] AS p50",
            "cuts[2] AS p90",
        )
    )


def profile_feeds(staged: Mapping[str, DataFrame], feeds: Sequence[Feed]) -> DataFrame:
    """Compute null and approximate distinct counts per field and ingestion month.

    Each feed is scanned once.
    """

    def profile_expr(name: str) -> str:
        return f"""struct('{name}' AS field_name, count(*) AS row_count,
            count(*) - count(`{name}`) AS null_count,
            hll_sketch_estimate({_hll_sketch_expr(name)}) AS approx_distinct)"""

    month = trunc(utc_date("ingested_at"), "month").alias("month_start")
    return union_all(
        staged[feed.dataset]
        .groupBy(month)
        .agg(expr(f"array({', '.join(map(profile_expr, feed.field_names))}) AS fields"))
        .selectExpr(f"'{feed.dataset}' AS dataset", "month_start", "inline(fields)")
        for feed in feeds
    )
