"""Feed quality reports for data stewards."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from rollbook.config.feeds import Feed, Field
from rollbook.functions.times import hours_between
from rollbook.operators.relations import union_all
from rollbook.operators.repeats import find_duplicate_candidates
from rollbook.operators.trust import get_latest_validations
from rollbook.plans.models import Models


def find_invalid_codes(
    staged: Mapping[str, DataFrame], feeds: Sequence[Feed]
) -> DataFrame:
    """Return each value outside its field's code set, with row and file counts."""

    def check_code(field: Field) -> Column:
        value = col(field.name).cast("string")
        invalid_value = when(~value.isin(*field.codes), value)
        return struct(
            lit(field.name).alias("field_name"), invalid_value.alias("bad_value")
        )

    check_results = union_all(
        staged[feed.dataset].select(
            lit(feed.dataset).alias("dataset"), "source_file_id", inline(array(*checks))
        )
        for feed in feeds
        if (checks := [check_code(field) for field in feed.fields if field.codes])
    )
    return (
        check_results.filter("bad_value IS NOT NULL")
        .groupBy("dataset", "field_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file_id").alias("file_count"),
        )
    )


def profile_feed_grain(
    staged: Mapping[str, DataFrame], feeds: Sequence[Feed]
) -> DataFrame:
    """Count each file's distinct natural keys, duplicate keys and keys with conflicting rows."""

    def profile_feed(feed: Feed) -> DataFrame:
        df = staged[feed.dataset]
        key_cols = ["source_file_id", *feed.natural_key]
        duplicates = (
            find_duplicate_candidates(df, key_cols)
            .groupBy("source_file_id", *feed.field_names)
            .count()
            .groupBy(*key_cols)
            .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
            .filter("copies > 1")
        )
        inputs = [
            df.selectExpr("source_file_id", "1 AS row"),
            duplicates.drop(*feed.natural_key),
        ]
        return union_all(inputs).withColumn("dataset", lit(feed.dataset))

    return (
        union_all(map(profile_feed, feeds))
        .groupBy("dataset", "source_file_id")
        .agg(
            expr("count(row) AS row_count"),
            expr("count(row) - coalesce(sum(copies - 1), 0) AS key_count"),
            expr("count(copies) AS repeated_key_count"),
            expr("count_if(variants > 1) AS conflicting_key_count"),
        )
    )


def trust_funnel(models: Models) -> DataFrame:
    """Count staged, blocked, quarantined, superseded and published rows per dataset and run."""
    lineage_cols = ["run_id", "source_file_id", "source_row_number"]
    staged = union_all(
        df.select(lit(dataset).alias("dataset"), *lineage_cols)
        for dataset, df in models.datasets.items()
    )
    published = [
        models.newest(dataset).selectExpr(
            f"'{dataset}' AS dataset", "run_id", "true AS published"
        )
        for dataset in models.datasets
    ]
    return (
        union_all([models.gate.classify(staged), *published])
        .groupBy("dataset", "run_id")
        .agg(
            expr("count(trust) AS staged_rows"),
            expr("count_if(trust = 'run_blocked') AS run_blocked_rows"),
            expr("count_if(trust = 'quarantined') AS quarantined_rows"),
            expr("count_if(trust = 'trusted') - count(published) AS superseded_rows"),
            expr("count(published) AS published_rows"),
        )
    )


def summarize_quarantine_backlog(
    quarantine: DataFrame, registry: DataFrame, load_runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Report open entries, their maximum age and mean time to resolution per job and rule."""
    is_open = col("resolution_status") == "unresolved"
    oldest_open = F.min(when(is_open, col("detected_at")))
    time_to_close = when(~is_open, hours_between("detected_at", "resolved_at"))
    return (
        quarantine.join(registry.select("rule_id", "rule_code"), "rule_id")
        .join(load_runs.select("run_id", "job_name"), "run_id")
        .groupBy("job_name", "rule_code")
        .agg(
            count("*").alias("entry_count"),
            count_if(is_open).alias("open_count"),
            hours_between(oldest_open, lit(as_of)).alias("oldest_open_hours"),
            avg(time_to_close).alias("mean_hours_to_close"),
        )
    )


def compute_run_row_totals(load_runs: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Sum discovered, loaded and rejected rows per run. The run audit itself counts only files.

    ``row_counts`` holds the recomputed counts for each loaded file. A run with nothing staged
    has null totals.
    """
    totals = (
        row_counts.filter("status != 'not_staged'")
        .groupBy("run_id")
        .agg(
            count("*").alias("staged_files"),
            F.sum("expected_rows").alias("discovered_rows"),
            F.sum("loaded_rows").alias("loaded_rows"),
            F.sum("rejected_rows").alias("rejected_rows"),
        )
        .withColumn("rejection_rate", try_divide("rejected_rows", "discovered_rows"))
    )
    return load_runs.select("run_id", "job_name").join(totals, "run_id", "left")


def compare_validation_results(
    new_results: DataFrame, quality_runs: DataFrame
) -> DataFrame:
    """Compare each run's stored status with ``new_results`` and list the failed blocking rules."""
    blocking_failures = (
        "filter(results, result -> result.blocking AND result.failure_count > 0)"
    )
    rule_codes = (
        f"sort_array(transform({blocking_failures}, result -> result.rule_code))"
    )
    stored = get_latest_validations(quality_runs).selectExpr(
        "run_id", "status AS stored_verdict"
    )
    effect = """CASE WHEN (stored_verdict <=> 'passed') = (size(codes) = 0) THEN 'none'
                     WHEN size(codes) = 0 THEN 'gains_trust' ELSE 'loses_trust' END"""
    return (
        new_results.selectExpr("run_id", f"{rule_codes} AS codes")
        .join(stored, "run_id", "left")
        .selectExpr(
            "run_id",
            "stored_verdict",
            "if(size(codes) = 0, 'passed', 'failed') AS new_verdict",
            f"{effect} AS effect",
            "array_join(codes, ',') AS blocking_rules",
        )
    )
