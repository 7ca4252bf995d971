"""Data marts for monitoring pipeline runs. Missing metrics stay null, never defaulting to zero."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from rollbook.functions.times import hours_between
from rollbook.operators.trust import get_latest_validations

# Readiness score weights for run completion, rule pass rate and freshness.
_SUCCESS_POINTS = 40
_QUALITY_POINTS = 40
_FRESHNESS_POINTS = 20


def build_quality_scorecard(
    load_runs: DataFrame,
    quality_runs: DataFrame,
    rule_results: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Summarize each validated run's latest validation status, warning count and rule pass rate."""
    rule_stats = rule_results.groupBy("quality_run_id").agg(
        expr("count_if(status = 'passed') AS passed_rules"),
        expr("sum(failure_count) FILTER (WHERE severity = 'warning') AS warnings"),
    )
    runs = load_runs.selectExpr("run_id", "job_name", "status AS run_status")
    return (
        get_latest_validations(quality_runs)
        .join(runs, "run_id")
        .join(rule_stats, "quality_run_id", "left")
        .selectExpr(
            "run_id",
            "quality_run_id",
            "job_name",
            "run_status",
            "status AS quality_status",
            "blocking_failure_count AS blocking_error_count",
            "coalesce(warnings, 0) AS warning_count",
            "try_divide(passed_rules, enabled_rule_count) AS data_quality_pass_rate",
            "enabled_rule_count",
            "failure_count",
            "started_at AS quality_started_at",
            "finished_at AS quality_finished_at",
        )
        .select(
            "*",
            hours_between("quality_finished_at", lit(as_of)).alias(
                "data_freshness_hours"
            ),
            lit(as_of).alias("mart_refreshed_at"),
        )
    )


def build_run_health(
    load_runs: DataFrame, source_files: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize each run's success, file counts and hours since its latest file was loaded."""
    file_stats = source_files.groupBy("run_id").agg(
        count("*").alias("source_file_count"),
        expr(
            "max(loaded_at) FILTER (WHERE status = 'loaded') AS latest_source_loaded_at"
        ),
    )
    return (
        load_runs.join(file_stats, "run_id", "left")
        .withColumn("age", hours_between("latest_source_loaded_at", lit(as_of)))
        .selectExpr(
            "run_id",
            "job_name",
            "status AS run_status",
            "if(source_file_count > 0, records_loaded, NULL) AS records_processed",
            "if(source_file_count > 0, records_rejected, NULL) AS records_rejected",
            "double(status = 'completed') AS run_success_rate",
            "source_file_count",
            "latest_source_loaded_at",
            "age AS source_freshness_hours",
            "started_at AS run_started_at",
            "finished_at AS run_finished_at",
        )
        .withColumn("mart_refreshed_at", lit(as_of))
    )


def build_reporting_readiness(
    run_health: DataFrame,
    scorecard: DataFrame,
    fact_assessment: DataFrame,
    sla_hours: float,
) -> DataFrame:
    """Score each run from 0 to 100 based on its success, rule pass rate and freshness."""
    quality_cols = ["blocking_error_count", "warning_count", "data_quality_pass_rate"]
    validations = scorecard.select(
        "run_id", "quality_status", "quality_finished_at", *quality_cols
    )
    assessment_stats = fact_assessment.groupBy("run_id").agg(
        count("*").alias("assessment_event_count"),
        expr("count_if(is_proficient) / count(*) AS assessment_proficiency_rate"),
        F.max("ingested_at").alias("results_ingested_at"),
    )
    points = f"""{_SUCCESS_POINTS} * run_success_rate + {_QUALITY_POINTS} * data_quality_pass_rate
        + {_FRESHNESS_POINTS} * int(source_freshness_hours <= freshness_sla_hours)"""
    # Cast to decimal to remove floating-point error, so that exact halves always round up.
    score = f"double(round(CAST({points} AS decimal(30,9)), 2))"
    updated_at = (
        "greatest(latest_source_loaded_at, quality_finished_at, results_ingested_at)"
    )
    return (
        run_health.join(validations, "run_id", "left")
        .join(assessment_stats, "run_id", "left")
        .withColumn("freshness_sla_hours", lit(float(sla_hours)))
        .selectExpr(
            "run_id",
            "job_name",
            "run_status",
            "quality_status",
            "records_processed",
            "records_rejected",
            *quality_cols,
            "run_success_rate",
            "source_freshness_hours",
            "assessment_event_count",
            "assessment_proficiency_rate",
            f"{score} AS reporting_readiness_score",
            "freshness_sla_hours",
            f"{updated_at} AS source_data_updated_at",
            "mart_refreshed_at",
        )
    )
