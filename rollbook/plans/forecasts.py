"""Two small regression models that help data stewards prioritize deliveries for review.

Each is fitted on runs before a cutoff and returned as a single-row table to store and score with.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, when

from rollbook.config import Config
from rollbook.functions.text import matches_glob
from rollbook.operators.trust import get_latest_validations
from rollbook.session import create_local_df

RISK_FEATURES = ("missing_files", "has_parse_errors", "not_completed")

_RIDGE_PENALTY = 0.005
_MAX_NEWTON_STEPS = 100


def compute_delivery_volumes(
    load_runs: DataFrame, source_files: DataFrame, config: Config
) -> DataFrame:
    """Return ``roster_rows`` and ``attendance_rows`` for each run that staged both files."""

    def sum_row_counts(dataset: str) -> Column:
        is_dataset_file = matches_glob(
            col("original_filename"), config.feed(dataset).file_pattern
        )
        return F.sum(when(is_dataset_file, col("row_count")))

    return (
        source_files.filter("status = 'loaded'")
        .groupBy("run_id")
        .agg(
            sum_row_counts("students").alias("roster_rows"),
            sum_row_counts("attendance").alias("attendance_rows"),
        )
        .dropna()
        .join(load_runs.select("run_id", "started_at"), "run_id")
    )


def fit_volume_baseline(volumes: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit ``rows_per_student`` as the least-squares slope through the origin; null without data."""
    slope = """try_divide(sum(double(roster_rows) * attendance_rows),
                          sum(double(roster_rows) * roster_rows)) AS rows_per_student"""
    return volumes.filter(col("started_at") < cutoff).selectExpr(slope)


def score_volumes(
    volumes: DataFrame, model: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Flag runs whose attendance row count deviates from the roster-based prediction.

    ``tolerance`` is the allowed deviation, as a fraction of the predicted count.
    """
    expected = col("rows_per_student") * col("roster_rows")
    return (
        volumes.drop("started_at")
        .withColumn(
            "rows_per_student", lit(model.first().rows_per_student).cast("double")
        )
        .withColumn("expected_rows", expected)
        .withColumn(
            "unusual", F.abs(col("attendance_rows") - expected) > expected * tolerance
        )
    )


def build_risk_features(
    load_runs: DataFrame, missing_files: DataFrame, parse_errors: DataFrame
) -> DataFrame:
    """Build each run's pre-validation features from its missing files, parse errors and status."""
    missing_file_counts = missing_files.groupBy("run_id").count()
    parse_error_flags = parse_errors.selectExpr("run_id", "1 AS unparsed").distinct()
    return (
        load_runs.join(missing_file_counts, "run_id", "left")
        .join(parse_error_flags, "run_id", "left")
        .selectExpr(
            "run_id",
            "started_at",
            "coalesce(count, 0) AS missing_files",
            "coalesce(unparsed, 0) AS has_parse_errors",
            "int(status != 'completed') AS not_completed",
        )
    )


def fit_failure_risk(
    features: DataFrame, quality_runs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit a ridge logistic regression that predicts whether a run's latest validation fails.

    The weights are null unless both classes are present. The features have low cardinality, and
    the counts per feature combination are sufficient statistics. Spark computes them in one
    pass, so only a few dozen counts are collected to the driver.
    """
    labels = get_latest_validations(quality_runs).selectExpr(
        "run_id", "status != 'passed' AS failed"
    )
    counts = (
        features.filter(col("started_at") < cutoff)
        .join(labels, "run_id")
        .groupBy(*RISK_FEATURES)
        .agg(count("*"), count_if("failed"))
    )
    data = np.array(counts.collect(), dtype=float).reshape(-1, len(RISK_FEATURES) + 2)
    feature_matrix = data[:, :-2]
    run_counts = data[:, -2]
    failure_counts = data[:, -1]
    terms = ("intercept", *RISK_FEATURES)
    weights = [None] * len(terms)
    if 0 < failure_counts.sum() < run_counts.sum():
        weights = _fit_logistic_weights(
            feature_matrix, run_counts, failure_counts
        ).tolist()
    schema = ", ".join(f"{term} double" for term in terms)
    return create_local_df(features.sparkSession, [tuple(weights)], schema)


def score_failure_risk(features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each run's probability of failing validation."""
    weights = {
        term: lit(w).cast("double") for term, w in model.first().asDict().items()
    }
    log_odds = sum(
        (weights[name] * col(name) for name in RISK_FEATURES), weights["intercept"]
    )
    return features.select(
        "run_id", (1 / (1 + exp(-log_odds))).alias("failure_probability")
    )


def _fit_logistic_weights(
    x: np.ndarray, run_counts: np.ndarray, failure_counts: np.ndarray
) -> np.ndarray:
    """Minimize L2-regularized mean log loss by Newton's method. The intercept is not penalized."""
    design = np.column_stack([np.ones(len(x)), x])
    run_share = run_counts / run_counts.sum()
    failure_share = failure_counts / run_counts.sum()
    ridge = np.array([0.0] + [2 * _RIDGE_PENALTY] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        prob = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (run_share * prob - failure_share) + ridge * weights
        hessian = (design.T * (run_share * prob * (1 - prob))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        # Damp the step so no log odds change by more than 1, which prevents overshooting.
        weights -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-12:
            break
    return weights
