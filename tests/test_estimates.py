"""Test that approximations stay within their error bounds and the risk model fit is optimal."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from rollbook.plans.estimates import estimate_distinct_students, build_student_sketches
from rollbook.queries import estimates, sql
from rollbook.queries.workspace import CUTOFF
from tests.support import plain_files as plain
from tests.support.compare import collect_sorted_rows, run_sql


def assert_close_counts(actual, expected) -> None:
    """Assert that rows match, with a tolerance of 5% (at least 1) on the last column."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for (*_, approx_count), (*_, exact_count) in zip(actual, expected):
        assert abs(approx_count - exact_count) <= max(1, 0.05 * exact_count)


def test_approx_distinct_students_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT date_trunc('month', instructional_date)::DATE AS month_start, district_id, school_id,
            count(*), count(DISTINCT student_id)
        FROM staged_attendance NATURAL JOIN ({sql.load_statement("trusted_positions")})
        GROUP BY ROLLUP (month_start, district_id, school_id) HAVING count(*) > 0"""
    assert_close_counts(
        estimates.approx_distinct_students(spark, folder), run_sql(folder, exact_sql)
    )


def test_large_school_sketches_stay_small_and_ignore_duplicates(spark):
    attendance_df = spark.range(300_000).selectExpr(
        "string(id) AS student_id",
        "DATE '2025-09-01' AS instructional_date",
        "'D' AS district_id",
        "string(id % 2) AS school_id",
    )
    assert (
        build_student_sketches(attendance_df).agg(F.max(length("students"))).first()[0]
        < 17_000
    )
    baseline_df, with_duplicates_df = (
        estimate_distinct_students(build_student_sketches(df)).select(
            "school_id", "approx_students"
        )
        for df in (attendance_df, attendance_df.union(attendance_df).repartition(5))
    )
    assert_close_counts(
        baseline_df, [(None, 300_000)] * 3 + [("0", 150_000), ("1", 150_000)]
    )
    assert collect_sorted_rows(with_duplicates_df) == collect_sorted_rows(baseline_df)


def test_approx_feed_profile_within_tolerance(spark, folder, config):
    month_expr = "date_trunc('month', make_timestamp(epoch_us(ingested_at)))::DATE"
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{feed.dataset}', {month_expr} AS month_start, '{name}', count(*),
                count(*) - count({name}), count(DISTINCT {name})
            FROM staged_{feed.dataset} GROUP BY month_start"""
        for feed in config.feeds
        for name in feed.field_names
    )
    assert_close_counts(
        estimates.approx_feed_profile(spark, folder), run_sql(folder, exact_sql)
    )


def test_approx_score_percentiles_within_tolerance(spark, folder):
    exact_sql = f"""SELECT academic_year, assessment_name, subject, count(*), list(scale_score)
        FROM ({sql.load_statement("fact_assessment")}) GROUP BY ALL"""
    expected = collect_sorted_rows(run_sql(folder, exact_sql))
    actual = collect_sorted_rows(estimates.approx_score_percentiles(spark, folder))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for row, (*_, scores) in zip(actual, expected):
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert estimate in scores
            assert sum(score < estimate for score in scores) <= (quantile + 0.01) * len(
                scores
            )
            assert sum(score <= estimate for score in scores) >= (
                quantile - 0.01
            ) * len(scores)


def test_failure_probabilities_match_reference_gradient_descent(spark, folder):
    missing_file_counts = Counter(
        run_sql(folder, sql.load_statement("rule_required_files"))["run_id"].to_pylist()
    )
    rejects_sql = """SELECT run_id FROM rejected_records JOIN quality_rules USING (rule_id)
        WHERE rule_code = 'source_contract_parse_error'"""
    parse_error_runs = set(run_sql(folder, rejects_sql)["run_id"].to_pylist())
    latest_validations = run_sql(folder, sql.load_statement("latest_validations"))
    validation_statuses = dict(
        collect_sorted_rows(latest_validations.select(["run_id", "status"]))
    )
    train_features, test_features = {}, {}
    for run in plain.load(folder, "load_runs"):
        run_id = run["run_id"]
        features = [
            1,
            missing_file_counts[run_id],
            run_id in parse_error_runs,
            run["status"] != "completed",
        ]
        (train_features if run["started_at"] < CUTOFF else test_features)[
            run_id
        ] = features

    train_run_ids = [
        run_id for run_id in train_features if run_id in validation_statuses
    ]
    x = np.array(
        [train_features[run_id] for run_id in train_run_ids], dtype=float
    ).reshape(-1, 4)
    y = np.array([validation_statuses[run_id] != "passed" for run_id in train_run_ids])
    weights = np.zeros(4)
    for _ in range(50_000 if train_run_ids else 0):
        gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y)
        weights -= 0.5 * (gradient + 0.01 * weights * [0, 1, 1, 1])

    expected = {
        run_id: 1 / (1 + np.exp(-weights @ row))
        for run_id, row in test_features.items()
    }
    actual = dict(
        collect_sorted_rows(estimates.predict_validation_failure(spark, folder))
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_predictions_are_null_without_training_data(spark, sample):
    early_cutoff = CUTOFF.replace(year=2000)
    predictions_df = estimates.predict_validation_failure(
        spark, sample, early_cutoff
    ).select("failure_probability")
    flags_df = estimates.learn_volume_baseline(spark, sample, early_cutoff).select(
        "unusual"
    )
    assert (
        collect_sorted_rows(predictions_df.distinct())
        == collect_sorted_rows(flags_df.distinct())
        == [(None,)]
    )
