"""Reconciliation of control totals between the source feeds and the warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, count, count_if, lit

from rollbook.config.expected import ExpectedFigures, HeadlineMetrics
from rollbook.functions.numbers import exact_ratio
from rollbook.operators.relations import union_all
from rollbook.plans.facts import MINUTES_PER_DAY, is_proficient
from rollbook.plans.models import ModelSource
from rollbook.plans.student_marts import is_chronically_absent
from rollbook.session import create_local_df

# Expected rates have six decimal places; the warehouse may differ by one unit in the last place.
_DECIMALS = 6
_TOLERANCE = 0.000001

# Map each count metric to (source feed, identifier column, model to reconcile against).
_COUNT_METRICS = {
    "student_count": ("students", "student_id", "dim_student"),
    "enrollment_count": ("enrollments", "enrollment_id", "fact_enrollment"),
    "assessment_event_count": ("assessments", "assessment_event_id", "fact_assessment"),
}


def compute_control_totals(
    staged: Mapping[str, DataFrame], threshold: float
) -> DataFrame:
    """Compute each run's six control totals directly from its staged rows."""
    students = _aggregate_attendance(
        staged["attendance"].groupBy("run_id", "student_id"), threshold
    )
    assessments = staged["assessments"].withColumn(
        "proficient", is_proficient().cast("int")
    )
    metric_inputs = union_all(
        [
            staged["students"].selectExpr("run_id", "1 AS student_count"),
            staged["enrollments"].selectExpr("run_id", "1 AS enrollment_count"),
            assessments.selectExpr(
                "run_id", "1 AS assessment_event_count", "proficient"
            ),
            students.selectExpr(
                "run_id", "days", "minutes", "int(chronic) AS absent", "1 AS seen"
            ),
        ]
    )

    def compute_rate(numerator_col: str, denominator: Column) -> Column:
        rounded = bround(exact_ratio(F.sum(numerator_col), denominator), _DECIMALS)
        return coalesce(rounded.cast("double"), lit(0.0))

    return metric_inputs.groupBy("run_id").agg(
        *(count(name).alias(name) for name in _COUNT_METRICS),
        compute_rate("minutes", F.sum("days") * MINUTES_PER_DAY).alias(
            "attendance_rate"
        ),
        compute_rate("absent", F.sum("seen")).alias("chronic_absence_rate"),
        compute_rate("proficient", F.sum("assessment_event_count")).alias(
            "assessment_proficiency_rate"
        ),
    )


def derive_expected_totals(
    staged: Mapping[str, DataFrame], threshold: float
) -> ExpectedFigures:
    """Derive expected totals when sources provide none, assuming all staged rows are correct."""
    entities = {
        name: staged[dataset].select(identifier).dropna().distinct()
        for name, (dataset, identifier, _) in _COUNT_METRICS.items()
    }
    attendance = staged["attendance"].withColumnRenamed("student_id", "student_key")
    fractions = _compute_metric_fractions(
        entities, attendance, staged["assessments"], threshold
    )
    value = F.round(exact_ratio(F.col("part"), F.col("whole")), _DECIMALS).cast(
        "double"
    )
    years = union_all(
        staged[d].select("academic_year") for d in ("enrollments", "assessments")
    )
    first_year = years.selectExpr(
        "'school_year' AS metric_name", "min(academic_year) AS text"
    )
    metrics_df = union_all(
        [fractions.select("metric_name", value.alias("value")), first_year]
    )
    rows_by_metric = {row.metric_name: row for row in metrics_df.collect()}
    year = rows_by_metric.pop("school_year").text
    days = int(rows_by_metric.pop("instructional_days").value)
    metrics = HeadlineMetrics(
        **{name: row.value for name, row in rows_by_metric.items()}
    )
    return ExpectedFigures(True, year, days, metrics)


def reconcile_core_totals(
    models: ModelSource, expected: ExpectedFigures, threshold: float
) -> DataFrame:
    """Reconcile seven metrics and the earliest school year. A null on either side passes."""
    entities = {name: models[model] for name, (_, _, model) in _COUNT_METRICS.items()}
    fractions = _compute_metric_fractions(
        entities, models["fact_daily_attendance"], models["fact_assessment"], threshold
    )
    actual = fractions.selectExpr(
        "metric_name", "try_divide(part, whole) AS actual_value"
    )
    year = models["dim_academic_year"].agg(
        lit("school_year").alias("metric_name"),
        F.min("academic_year").alias("actual_year"),
        lit(expected.school_year).cast("string").alias("expected_year"),
    )
    comparisons = [
        _compare_totals(actual, expected.numbers(), unknown_passes=True),
        year.selectExpr("*", "(actual_year = expected_year) IS NOT FALSE AS passed"),
    ]
    return union_all(comparisons).selectExpr("* EXCEPT (passed)", "passed")


def reconcile_mart_totals(models: ModelSource, expected: ExpectedFigures) -> DataFrame:
    """Reconcile four mart totals against their expected values. An empty mart fails."""
    expected_metrics = expected.metrics
    checks = {
        "enrolled_student_count": (
            "mart_enrollment_trends",
            "sum(enrolled_student_count)",
            expected_metrics.student_count,
        ),
        "attendance_rate": (
            "mart_attendance_summary",
            "try_divide(sum(attended_days), sum(possible_attendance_days))",
            expected_metrics.attendance_rate,
        ),
        "chronic_absenteeism_rate": (
            "mart_chronic_absenteeism",
            "try_divide(sum(chronically_absent_student_count), sum(enrolled_student_count))",
            expected_metrics.chronic_absence_rate,
        ),
        "instructional_days": (
            "fact_daily_attendance",
            "count(DISTINCT instructional_date)",
            expected.instructional_days,
        ),
    }
    actual = union_all(
        models[model].selectExpr(
            f"'{name}' AS metric_name", f"double({agg_expr}) AS actual_value"
        )
        for name, (model, agg_expr, _) in checks.items()
    )
    expected_values = {name: value for name, (_, _, value) in checks.items()}
    return _compare_totals(actual, expected_values, unknown_passes=False)


def _aggregate_attendance(grouped: GroupedData, threshold: float) -> DataFrame:
    totals = grouped.agg(
        count("*").alias("days"), F.sum("minutes_attended").alias("minutes")
    )
    chronic = is_chronically_absent(F.col("days"), F.col("minutes"), threshold)
    return totals.withColumn("chronic", chronic)


def _compute_metric_fractions(
    entities: Mapping[str, DataFrame],
    attendance: DataFrame,
    assessments: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return seven metrics as numerator ``part`` and denominator ``whole`` for exact division."""
    # Grouping sets produce per-student and per-day rows in a single scan of attendance.
    group_cols = ["student_key", "instructional_date"]
    subtotals = _aggregate_attendance(
        attendance.groupingSets([[col] for col in group_cols], *group_cols), threshold
    )
    student_filter = "FILTER (WHERE instructional_date IS NULL)"
    attendance_metrics = subtotals.selectExpr(
        f"""stack(3,
            'attendance_rate', sum(minutes) {student_filter},
                {MINUTES_PER_DAY} * sum(days) {student_filter},
            'chronic_absence_rate', count_if(chronic) {student_filter}, count(*) {student_filter},
            'instructional_days', count(instructional_date), 1L) AS (metric_name, part, whole)"""
    )
    proficiency = assessments.agg(
        lit("assessment_proficiency_rate").alias("metric_name"),
        count_if(is_proficient()).alias("part"),
        count("*").alias("whole"),
    )
    counts = [
        df.selectExpr(f"'{name}' AS metric_name", "count(*) AS part", "1L AS whole")
        for name, df in entities.items()
    ]
    return union_all([*counts, attendance_metrics, proficiency])


def _compare_totals(
    actual: DataFrame, expected_values: Mapping[str, float | None], unknown_passes: bool
) -> DataFrame:
    expected = create_local_df(
        actual.sparkSession,
        expected_values.items(),
        "metric_name string, expected_value double",
    )
    within_tolerance = (
        F.abs(F.col("actual_value") - F.col("expected_value")) <= _TOLERANCE
    )
    joined = actual.join(expected, "metric_name")
    return joined.withColumn("passed", coalesce(within_tolerance, lit(unknown_passes)))
