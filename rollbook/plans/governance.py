"""Data governance for published metrics: a catalog of definitions and file-level lineage."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rollbook.config import Config
from rollbook.functions.times import coalesce_end_date
from rollbook.operators.relations import union_all
from rollbook.operators.trust import get_latest_validations
from rollbook.plans.models import MODEL_TABLES, Models
from rollbook.plans.student_marts import GRAIN
from rollbook.session import create_local_df
from rollbook.storage import tables
from rollbook.storage.tables import SOURCE_ROW_KEY, Table

CATALOG = Table("governance_catalog", ("name",))

_CATALOG_SCHEMA = """name string, kind string, version string, source_table string, grain_columns string,
    privacy_class string, description string, grain string, refresh_expectation string"""
_FILE_KEY = ("run_id", "source_file_id")


def catalog(models: Models) -> DataFrame:
    """Build the catalog of configured feeds and governed metrics, with total and usable row counts.

    Usable rows are the trusted rows of a feed, or the rows where a metric is not null.
    """
    staged = union_all(
        models.staged(feed.dataset).selectExpr(
            f"'{feed.dataset}' AS dataset", "run_id", *SOURCE_ROW_KEY
        )
        for feed in models.config.feeds
    )
    by_feed = models.gate.classify(staged).groupBy("dataset")
    feed_counts = by_feed.agg(count("*"), expr("count_if(trust = 'trusted')"))
    count_dfs = [
        feed_counts.replace({feed.dataset: feed.name for feed in models.config.feeds})
    ]
    for subject in models.config.metrics.subjects:
        if count_exprs := [
            f"'{m.name}', count(*), count({m.name})" for m in subject.governed
        ]:
            stack_expr = f"stack({len(count_exprs)}, {', '.join(count_exprs)})"
            count_dfs.append(models[subject.mart].selectExpr(stack_expr))
    counts = union_all(df.toDF("name", "row_count", "usable_count") for df in count_dfs)
    entries = create_local_df(
        counts.sparkSession, _iter_catalog_entries(models.config), _CATALOG_SCHEMA
    )
    return entries.join(counts, "name", "left").fillna(0)


def _iter_catalog_entries(config: Config) -> Iterator[tuple]:
    for feed in config.feeds:
        source = tables.staged(feed).name, ",".join(feed.natural_key), None
        yield feed.name, "feed", feed.schema_version, *source, feed.description, feed.grain, None
    for subject in config.metrics.subjects:
        grain_cols = subject.grain_columns or MODEL_TABLES[subject.mart].key
        source = subject.mart, ",".join(grain_cols), subject.privacy
        for metric in subject.governed:
            doc_fields = metric.description, subject.grain, subject.refresh_expectation
            yield metric.name, "metric", config.metrics.version, *source, *doc_fields


def mart_lineage(models: Models) -> DataFrame:
    """Trace each attendance mart row to the attendance and enrollment files it aggregates.

    Each file is listed with its raw storage path, its checksum and its run's latest validation.
    For either dataset, the files' ``pair_count`` sums to the mart row's possible days.
    """
    attendance_lineage = models.enrolled_marks.groupBy(*GRAIN, *_FILE_KEY).agg(
        lit("attendance").alias("dataset"),
        expr("count(*) AS record_count"),
        expr("sum(period_count) AS pair_count"),
        expr("sum(period_count * minutes_attended) AS minutes_attended"),
    )
    files = models.source.read(tables.SOURCE_FILES).drop("run_id")
    latest_validations = get_latest_validations(models.source.read(tables.QUALITY_RUNS))
    return (
        attendance_lineage.unionByName(
            _trace_period_lineage(
                models.fact_daily_attendance, models.enrollment_periods
            )
        )
        .join(files, "source_file_id", "left")
        .join(latest_validations, "run_id", "left")
        .select(
            *(
                *GRAIN,
                "dataset",
                *_FILE_KEY,
                "object_path",
                "sha256_checksum",
                "quality_run_id",
            ),
            *("record_count", "pair_count", "minutes_attended"),
        )
    )


def _trace_period_lineage(attendance: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate each enrollment file's contribution to the attendance mart.

    Join fan-out is bounded: duplicate periods within a file are grouped before the join, and
    each period matches at most one attendance record per day.
    """
    join_keys = ["student_key", "school_key"]
    period_cols = [
        *join_keys,
        "school_year",
        "grade_level",
        "entry_date",
        "exit_date",
        *_FILE_KEY,
    ]
    daily_minutes = attendance.select(
        *join_keys, "district_key", "instructional_date", "minutes_attended"
    )
    return (
        periods.groupBy(period_cols)
        .agg(count("*").alias("copies"))
        .hint("shuffle_hash")
        .join(daily_minutes, join_keys)
        .filter(
            col("instructional_date").between(
                col("entry_date"), coalesce_end_date("exit_date")
            )
        )
        .groupBy(*period_cols, "district_key", "copies")
        .agg(count("*").alias("days"), F.sum("minutes_attended").alias("minutes"))
        .groupBy(*GRAIN, *_FILE_KEY)
        .agg(
            lit("enrollments").alias("dataset"),
            expr("sum(copies) AS record_count"),
            expr("sum(copies * days) AS pair_count"),
            expr("sum(copies * minutes) AS minutes_attended"),
        )
    )
