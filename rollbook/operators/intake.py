"""File ingestion planning. Only file metadata and checksums are shuffled, never content."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    get,
    isnotnull,
    raise_error,
    row_number,
    size,
    struct,
    when,
)

from rollbook.config.feeds import Feed, Sources
from rollbook.functions.text import matches_glob, text_array
from rollbook.functions.times import utc_date
from rollbook.operators.relations import join_summary, with_computed
from rollbook.sources.manifests import read_manifests

# Placeholder checksum recorded in the audit tables for unreadable files.
UNREADABLE_CHECKSUM = "0" * 64

# Deduplication key: files that match on these columns are duplicates.
CONTENT_KEY = ("source_system", "sha256_checksum")


def match_feeds(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``source_name``, ``source_system`` and ``dataset`` from the feed matching ``file_name``.

    The columns are null if no feed matches. The job fails if a file matches multiple feeds.
    """

    def match_feed(feed: Feed) -> Column:
        metadata = text_array([feed.name, feed.system, feed.dataset])
        return when(matches_glob(col("file_name"), feed.file_pattern), metadata)

    matches = array_compact(array(*map(match_feed, feeds)))
    ambiguity_error = raise_error(
        format_string("%s matches more than one feed", "file_name")
    )
    matched_feed = when(size(matches) > 1, ambiguity_error).otherwise(get(matches, 0))
    return files.withColumn("_feed", matched_feed).selectExpr(
        *files.columns,
        "_feed[0] AS source_name",
        "_feed[1] AS source_system",
        "_feed[2] AS dataset",
    )


def discover_files(
    inbox: DataFrame, sources: Sources, selectors: Sequence[str]
) -> DataFrame:
    """Return the files matching each selector, numbered per delivery by system and file name."""
    feed_names = {
        selector: [feed.name for feed in sources.select(selector)]
        for selector in selectors
    }
    matches = [
        when(col("source_name").isin(names), key) for key, names in feed_names.items()
    ]
    # A delivery is a single folder, so each window partition has one row per matching file name.
    intake_window = Window.partitionBy("selector", "delivery_id").orderBy(
        "source_system", "file_name", "inbox_file_id"
    )
    return (
        match_feeds(inbox, sources.feeds)
        .select(
            explode(array_compact(array(*matches))).alias("selector"),
            *[
                "inbox_file_id",
                "delivery_id",
                "source_name",
                "source_system",
                "file_name",
            ],
        )
        .withColumn("intake_order", row_number().over(intake_window))
    )


def fingerprint_files(inbox: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add each file's feed, checksum and size. The size of an unreadable file is null.

    Files that come from a folder listing already have a checksum and size.
    """
    if "sha256_checksum" not in inbox.columns:
        size_expr = "bigint(length(content)) AS file_size_bytes"
        inbox = inbox.selectExpr(
            "*", "sha2(content, 256) AS sha256_checksum", size_expr
        )
    return match_feeds(inbox, feeds).fillna(UNREADABLE_CHECKSUM, "sha256_checksum")


def with_manifest(inbox: DataFrame, manifest_name: str) -> DataFrame:
    """Replace ``content`` with a ``manifest`` struct, which is null for non-manifest files."""
    is_manifest = col("file_name") == manifest_name
    files = inbox.withColumn("manifest", when(is_manifest, col("content"))).drop(
        "content"
    )
    manifest_struct = struct(
        "delivered_at", "inbox_file_id", "manifest_status", "school_year"
    )
    parsed = with_computed(
        read_manifests(files), manifest=when(is_manifest, manifest_struct)
    )
    return parsed.drop("manifest_status", "school_year")


def summarize_deliveries(files: DataFrame) -> DataFrame:
    """Return each delivery's job, start time and manifest status from :func:`with_manifest`."""
    return files.groupBy("delivery_id").agg(
        F.min("job_name").alias("job_name"),
        F.min("delivered_at").alias("started_at"),
        expr("coalesce(max(manifest).manifest_status, 'missing') AS manifest_status"),
        expr("max(manifest).school_year AS school_year"),
    )


def plan_landing(files: DataFrame, source_files: DataFrame) -> DataFrame:
    """Add each fingerprinted file's ``object_path`` and ``first_copy_id``.

    ``first_copy_id`` identifies which of a set of duplicate files to upload: the earliest by
    ``arrived_at``, preferring those without an ``upload_error``. It is null if the file is
    unreadable or ``source_files`` already records its content as loaded.
    """
    loaded_keys = (
        source_files.filter("status = 'loaded'").select(*CONTENT_KEY).distinct()
    )
    sort_key = struct(
        isnotnull("upload_error"),
        "arrived_at",
        "delivery_id",
        "file_name",
        "inbox_file_id",
    )
    first_copies = (
        files.filter("file_size_bytes IS NOT NULL")
        .groupBy(*CONTENT_KEY)
        .agg(F.min(sort_key)["inbox_file_id"].alias("first_copy_id"))
        .join(loaded_keys, list(CONTENT_KEY), "left_anti")
    )
    path = [
        "source_system",
        "school_year",
        utc_date("delivered_at"),
        "delivery_id",
        "file_name",
    ]
    planned_files = join_summary(files, first_copies, CONTENT_KEY, "left")
    return planned_files.withColumn("object_path", concat_ws("/", *path))


def select_upload_candidates(planned_files: DataFrame) -> DataFrame:
    """Return first copies with no upload error, flagging all but one per path as ``contested``."""
    path_rank = row_number().over(
        Window.partitionBy("object_path").orderBy("inbox_file_id")
    )
    return planned_files.filter(
        "inbox_file_id = first_copy_id AND upload_error IS NULL"
    ).withColumn("contested", path_rank > 1)


def compute_file_outcomes(planned_files: DataFrame, failures: DataFrame) -> DataFrame:
    """Mark each planned file as ``loaded``, ``skipped`` or ``failed``, given the failed uploads.

    If the last attempted copy fails, its duplicates also fail, as their content was never stored.
    """
    errors = failures.selectExpr(
        "inbox_file_id AS first_copy_id", "upload_error AS last_error"
    )
    error_expr = """CASE WHEN file_size_bytes IS NULL THEN 'the file could not be read'
                    ELSE coalesce(upload_error, last_error) END"""
    outcome_expr = """CASE WHEN error_message IS NOT NULL THEN 'failed'
                      WHEN inbox_file_id = first_copy_id THEN 'loaded' ELSE 'skipped' END"""
    return (
        planned_files.join(errors, "first_copy_id", "left")
        .withColumn("error_message", expr(error_expr))
        .withColumn("outcome", expr(outcome_expr))
        .withColumn("object_path", expr("if(outcome = 'skipped', NULL, object_path)"))
    )


def compute_run_outcomes(deliveries: DataFrame, file_outcomes: DataFrame) -> DataFrame:
    """Compute each delivery's status and file counts. A bad manifest counts as one failed file."""
    counts = file_outcomes.groupBy("delivery_id").agg(
        count("*").alias("discovered"),
        expr("count_if(outcome = 'loaded') AS uploaded"),
        expr("count_if(outcome = 'skipped') AS skipped"),
        expr("count_if(outcome = 'failed') AS failed"),
        # Few distinct names match a feed, so this set stays small regardless of file count.
        expr(
            "sort_array(collect_set(file_name) FILTER (WHERE outcome = 'failed')) AS lost"
        ),
    )
    return deliveries.join(counts, "delivery_id", "left").selectExpr(
        "delivery_id",
        "job_name",
        "started_at",
        "if(manifest_status != 'ok' OR failed > 0, 'failed', 'completed') AS status",
        "coalesce(discovered, 0) AS discovered_files",
        "coalesce(uploaded, 0) AS uploaded_files",
        "coalesce(skipped, 0) AS skipped_files",
        "if(manifest_status != 'ok', 1, coalesce(failed, 0)) AS failed_files",
        """CASE WHEN manifest_status != 'ok' THEN 'manifest refused: ' || manifest_status
                WHEN failed > 0 THEN 'not landed: ' || array_join(lost, ', ')
           END AS error_message""",
    )
