"""Staging job: parse landed files into typed tables and reconcile their row counts."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)

from rollbook.config import Config
from rollbook.config.feeds import Feed
from rollbook.errors import RequestError
from rollbook.functions.keys import audit_id
from rollbook.jobs import events
from rollbook.operators import quarantine
from rollbook.operators.intake import match_feeds
from rollbook.operators.relations import union_all, anti_join
from rollbook.operators.sieve import among, split_by_candidate_keys
from rollbook.session import create_local_df
from rollbook.sources import records
from rollbook.sources.folders import RawZone
from rollbook.storage import tables
from rollbook.storage.batch import WriteBatch
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store

ROW_COUNT_COLUMNS = ("discovered_rows", "parsed_rows", "loaded_rows", "rejected_rows")

# An interruption or row count mismatch redoes a whole commit, so split a backlog across several.
FILES_PER_COMMIT = 200_000

type Parse = Callable[[DataFrame, Feed], DataFrame]


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed records by feed, plus each file's ``status`` and parse counts."""

    records: Mapping[Feed, DataFrame]
    files: DataFrame


class _RowCountMismatch(Exception):
    """Raised to abort a batch when any file fails row count reconciliation."""


def stage_landed(
    store: Store,
    config: Config,
    run_id: int | None = None,
    raw_zone: RawZone | None = None,
) -> DataFrame:
    """Stage the landed files of one or all completed runs and return each file's outcome."""
    completed_runs = store.read(tables.LOAD_RUNS).filter("status = 'completed'")
    loaded_files = store.read(tables.SOURCE_FILES).filter("status = 'loaded'")
    files = loaded_files.join(completed_runs, "run_id", "left_semi").selectExpr(
        "source_file_id",
        "run_id",
        "original_filename AS file_name",
        "object_path",
        "sha256_checksum",
        "file_size_bytes",
        "discovered_at",
    )
    if run_id is not None:
        files = files.filter(col("run_id") == run_id)
        if files.isEmpty():
            raise RequestError(
                f"run {run_id} is unknown, did not complete or landed no file"
            )
    raw_zone = raw_zone or RawZone(store.spark, store.root)
    stage(store, config.feeds, files, partial(records.parse_landed, raw_zone))
    return get_file_outcomes(store).join(files, "source_file_id", "left_semi")


def stage(
    store: Store,
    feeds: Sequence[Feed],
    files: DataFrame,
    parse: Parse = records.parse_files,
    files_per_commit: int = FILES_PER_COMMIT,
) -> None:
    """Stage the unprocessed ``files``, keeping each run within a single commit.

    ``files`` must have the :func:`to_landed_files` schema unless ``parse`` loads the content
    itself. Each file is staged or refused atomically, independently of the others.
    """
    with Scratch(store.spark) as scratch:
        for parsed in parse_pending(
            store, scratch, feeds, files, parse, files_per_commit
        ):
            while retry := _try_publish(store, parsed):
                parsed = retry
            events.log_staging(store, parsed.files)


def get_file_outcomes(store: Store) -> DataFrame:
    """Return each processed file's status, with ``ROW_COUNT_COLUMNS`` for matched files."""
    matched = store.read(tables.RECONCILIATIONS)
    refused = store.read(tables.REFUSED_FILES).join(
        matched, "source_file_id", "left_anti"
    )
    return union_all([matched, refused])


def to_landed_files(inbox: DataFrame) -> DataFrame:
    """Convert readable inbox files to the schema that :func:`stage` expects."""
    return inbox.filter("content IS NOT NULL").selectExpr(
        "inbox_file_id AS source_file_id",
        "delivery_id AS run_id",
        "file_name",
        "sha2(content, 256) AS sha256_checksum",
        "bigint(length(content)) AS file_size_bytes",
        "delivered_at AS discovered_at",
        "content",
    )


def parse_pending(
    store: Store,
    scratch: Scratch,
    feeds: Sequence[Feed],
    files: DataFrame,
    parse: Parse = records.parse_files,
    files_per_commit: int = FILES_PER_COMMIT,
) -> Iterator[ParsedFiles]:
    """Parse the pending files in buckets of about ``files_per_commit``."""
    pending = _get_pending_files(store, feeds, files)
    file_metadata = scratch.keep(pending.drop("content"))
    file_count, datasets = file_metadata.agg(count("*"), collect_set("dataset")).first()
    feeds = [feed for feed in feeds if feed.dataset in datasets]
    num_buckets = math.ceil(file_count / files_per_commit)
    for bucket_id in range(num_buckets):
        bucket = pending.filter(pmod(xxhash64("run_id"), num_buckets) == bucket_id)
        feed_dfs = (
            parse(bucket.filter(col("dataset") == feed.dataset), feed) for feed in feeds
        )
        parsed = dict(zip(feeds, scratch.keep_each(feed_dfs)))
        yield ParsedFiles(
            parsed,
            scratch.keep(
                file_metadata.join(_compute_file_statuses(parsed), "source_file_id")
            ),
        )


def write_records(batch: WriteBatch, parsed: ParsedFiles, now: datetime) -> DataFrame:
    """Write the records of matched files and return those files with their stored row counts.

    Rows are committed together with their file's reconciliation. A pending file has no
    reconciliation yet, so only today's partition and seeded data need to be scanned for its rows.
    """

    def read_staged_rows(feed: Feed) -> DataFrame:
        snapshot = batch.contents(tables.staged(feed)).holding(
            [int(now.timestamp()) // 86400]
        )
        return among(matched, "source_file_id")(snapshot.scan(batch.spark))

    matched = parsed.files.filter("status = 'matched'")
    refused = parsed.files.filter("status != 'matched'").select("source_file_id")
    for feed, df in parsed.records.items():
        typed_rows = records.filter_accepted_records(df).select(
            *("run_id", *tables.SOURCE_ROW_KEY, "raw_payload", "fields.*"),
            audit_id(*tables.SOURCE_ROW_KEY).alias("staging_row_id"),
            lit(feed.schema_version).alias("source_schema_version"),
            lit(now).alias("ingested_at"),
        )
        # Most files are matched and have no existing rows, so their records skip the anti joins.
        existing = read_staged_rows(feed)
        candidates, passthrough = split_by_candidate_keys(
            typed_rows, union_all([refused, existing]), ["source_file_id"]
        )
        missing = anti_join(candidates, existing, tables.SOURCE_ROW_KEY)
        new_rows = union_all(
            [passthrough, missing.join(refused, "source_file_id", "left_anti")]
        )
        batch.append(tables.staged(feed), new_rows)
    rejects = union_all(map(records.rejected, parsed.records.values()))
    source_systems = matched.select("source_file_id", "source_system")
    quarantine_rejects(batch, rejects.join(source_systems, "source_file_id"), now)
    file_counts = matched.join(
        _count_rows_by_file(batch, map(read_staged_rows, parsed.records)),
        "source_file_id",
        "left",
    )
    return file_counts.fillna(0, ["loaded_rows", "rejected_rows"])


def quarantine_rejects(batch: WriteBatch, rejects: DataFrame, now: datetime) -> None:
    """Quarantine rejected records under the parse rule, skipping any already quarantined."""
    registry = batch.read(tables.QUALITY_RULES)
    rule = quarantine.build_registry_rows(
        quarantine.build_parse_rule_definition(batch.spark), registry
    )
    entries = quarantine.build_quarantine_entries(
        quarantine.to_parse_failures(rejects), registry, now
    )
    batch.append_absent(tables.REJECTED_RECORDS, entries)
    batch.append_absent(tables.QUALITY_RULES, rule)


def get_stored_counts(store: Store, feeds: Iterable[Feed]) -> DataFrame:
    """Return ``loaded_rows`` and ``rejected_rows`` for each file with stored rows."""
    return _count_rows_by_file(
        store, (store.read(tables.staged(feed)) for feed in feeds)
    )


def _count_rows_by_file(
    store: Store | WriteBatch, staged_dfs: Iterable[DataFrame]
) -> DataFrame:
    entries = store.read(tables.REJECTED_RECORDS)
    registry = store.read(tables.QUALITY_RULES)
    rejects = quarantine.filter_by_rule(entries, registry, quarantine.PARSE_RULE)
    flagged_rows = union_all(
        [
            rejects.selectExpr("source_file_id", "false AS loaded"),
            *(df.selectExpr("source_file_id", "true AS loaded") for df in staged_dfs),
        ]
    )
    return flagged_rows.groupBy("source_file_id").agg(
        expr("count_if(loaded) AS loaded_rows"),
        expr("count_if(NOT loaded) AS rejected_rows"),
    )


def record_row_count_audit(store: Store, config: Config) -> DataFrame:
    """Upsert each file's latest :func:`audit_row_counts` result and return the written rows."""
    with store.batch() as batch:
        batch.upsert(tables.ROW_COUNT_AUDITS, audit_row_counts(store, config))
    return batch.written(tables.ROW_COUNT_AUDITS)


def audit_row_counts(store: Store, config: Config) -> DataFrame:
    """Compare each loaded file's recorded row count with its current stored row counts."""
    stored_counts = get_stored_counts(store, config.feeds)
    status_sql = """CASE WHEN difference IS NULL THEN 'not_staged'
                     WHEN difference = 0 THEN 'matched' ELSE 'mismatched' END"""
    return (
        store.read(tables.SOURCE_FILES)
        .filter("status = 'loaded'")
        .selectExpr("source_file_id", "run_id", "row_count AS expected_rows")
        .join(stored_counts, "source_file_id", "left")
        .fillna(0, ["loaded_rows", "rejected_rows"])
        .withColumn("difference", expr("expected_rows - loaded_rows - rejected_rows"))
        .withColumn("status", expr(status_sql))
    )


def _get_pending_files(
    store: Store, feeds: Sequence[Feed], files: DataFrame
) -> DataFrame:
    """Return files to stage, retrying refused ones if unreadable or the schema version changed."""
    versions = create_local_df(
        store.spark,
        [(feed.dataset, feed.schema_version) for feed in feeds],
        "dataset string, source_schema_version string",
    )
    non_transient = store.read(tables.REFUSED_FILES).filter("status != 'unreadable'")
    refused = non_transient.join(versions, versions.columns, "left_semi")
    processed = union_all([store.read(tables.RECONCILIATIONS), refused]).select(
        "source_file_id"
    )
    feed_files = match_feeds(files, feeds).filter("dataset IS NOT NULL")
    return feed_files.join(processed, "source_file_id", "left_anti")


def _compute_file_statuses(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    def flag_records(feed: Feed, df: DataFrame) -> DataFrame:
        null_check = (
            " OR ".join(f"fields.`{name}` IS NULL" for name in feed.required_values)
            or "false"
        )
        return df.selectExpr(
            *tables.SOURCE_ROW_KEY,
            "structure",
            "source_row_number IS NOT NULL AND reason IS NULL AS parsed",
            f"{null_check} AS incomplete",
        ).withColumn("source_schema_version", lit(feed.schema_version))

    status_sql = """CASE WHEN structure = 'unreadable' THEN structure
                     WHEN structure != 'ok' THEN 'bad_structure'
                     WHEN has_gap THEN 'null_value' ELSE 'matched' END"""
    return (
        union_all(flag_records(feed, df) for feed, df in records_by_feed.items())
        .groupBy("source_file_id", "source_schema_version")
        .agg(
            records.aggregate_file_structure().alias("structure"),
            expr("any(parsed AND incomplete) AS has_gap"),
            count("source_row_number").alias("discovered_rows"),
            count_if("parsed").alias("parsed_rows"),
        )
        .withColumn("status", expr(status_sql))
    )


def _try_publish(store: Store, parsed: ParsedFiles) -> ParsedFiles | None:
    """Commit the files, or abort and return them for retry with mismatched files refused."""
    now = datetime.now(UTC)
    try:
        with store.batch() as batch:
            batch.upsert(
                tables.REFUSED_FILES, parsed.files.filter("status != 'matched'")
            )
            file_counts = write_records(batch, parsed, now).withColumn(
                "staged_at", lit(now)
            )
            batch.upsert(tables.RECONCILIATIONS, file_counts)
            _record_row_counts(batch, parsed.files.filter("status = 'matched'"))
            mismatched = batch.written(tables.RECONCILIATIONS).filter(
                "loaded_rows != parsed_rows OR discovered_rows != parsed_rows + rejected_rows"
            )
            if not mismatched.isEmpty():
                raise _RowCountMismatch
    except _RowCountMismatch:
        status_updates = mismatched.selectExpr(
            "source_file_id", "'mismatched' AS verdict"
        )
        files = parsed.files.join(status_updates, "source_file_id", "left")
        files = files.withColumn("status", coalesce("verdict", "status")).drop(
            "verdict"
        )
        return ParsedFiles(parsed.records, files)
    return None


def _record_row_counts(batch: WriteBatch, matched: DataFrame) -> None:
    """Upsert row counts into the file audit table, adding any files not registered by intake."""
    audit = batch.read(tables.SOURCE_FILES).drop("row_count")
    new_files = matched.join(audit, "source_file_id", "left_anti").selectExpr(
        *(
            "source_file_id",
            "run_id",
            "source_system",
            "file_name AS original_filename",
        ),
        *(
            "sha256_checksum",
            "file_size_bytes",
            "discovered_at",
            "'discovered' AS status",
        ),
    )
    counts = matched.selectExpr("source_file_id", "discovered_rows AS row_count")
    batch.upsert(
        tables.SOURCE_FILES,
        union_all([audit, new_files]).join(counts, "source_file_id"),
    )
