"""Resolve quarantine entries whose records were corrected by a later trusted delivery."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    struct,
    transform,
    unix_micros,
    when,
    zip_with,
)

from rollbook.config import Config
from rollbook.functions.payloads import (
    parse_json_object,
    get_last_value,
    extract_raw_values,
)
from rollbook.functions.text import normalize_name, text_array, trim_to_null
from rollbook.operators.intake import match_feeds
from rollbook.operators.relations import (
    union_all,
    with_computed,
    with_preceding_aggregate,
)
from rollbook.operators.sieve import among
from rollbook.plans.models import load_trusted_row_filter
from rollbook.storage import tables
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store
from rollbook.storage.tables import SOURCE_ROW_KEY, Table

# The outcome of each entry in the most recent resolution run.
RESOLUTION_OUTCOMES = Table("resolution_outcomes", ("rejected_record_id",))

_REJECTED_RECORDS_BY_ID = replace(tables.REJECTED_RECORDS, key=RESOLUTION_OUTCOMES.key)
_RECORD_KEY = ("dataset", "natural_key")
_CORRECTION_COLUMNS = ("correcting_file_id", "correcting_row_number")


def resolve_quarantine(
    store: Store, config: Config, resolved_at: datetime
) -> DataFrame:
    """Mark corrected entries as resolved at ``resolved_at`` and return every entry's outcome.

    A correction is the earliest trusted row that matches the natural key in the entry's payload and
    whose run started after the entry's. The ``outcome`` is ``already_closed``, ``no_key``,
    ``corrected`` or ``open``. A resolved entry's original row stays excluded from the warehouse.
    """
    with Scratch(store.spark) as scratch, store.batch() as batch:
        entries = scratch.keep(_get_entries_with_keys(store, config))
        batch.replace(
            RESOLUTION_OUTCOMES,
            _compute_outcomes(
                entries, _find_correction_candidates(store, config, entries)
            ),
        )
        corrected = batch.read(RESOLUTION_OUTCOMES).filter("outcome = 'corrected'")
        updates = {
            "resolution_status": lit("resolved"),
            "resolved_at": lit(resolved_at),
        }
        entries_to_resolve = among(corrected, *_REJECTED_RECORDS_BY_ID.key)(
            store.read(_REJECTED_RECORDS_BY_ID).drop(*_CORRECTION_COLUMNS)
        )
        batch.upsert(
            _REJECTED_RECORDS_BY_ID,
            entries_to_resolve.join(corrected, "rejected_record_id").withColumns(
                updates
            ),
        )
    outcomes = store.read(RESOLUTION_OUTCOMES).drop(*_CORRECTION_COLUMNS)
    return outcomes.join(
        store.read(_REJECTED_RECORDS_BY_ID), "rejected_record_id"
    ).select(
        *outcomes.columns, "resolution_status", "resolved_at", *_CORRECTION_COLUMNS
    )


def _get_entries_with_keys(store: Store, config: Config) -> DataFrame:
    """Return each entry with its run start time and, if unresolved, any natural key in its payload."""
    source_files = store.read(tables.SOURCE_FILES).withColumnRenamed(
        "original_filename", "file_name"
    )
    datasets = match_feeds(source_files, config.feeds).select(
        "source_file_id", "dataset"
    )
    runs = store.read(tables.LOAD_RUNS).selectExpr(
        "run_id", "started_at AS run_started_at"
    )
    is_open = col("resolution_status") == "unresolved"
    keys_by_dataset = create_map(
        *(
            part
            for feed in config.feeds
            for part in (lit(feed.dataset), _key(feed.natural_key))
        )
    )
    # Parse payloads before the joins to avoid shuffling them.
    return (
        store.read(tables.REJECTED_RECORDS)
        .transform(
            with_computed, members=when(is_open, parse_json_object(col("raw_payload")))
        )
        .transform(
            with_computed,
            names=transform(map_keys("members"), normalize_name),
            strings=when(isnotnull("members"), _strings()),
        )
        .select(
            "rejected_record_id", "source_file_id", "run_id", is_open, keys_by_dataset
        )
        .toDF("rejected_record_id", "source_file_id", "run_id", "is_open", "keys")
        .join(datasets, "source_file_id", "left")
        .join(runs, "run_id", "left")
        .withColumn("natural_key", expr("keys[dataset]"))
        .select("rejected_record_id", "is_open", *_RECORD_KEY, "run_started_at")
    )


def _strings() -> Column:
    """Return the payload's trimmed values, with null for blank or non-string JSON values."""
    return zip_with(
        map_values("members"),
        extract_raw_values(col("raw_payload")),
        lambda value, raw_value: when(raw_value.startswith('"'), trim_to_null(value)),
    )


def _key(fields: tuple[str, ...]) -> Column:
    key_values = transform(
        text_array(fields),
        lambda field: get_last_value(col("names"), col("strings"), field),
    )
    return when(forall(key_values, isnotnull), key_values)


def _find_correction_candidates(
    store: Store, config: Config, entries: DataFrame
) -> DataFrame:
    """Return trusted rows that may match an entry's key, filtering out the rest during the scan."""
    staged_rows = union_all(
        store.read(tables.staged(feed)).select(
            lit(feed.dataset).alias("dataset"),
            array(*(col(c).cast("string") for c in feed.natural_key)).alias(
                "natural_key"
            ),
            *("run_id", *SOURCE_ROW_KEY),
        )
        for feed in config.feeds
    )
    return load_trusted_row_filter(store).admit(
        among(entries, *_RECORD_KEY)(staged_rows)
    )


def _compute_outcomes(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each entry's outcome with a per-key window, avoiding a join to every row version."""
    start_column = "run_started_at"
    timeline = with_preceding_aggregate(
        union_all([entries.dropna(subset=["natural_key", start_column]), candidates]),
        "correction",
        F.min,
        when(isnull("rejected_record_id"), struct(start_column, *SOURCE_ROW_KEY)),
        group=_RECORD_KEY,
        block=-expr(tables.epoch_day_sql(start_column)),
        position=-unix_micros(start_column),
    )
    corrections = timeline.select("rejected_record_id", "correction").dropna()
    return entries.join(corrections, "rejected_record_id", "left").selectExpr(
        "rejected_record_id",
        """CASE WHEN NOT is_open THEN 'already_closed' WHEN natural_key IS NULL THEN 'no_key'
                WHEN correction IS NULL THEN 'open' ELSE 'corrected' END AS outcome""",
        *(
            f"correction.{column} AS {alias}"
            for column, alias in zip(SOURCE_ROW_KEY, _CORRECTION_COLUMNS)
        ),
    )
