"""Build and maintain the warehouse tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit

from rollbook.config.strict import require
from rollbook.errors import ConfigError
from rollbook.functions.keys import student_key
from rollbook.jobs import events
from rollbook.operators.relations import Narrowing, union_all, anti_join
from rollbook.operators.sieve import among, build_common_key_filter
from rollbook.plans import facts, increments, suites
from rollbook.plans.models import (
    DIMENSIONS,
    FACTS,
    LAYERS,
    MARTS,
    MODEL_TABLES,
    SHARED_STEPS,
    Models,
)
from rollbook.plans.versions import LINEAGE_COLUMNS, get_latest_versions_sorted
from rollbook.session import create_local_df
from rollbook.storage import tables
from rollbook.storage.batch import WriteBatch
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store
from rollbook.storage.tables import SOURCE_ROW_KEY, Table

# The index of staged attendance as of the last merge, and the changed slices that merge detected.
ATTENDANCE_INDEX = Table("mark_index")
CHANGED_SLICES = Table("changed_slices", increments.SLICE_KEY)

ROTATION_EVIDENCE = Table("rotation_evidence", ("model_name",))

_ATTENDANCE_FACT = MODEL_TABLES["fact_daily_attendance"]
_ATTENDANCE_MARTS = [MODEL_TABLES[name] for name in SHARED_STEPS["group_attendance"]]


class PurgeResult(NamedTuple):
    """Stored audit evidence of a purge, and the folders that may still contain the purged data.

    ``unexpired`` lists retired folders from earlier runs. Only the deployment's retention job
    deletes them.
    """

    evidence: DataFrame
    unexpired: list[str]


def build(models: Models, target: Store, full_refresh: bool = False) -> None:
    """Build all fifteen models and commit them atomically.

    Dimensions and marts are overwritten. Facts are upserted by key and retain rows that are no
    longer trusted, unless ``full_refresh`` overwrites them too.
    """
    with Scratch(target.spark) as scratch, target.batch() as batch:
        write_all(batch, scratch, models, full_refresh)
    events.log_build(target)


def write_all(
    batch: WriteBatch, scratch: Scratch, models: Models, full_refresh: bool
) -> None:
    """Write all facts, dimensions and marts to ``batch`` for :func:`build`."""
    models = models.keeping_gate(scratch)
    exposed = suites.find_exposed_identifiers(models, models.config.privacy)
    require(not exposed, f"the warehouse would hold direct identifiers: {exposed}")
    write_models(batch, models, FACTS, full_refresh)
    write_models(batch, models.keeping(scratch, "footprint"), DIMENSIONS)
    models = models.on_stored_facts(batch)
    write_models(
        batch, models, [mart for mart in MARTS if mart not in _ATTENDANCE_MARTS]
    )
    write_models(batch, models.keeping(scratch, "group_attendance"), _ATTENDANCE_MARTS)


def build_model(models: Models, target: Store, name: str) -> DataFrame:
    """Build a single model directly from staging and return the stored table."""
    with target.batch() as batch:
        write_models(batch, models, [MODEL_TABLES[name]])
    return target.read(MODEL_TABLES[name])


def write_models(
    batch: WriteBatch,
    models: Models,
    model_tables: Sequence[Table],
    full_refresh: bool = False,
) -> None:
    """Upsert the facts in ``model_tables`` and overwrite the other models."""
    if not full_refresh and set(model_tables) & set(FACTS):
        require_same_salt(batch, models)
    for table in model_tables:
        if table == _ATTENDANCE_FACT:
            _write_attendance_fact(batch, models, full_refresh)
        elif table in FACTS and batch.has(table) and not full_refresh:
            # Lineage identifies a row's content, so only rows with new lineage are written.
            version_key = [*table.key, *LINEAGE_COLUMNS]
            batch.upsert(
                table, anti_join(models[table.name], batch.read(table), version_key)
            )
        else:
            batch.replace(table, models[table.name])


def prepare_attendance_fact(
    staged_attendance: DataFrame,
    models: Models,
    incremental_filter: Narrowing | None = None,
) -> DataFrame:
    """Build the attendance fact from staged records, ready for a write partitioned by week.

    The required shuffle runs before pseudonymization, since tokens more than double the row size.
    ``incremental_filter`` limits the latest versions to those that may be missing from the fact.
    """
    trusted, row_count = models.gate.admit_in_place(staged_attendance)
    feed = models.config.feed("attendance")
    latest = get_latest_versions_sorted(
        trusted, feed, _ATTENDANCE_FACT.partition, row_count
    )
    return facts.build_fact_daily_attendance(
        incremental_filter(latest) if incremental_filter else latest,
        models.settings.salt,
    )


def require_same_salt(target: Store | WriteBatch, models: Models) -> None:
    """Raise ``ConfigError`` if the salt has changed, since merging would duplicate every row.

    The salt is not stored, so the check recomputes one stored row's token from its source record.
    """
    fact_dfs = [
        target.read(t).select("student_key", *SOURCE_ROW_KEY)
        for t in FACTS
        if target.has(t)
    ]
    if fact_dfs and (row := union_all(fact_dfs).first()):
        predicate = " AND ".join(f"{name} = {row[name]}" for name in SOURCE_ROW_KEY)
        source = union_all(models.datasets.values()).filter(predicate)
        tokens = source.select(student_key(models.settings.salt).alias("token"))
        recomputed_tokens = tokens.agg(collect_set("token")).first()[0]
        if recomputed_tokens and row.student_key not in recomputed_tokens:
            raise ConfigError(
                "the facts were built under another salt; rotate it first"
            )


def _write_attendance_fact(
    batch: WriteBatch, models: Models, full_refresh: bool
) -> None:
    """Upsert only the slices whose trusted attendance records changed since the last merge."""
    if full_refresh:
        batch.replace(
            _ATTENDANCE_FACT,
            prepare_attendance_fact(models.staged("attendance"), models),
        )
        batch.drop(ATTENDANCE_INDEX)
        return
    table = tables.staged(models.config.feed("attendance"))
    snapshot = models.source.contents(table)
    if not batch.has(ATTENDANCE_INDEX):
        batch.upsert(
            _ATTENDANCE_FACT,
            prepare_attendance_fact(snapshot.scan(batch.spark), models),
        )
        index = increments.build_attendance_index(batch.spark, table, snapshot)
        batch.replace(
            ATTENDANCE_INDEX, increments.with_trust_digest(index, models.gate)
        )
        return
    previous_index = batch.read(ATTENDANCE_INDEX)
    versions = increments.get_partition_versions(snapshot)
    indexed_versions = previous_index.agg(collect_set("edition")).first()[0]
    unindexed = snapshot.within(
        [
            partition
            for partition, version in versions.items()
            if version not in indexed_versions
        ]
    )
    still_valid = previous_index.filter(
        ~col("edition").isin(set(indexed_versions) - set(versions.values()))
    )
    index = union_all(
        [
            still_valid.drop("trust"),
            increments.build_attendance_index(batch.spark, table, unindexed),
        ]
    )
    batch.replace(ATTENDANCE_INDEX, increments.with_trust_digest(index, models.gate))
    batch.replace(
        CHANGED_SLICES,
        increments.find_changed_slices(batch.read(ATTENDANCE_INDEX), previous_index),
    )
    slice_rows = increments.read_attendance_slices(batch.read(CHANGED_SLICES), snapshot)
    affected_files = increments.find_affected_files(
        batch.read(ATTENDANCE_INDEX), previous_index
    )
    batch.upsert(
        _ATTENDANCE_FACT,
        prepare_attendance_fact(
            slice_rows, models, among(affected_files, "source_file_id")
        ),
    )


def get_row_counts(target: Store) -> DataFrame:
    """Return ``model_name``, ``layer`` and ``row_count`` for every stored model."""
    return union_all(
        target.read(table).selectExpr(
            f"'{table.name}' AS model_name",
            f"'{layer}' AS layer",
            "count(*) AS row_count",
        )
        for layer, layer_tables in LAYERS.items()
        for table in layer_tables
    )


def refresh_facts(models: Models, target: Store) -> DataFrame:
    """Upsert the current facts and report how the merge affected each stored row."""
    before = {table: target.read(table) for table in FACTS}
    with target.batch() as batch:
        write_models(batch, models, FACTS)

    def classify_changes(table: Table) -> DataFrame:
        changes = increments.classify_merge_changes(
            target.read(table), before[table], models.gate, *table.key
        )
        return changes.select(lit(table.name).alias("fact_name"), "*")

    return union_all(map(classify_changes, FACTS))


def rotate_salt(models: Models, target: Store) -> PurgeResult:
    """Rebuild every pseudonymized table from ``models``, which must use a new salt.

    The audit evidence reports, per table, counts to compare with those before rotation and the
    number of old keys remaining, which should be zero. Tokens are recomputed from staging. Old and
    new rows could be linked by source position, so the old data is expired as soon as the evidence
    is written.
    """
    student_tables = [MODEL_TABLES[name] for name in suites.STUDENT_LEVEL_MODELS]

    def read_keys(table: Table) -> DataFrame:
        exprs = [
            f"'{table.name}' AS model_name",
            f"{table.key[0]} AS own_key",
            "student_key",
        ]
        return target.read(table).selectExpr(*exprs)

    old_keys = union_all(map(read_keys, student_tables))
    with target.batch() as batch:
        write_models(batch, models, student_tables, full_refresh=True)
    new_keys = union_all(map(read_keys, student_tables))
    dim_keys = target.read(MODEL_TABLES["dim_student"]).selectExpr(
        "student_key", "true AS linked"
    )
    per_student = new_keys.groupBy("model_name", "student_key").agg(
        count("*").alias("rows"), F.min("own_key").alias("own_key")
    )
    join_key = ["own_key", "model_name"]
    filter_common = build_common_key_filter(old_keys, new_keys, join_key)
    unrotated_keys = filter_common(new_keys).join(
        filter_common(old_keys).hint("merge"), join_key, "left_semi"
    )
    evidence_dfs = [
        per_student.join(dim_keys, "student_key", "left"),
        unrotated_keys.selectExpr("model_name", "1 AS old"),
        create_local_df(
            target.spark, zip(suites.STUDENT_LEVEL_MODELS), "model_name string"
        ),
    ]
    counts = (
        union_all(evidence_dfs)
        .groupBy("model_name")
        .agg(
            expr("coalesce(sum(rows), 0) AS row_count"),
            expr("count(student_key) AS student_count"),
            expr("coalesce(sum(rows) FILTER (WHERE linked), 0) AS linked_row_count"),
            expr("count(old) AS old_key_count"),
            expr("min(own_key) AS least_key"),
        )
    )
    return PurgeResult(
        target.replace(ROTATION_EVIDENCE, counts), target.expire(student_tables)
    )
