"""Erasure: delete students from every table in a store and verify that no records remain.

The raw zone is not modified. It holds files as delivered, under its own retention policy.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from rollbook.config import Config
from rollbook.config.settings import BuildSettings
from rollbook.functions.keys import student_key
from rollbook.functions.text import is_not_blank
from rollbook.jobs import warehouse
from rollbook.jobs.verification import ASSERTION_FAILURES
from rollbook.operators.relations import union_all
from rollbook.operators.sieve import prefiltered_join
from rollbook.plans import erasure, suites
from rollbook.plans.models import MODEL_TABLES, Models
from rollbook.session import run_concurrently, create_local_df
from rollbook.storage import tables
from rollbook.storage.batch import WriteBatch
from rollbook.storage.contents import UNPARTITIONED
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store
from rollbook.storage.tables import SOURCE_ROW_KEY, Table

ERASURE_EVIDENCE = Table("erasure_evidence")

# These tables can contain student tokens, so they are dropped. Their own jobs recreate them.
_FINDINGS_TABLES = (ASSERTION_FAILURES, warehouse.ROTATION_EVIDENCE)

# A table's control total is the sum of the first of these columns found in its schema.
_CONTROL_TOTAL_COLUMNS = ("source_row_number", "enrolled_student_count")


class _ErasureTarget(NamedTuple):
    """The rows to delete from a table: those that match ``keys`` on ``columns``.

    A student has hundreds of rows, so the join is prefiltered on ``owner`` when both sides have it.
    """

    keys: DataFrame
    columns: Sequence[str]
    owner: Sequence[str] = ()

    def among(self, df: DataFrame, how: str = "left_semi") -> DataFrame:
        return prefiltered_join(df, self.keys, self.columns, how, self.owner)


def erase(
    store: Store, config: Config, settings: BuildSettings, requests: DataFrame | str
) -> warehouse.PurgeResult:
    """Erase one student id, or the ``student_id`` of each request, and rebuild the warehouse.

    All tables are updated atomically, so an interrupted erasure is safe to rerun. Nothing is
    revalidated. Each table's ``rows_before``, ``rows_after``, ``control_total`` and
    ``traces_left`` are appended to ``erasure_evidence``, which contains no ids or tokens.
    """
    if isinstance(requests, str):
        requests = create_local_df(store.spark, [(requests,)], "student_id string")
    models = Models(store, config, settings)
    warehouse.require_same_salt(store, models)
    with Scratch(store.spark) as scratch:
        students = scratch.keep(erasure.get_requested_students(requests))
        local_numbers = scratch.keep(
            erasure.get_local_numbers(models.staged("students"), students)
        )
        rows_to_delete = scratch.keep(
            erasure.find_staged_rows(models.datasets, students, local_numbers)
        )
        targets = _find_erasure_targets(models, scratch, students, rows_to_delete)
        affected_tables = [*targets, *MODEL_TABLES.values()]
        snapshots = {
            table: store.read(table) for table in affected_tables if store.has(table)
        }

        with store.batch() as batch:
            run_concurrently(
                store.spark,
                lambda table: _delete_rows(batch, table, targets[table]),
                targets,
            )
            warehouse.write_all(
                batch, scratch, Models(batch, config, settings), full_refresh=True
            )
            for table in _FINDINGS_TABLES:
                batch.drop(table)

        models = Models(store, config, settings)
        remaining_rows = scratch.keep(
            erasure.find_staged_rows(models.datasets, students, local_numbers)
        )
        id_variants = requests.select("student_id").union(
            rows_to_delete.select("student_id")
        )
        id_variants = id_variants.filter(is_not_blank("student_id")).distinct()
        tokens = scratch.keep(
            id_variants.select(student_key(settings.salt).alias("student_key"))
        )
        targets = _find_erasure_targets(
            models, scratch, students, rows_to_delete.union(remaining_rows)
        )
        targets |= {
            MODEL_TABLES[name]: _ErasureTarget(tokens, ["student_key"])
            for name in suites.STUDENT_LEVEL_MODELS
        }
        stats = (
            _compute_erasure_stats(
                store, table, snapshots.get(table), targets.get(table)
            )
            for table in affected_tables
        )
        with store.batch() as batch:
            batch.append(ERASURE_EVIDENCE, scratch.keep_union(stats).coalesce(1))
    return warehouse.PurgeResult(
        batch.written(ERASURE_EVIDENCE),
        store.expire([*affected_tables, *_FINDINGS_TABLES]),
    )


def _find_erasure_targets(
    models: Models, scratch: Scratch, students: DataFrame, rows_to_delete: DataFrame
) -> dict[Table, _ErasureTarget]:
    """Map each table with identifiers to the records linked to the students and their staged rows."""
    store = models.source
    source_row_target = _ErasureTarget(rows_to_delete, SOURCE_ROW_KEY)
    quarantine = store.read(tables.REJECTED_RECORDS)
    entry_ids = source_row_target.among(quarantine).select("rejected_record_id")
    entry_ids = entry_ids.union(
        erasure.find_unstaged_entries(quarantine, models.datasets, students)
    )
    targets = {
        tables.staged(feed): _ErasureTarget(
            rows_to_delete.filter(f"dataset = '{feed.dataset}'"),
            erasure.STAGED_ROW_KEY,
            ["student_id"],
        )
        for feed in models.config.feeds
    }
    targets[tables.REJECTED_RECORDS] = _ErasureTarget(
        scratch.keep(entry_ids), entry_ids.columns
    )
    targets[tables.RULE_FAILURES] = source_row_target
    for table in filter(store.has, (tables.SEEN_MARKS, tables.DUPLICATE_MARKS)):
        targets[table] = _ErasureTarget(
            erasure.filter_by_students(store.read(table), students), ["student_id"]
        )
    return targets


def _delete_rows(batch: WriteBatch, table: Table, target: _ErasureTarget) -> None:
    """Delete the target rows, rewriting only the folders that contain them."""
    if not (contents := batch.contents(table)).folders:
        return
    matched_rows = target.among(contents.scan_by_folder(batch.spark))
    if folder_ids := matched_rows.agg(collect_set("folder_id")).first()[0]:
        affected = contents.with_ids(folder_ids)
        # Seeded rows stay unpartitioned: no reconciliation record identifies their partition.
        output_table = (
            replace(table, partition=None)
            if UNPARTITIONED in affected.partitions
            else table
        )
        batch.replace_folders(
            output_table,
            affected,
            target.among(affected.scan(batch.spark), "left_anti"),
        )


def _compute_erasure_stats(
    store: Store, table: Table, before: DataFrame | None, target: _ErasureTarget | None
) -> DataFrame:
    after = store.read(table)
    control_expr = next(
        (name for name in _CONTROL_TOTAL_COLUMNS if name in after.columns),
        "bigint(NULL)",
    )
    flagged_dfs = [
        after.selectExpr("true AS after", f"{control_expr} AS control"),
        (after.limit(0) if before is None else before).selectExpr("true AS before"),
        (target.among(after) if target else after.limit(0)).selectExpr("true AS trace"),
    ]
    return union_all(flagged_dfs).selectExpr(
        f"'{table.name}' AS table_name",
        "count(before) AS rows_before",
        "count(after) AS rows_after",
        "sum(control) AS control_total",
        "count(trace) AS traces_left",
    )
