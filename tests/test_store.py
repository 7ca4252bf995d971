"""Store tests: batches commit atomically and stored data files are immutable."""

from datetime import date
from pathlib import Path

import pytest

from rollbook.errors import StoreError
from rollbook.jobs.maintenance import compact
from rollbook.plans.models import MODEL_TABLES
from rollbook.session import create_local_df
from rollbook.storage.contents import TableSnapshot
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store
from rollbook.storage.tables import ATTENDANCE_WEEK_SQL, Table
from tests.support.compare import collect_sorted_rows

NOTES = Table("notes", ("id",))
OTHER = Table("other", ("id",))
MONTHLY = Table("monthly", ("id",), partition="id DIV 100")
DECLARED = Table("declared", ("id",), (("id", "int"), ("text", "string")))


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, "id int, text string")


def test_upsert_inserts_updates_and_preserves_unmatched_rows(store, frame):
    store.replace(NOTES, frame((1, "old"), (2, "old"), (None, "old")))
    for _ in range(2):
        with store.batch() as batch:
            batch.upsert(NOTES, frame((2, "new"), (3, "new"), (None, "new")))
    assert collect_sorted_rows(store.read(NOTES)) == [
        (None, "new"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_append_absent_preserves_existing_rows(store, frame):
    store.replace(NOTES, frame((1, "old"), (None, "old")))
    with store.batch() as batch:
        batch.append_absent(NOTES, frame((1, "new"), (2, "new"), (None, "new")))
    assert collect_sorted_rows(store.read(NOTES)) == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
    ]


def test_upsert_rewrites_only_affected_partitions(store, frame):
    original_files = set(
        store.replace(MONTHLY, frame((101, "a"), (201, "b"), (202, "c"))).inputFiles()
    )
    with store.batch() as batch:
        batch.upsert(MONTHLY, frame((202, "changed")))
    updated_df = store.read(MONTHLY)
    assert collect_sorted_rows(updated_df) == [(101, "a"), (201, "b"), (202, "changed")]
    first_month = store.contents(MONTHLY).within(["1"]).scan(store.spark)
    assert original_files.intersection(updated_df.inputFiles()) == set(
        first_month.inputFiles()
    )


def test_upsert_rewrites_only_folders_with_matching_keys(store, frame):
    original_files = set(store.replace(NOTES, frame((1, "a"))).inputFiles())
    for rows in ([(2, "b"), (3, "c")], [(3, "changed")]):
        with store.batch() as batch:
            batch.upsert(NOTES, frame(*rows))
    assert collect_sorted_rows(store.read(NOTES)) == [
        (1, "a"),
        (2, "b"),
        (3, "changed"),
    ]
    assert original_files < set(store.read(NOTES).inputFiles())


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_upsert_ignores_stale_versions(store, frame, monkeypatch, broadcast_keys):
    monkeypatch.setattr("rollbook.storage.batch._BROADCAST_KEYS", broadcast_keys)
    store.replace(MONTHLY, frame((101, "v2"), (102, "v2"), (201, "v2")))
    with store.batch() as batch:
        updates = frame((101, "v1"), (102, "v3"), (201, "v2"), (301, "v1"))
        batch.upsert(MONTHLY, updates, newest_by=["text"])
    assert collect_sorted_rows(store.read(MONTHLY)) == [
        (101, "v2"),
        (102, "v3"),
        (201, "v2"),
        (301, "v1"),
    ]


def test_compaction_merges_folders_and_preserves_rows(store, frame):
    for row_id in (101, 102, 103, 201):
        with store.batch() as batch:
            batch.append(NOTES, frame((row_id, "a")))
    store.replace(OTHER, frame((1, "alone")))
    original_rows = collect_sorted_rows(store.read(NOTES))
    assert compact(store) == {"notes": 4}
    assert collect_sorted_rows(store.read(NOTES)) == original_rows
    assert len(store.read(NOTES).inputFiles()) == 1
    assert compact(store) == {}


def test_compaction_preserves_weekly_attendance_partitions(spark, store):
    fact_table = MODEL_TABLES["fact_daily_attendance"]
    for days in ([date(2025, 9, 1), date(2025, 10, 1)], [date(2025, 9, 2)]):
        with store.batch() as batch:
            batch.append(
                fact_table, create_local_df(spark, zip(days), "instructional_date date")
            )
    assert compact(store) == {fact_table.name: 2}
    week = store.read(fact_table).selectExpr(f"min({ATTENDANCE_WEEK_SQL})").first()[0]
    week_snapshot = store.contents(fact_table).holding([week])
    assert collect_sorted_rows(week_snapshot.scan(spark)) == [
        (date(2025, 9, 1),),
        (date(2025, 9, 2),),
    ]
    assert (len(week_snapshot.folders), store.read(fact_table).count()) == (1, 3)


def test_upsert_rejects_schema_mismatch(store, frame):
    store.replace(NOTES, frame((1, "old")))
    with pytest.raises(StoreError, match="has columns"), store.batch() as batch:
        batch.upsert(NOTES, frame((1, "new")).selectExpr("bigint(id) AS id", "text"))
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "old")]


def test_failed_write_aborts_entire_batch(store, frame):
    store.replace(NOTES, frame((1, "old")))
    with pytest.raises(Exception, match="disk on fire"), store.batch() as batch:
        batch.upsert(NOTES, frame((1, "new")))
        batch.append(
            OTHER, frame((1, "x")).filter("raise_error('disk on fire') IS NULL")
        )
    reopened = Store(store.spark, store.root)
    assert collect_sorted_rows(reopened.read(NOTES)) == [(1, "old")]
    assert not reopened.has(OTHER)


def test_readers_do_not_see_uncommitted_writes(store, frame):
    original_df = store.replace(NOTES, frame((1, "old")))
    with store.batch() as batch:
        batch.replace(NOTES, frame((1, "new")))
        assert collect_sorted_rows(batch.read(NOTES)) == [(1, "new")]
        assert collect_sorted_rows(Store(store.spark, store.root).read(NOTES)) == [
            (1, "old")
        ]
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "new")]
    assert collect_sorted_rows(original_df) == [(1, "old")]


def test_concurrent_write_conflict_fails_later_commit(store, frame):
    with pytest.raises(StoreError, match="another writer"), store.batch() as batch:
        batch.append(NOTES, frame((1, "slow")))
        Store(store.spark, store.root).replace(NOTES, frame((1, "fast")))
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "fast")]


def test_new_reader_finds_latest_commit(store):
    for commit_number in range(21):
        with store.batch() as batch:
            batch.progress["ticks"] = commit_number
    assert Store(store.spark, store.root).progress("ticks") == 20


def test_seed_data_is_not_modified(spark, frame, tmp_path):
    frame((1, "seed")).write.parquet(seed_path := str(tmp_path / "seed"))
    snapshot = TableSnapshot(DECLARED.columns, [seed_path])
    store = Store(spark, str(tmp_path / "with space"), {DECLARED.name: snapshot})
    with store.batch() as batch:
        batch.upsert(DECLARED, frame((1, "new")))
    assert collect_sorted_rows(store.read(DECLARED)) == [(1, "new")]
    assert collect_sorted_rows(spark.read.parquet(seed_path)) == [(1, "seed")]


def test_reading_unwritten_table_requires_declared_schema(store):
    assert store.read(DECLARED).dtypes == list(DECLARED.fields)
    assert store.read(DECLARED).isEmpty()
    with pytest.raises(StoreError, match="not been built"):
        store.read(NOTES)


def test_replaced_folders_are_listed_for_expiry(store, frame):
    assert store.retired_folders() == []
    [old_folder] = {
        file.rpartition("/")[0]
        for file in store.replace(NOTES, frame((1, "a"))).inputFiles()
    }
    store.replace(NOTES, frame((1, "b")))
    store.replace(MONTHLY, frame((101, "a")))
    assert [Path(folder).name for folder in store.retired_folders()] == [
        Path(old_folder).name
    ]


def test_expire_deletes_only_folders_from_current_run(store, frame):
    Store(store.spark, store.root).replace(NOTES, frame((1, "earlier run")))
    for table in (NOTES, MONTHLY, NOTES, MONTHLY):
        store.replace(table, frame((101, "a"), (201, "b")))
    [retained_folder] = store.expire([NOTES, MONTHLY])
    assert store.retired_folders() == [retained_folder]
    assert collect_sorted_rows(store.spark.read.parquet(retained_folder)) == [
        (1, "earlier run")
    ]
    assert store.read(MONTHLY).count() == store.read(NOTES).count() == 2


def test_temporary_store_does_not_resolve_session_path_on_read(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(
        "rollbook.storage.store.session_path", lambda _: pytest.fail("asked")
    )
    assert Store(spark).read(DECLARED).isEmpty()


def test_scratch_tables_are_deleted_on_exit(spark, frame):
    with Scratch(spark) as scratch:
        file = Path(scratch.keep(frame((1, "a"))).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()
