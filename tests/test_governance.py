"""Test the catalog, quarantine resolution and erasure against Python and SQL references."""

import json
import re
from collections import Counter, defaultdict

import pytest

from rollbook.errors import ConfigError
from rollbook.functions.text import WHITE_SPACE
from rollbook.plans.models import MODEL_TABLES
from rollbook.queries import governance, sql
from rollbook.queries.workspace import DEMO_SETTINGS
from rollbook.storage import tables
from tests.support import plain_files as plain
from tests.support.builders import edit_and_load_config
from tests.support.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.support.sessions import running_ahead

QUERIES = [
    governance.erase_student,
    governance.resolve_quarantine,
    governance.governance_catalog,
]


@pytest.fixture(scope="module")
def result_of(spark, folder):
    with running_ahead(spark, folder, QUERIES) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def stored(folder, config) -> dict[str, list[dict]]:
    input_tables = [
        tables.ERASURE_REQUESTS,
        *tables.AUDIT_TABLES,
        *map(tables.staged, config.feeds),
    ]
    return {table.name: plain.load(folder, table.name) for table in input_tables}


def position(row: dict) -> tuple:
    return row["source_file_id"], row["source_row_number"]


def test_catalog_row_counts_match_source_tables(result_of, folder, stored):
    entries = result_of(governance.governance_catalog).to_pylist()
    trusted_counts = Counter(
        run_sql(folder, sql.load_statement("trusted_rows"))["dataset"].to_pylist()
    )
    assert Counter((e["kind"], e["version"]) for e in entries) == {
        ("feed", "1.0.0"): 4,
        ("metric", "2.0.0"): 16,
    }
    for entry in entries:
        source = entry["source_table"]
        if entry["kind"] == "feed":
            expected = (
                len(stored[source]),
                trusted_counts[source.removeprefix("staged_")],
            )
        else:
            values = run_sql(folder, sql.load_statement(source))[entry["name"]]
            expected = len(values), len(values) - values.null_count
            assert (entry["privacy_class"] == "internal") == (
                entry["grain_columns"] == "run_id"
            )
        assert (entry["row_count"], entry["usable_count"]) == expected


@pytest.mark.parametrize(
    "edit",
    [
        ("metrics", 'version = "2.0.0"', ""),
        ("metrics", "refresh_expectation =", "# "),
        ("metrics", "supporting = true", ""),
        ("feeds", 'grain = "One student."', ""),
    ],
)
def test_incomplete_or_ambiguous_catalog_is_rejected(tmp_path, edit):
    with pytest.raises(ConfigError):
        edit_and_load_config(tmp_path, *edit)


def extract_payload_key(payload: str, key_fields: tuple[str, ...]) -> tuple | None:
    try:
        items = json.loads(payload).items()
    except (ValueError, AttributeError):
        return None
    values = {
        re.sub("[^a-z0-9]+", "_", name.lower()).strip("_"): v for name, v in items
    }
    key = tuple(
        isinstance(values.get(f), str) and values[f].strip(WHITE_SPACE)
        for f in key_fields
    )
    return key if all(key) else None


def test_quarantine_entries_are_resolved_by_earliest_correction(
    result_of, folder, stored, config
):
    run_start_times = {run["run_id"]: run["started_at"] for run in stored["load_runs"]}
    file_names = {
        file["source_file_id"]: file["original_filename"]
        for file in stored["source_files"]
    }
    trusted_positions = set(
        map(position, run_sql(folder, sql.load_statement("trusted_rows")).to_pylist())
    )
    versions = defaultdict(list)
    for feed in config.feeds:
        for row in stored[tables.staged(feed).name]:
            if position(row) in trusted_positions:
                key = tuple(row[name] and str(row[name]) for name in feed.natural_key)
                versions[feed.name, key].append(
                    (run_start_times[row["run_id"]], *position(row))
                )

    def get_expected_resolution(entry: dict) -> tuple:
        unchanged = entry["resolution_status"], entry["resolved_at"], None, None
        feed = plain.FEEDS.get(file_names.get(entry["source_file_id"]))
        if entry["resolution_status"] != "unresolved":
            return "already_closed", *unchanged
        if not (
            key := feed and extract_payload_key(entry["raw_payload"], feed.natural_key)
        ):
            return "no_key", *unchanged
        started_at = run_start_times.get(entry["run_id"])
        corrections = [
            version
            for version in versions[feed.name, key]
            if started_at and version[0] > started_at
        ]
        if not corrections:
            return "open", *unchanged
        return "corrected", "resolved", DEMO_SETTINGS.as_of, *min(corrections)[1:]

    expected = [
        (e["rejected_record_id"], *get_expected_resolution(e))
        for e in stored["rejected_records"]
    ]
    assert_rows_equal(result_of(governance.resolve_quarantine), expected)
    assert len({row[1] for row in expected}) in (0, 4)


def normalise_student_id(student_id: str | None) -> bytes:
    return (student_id or "").strip(WHITE_SPACE).encode().lower()


def get_local_student_key(row: dict) -> tuple:
    return row["district_id"], row.get("local_student_number")


def get_model_table_metrics(folder: str) -> dict[str, list]:
    control_expr = (
        "coalesce(fields ->> 'source_row_number', fields ->> 'enrolled_student_count')"
    )
    totals_sql = f"""SELECT model_name, count(*), sum({control_expr}::BIGINT)::BIGINT
        FROM ({sql.load_statement("warehouse_rows")}) GROUP BY ALL"""
    metrics_by_model = {
        name: metrics
        for name, *metrics in collect_sorted_rows(run_sql(folder, totals_sql))
    }
    return {name: metrics_by_model.get(name, [0, None]) for name in MODEL_TABLES}
