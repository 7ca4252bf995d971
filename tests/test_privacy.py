"""Test suppression and redaction against pure Python reference implementations."""

import json
import random
from collections import defaultdict
from itertools import count

import pytest

from rollbook.errors import RequestError
from rollbook.operators.suppression import suppress_recoverable_cells
from rollbook.queries import privacy, sql
from rollbook.session import create_local_df
from tests.support import plain_files as plain
from tests.support.compare import assert_rows_equal, collect_sorted_rows, run_sql


def compute_suppression_passes(cell_sizes: dict[tuple, int]) -> dict[tuple, int]:
    """Map each suppressed cell to the pass that suppresses it. Cell keys end in (row, column)."""
    suppressed = {cell: 0 for cell, size in cell_sizes.items() if size < 10}
    axis_groups = defaultdict(list)
    for cell in cell_sizes:
        axis_groups[cell[:-2], "row", cell[-2]].append(cell)
        axis_groups[cell[:-2], "column", cell[-1]].append(cell)
    for pass_number in count(1):
        complementary_cells = [
            min(unsuppressed, key=lambda cell: (cell_sizes[cell], cell))
            for group in axis_groups.values()
            if (unsuppressed := [cell for cell in group if cell not in suppressed])
            and len(group) - len(unsuppressed) == 1
        ]
        if not complementary_cells:
            return suppressed
        suppressed |= dict.fromkeys(complementary_cells, pass_number)


def test_status_crosstab_suppression_matches_reference(spark, folder):
    cells = run_sql(
        folder,
        f"""SELECT school_year, district_key, school_key, attendance_status,
                count(DISTINCT student_key), count(*)
            FROM ({sql.load_statement("mark_period_pairs")}) GROUP BY ALL""",
    )
    suppressed = compute_suppression_passes(
        {row[:4]: row[4] for row in collect_sorted_rows(cells)}
    )
    expected = [
        (*row[:4], suppressed.get(row[:4]), None if row[:4] in suppressed else row[5])
        for row in collect_sorted_rows(cells)
    ]
    assert_rows_equal(privacy.complementary_suppression(spark, folder), expected)


def test_suppression_cascades_across_passes_and_breaks_ties(spark):
    rng = random.Random(4)
    cell_sizes = {
        ("stairs", f"r{n // 2}", f"c{(n + 1) // 2}"): 20 if n else 1 for n in range(12)
    }
    for _ in range(150):
        cell = (f"t{rng.randrange(3)}", f"r{rng.randrange(20)}", f"c{rng.randrange(6)}")
        cell_sizes[cell] = rng.choice([9, 10, 10, 10, 10, 11, 11, 30])
    suppressed = compute_suppression_passes(cell_sizes)
    assert max(suppressed.values()) == 11
    rows = [(*cell, size) for cell, size in cell_sizes.items()]
    cells = create_local_df(spark, rows, "t string, r string, c string, n int")
    actual = suppress_recoverable_cells(cells, ["t"], ["r", "c"], "n", 10)
    assert_rows_equal(actual, [(*row, suppressed.get(row[:3])) for row in rows])


def test_redaction_keeps_only_allowed_declared_fields(spark, folder, config):
    declared_fields = {name for feed in config.feeds for name in feed.field_names}
    allowed_fields = declared_fields.difference(config.privacy.prohibited_fields)

    def parse_fields(text: str) -> dict:
        try:
            value = json.loads(
                text, object_pairs_hook=tuple, parse_float=lambda digits: [digits]
            )
        except ValueError:
            return {}
        return (
            {plain.to_snake_case(k): v for k, v in value}
            if isinstance(value, tuple)
            else {}
        )

    payloads = {
        record["rejected_record_id"]: parse_fields(record["raw_payload"])
        for record in plain.load(folder, "rejected_records")
    }
    redacted = collect_sorted_rows(privacy.redact_quarantine_payloads(spark, folder))
    assert [row[0] for row in redacted] == sorted(payloads)
    for record_id, field_names, removed_count, payload in redacted:
        expected = {
            name: value
            for name, value in payloads[record_id].items()
            if name in allowed_fields
        }
        assert (field_names, removed_count) == (
            ",".join(sorted(expected)),
            len(payloads[record_id]) - len(expected),
        )
        assert list(json.loads(payload)) == sorted(expected)
        assert parse_fields(payload) == expected


@pytest.mark.parametrize(
    "dimension", ["student_id", "scale_score", "attendance_status"]
)
def test_disallowed_dimension_is_rejected_before_reading_tables(
    spark, tmp_path, dimension
):
    with pytest.raises(RequestError, match=dimension):
        privacy.guarded_assessment_aggregate(
            spark, f"{tmp_path}/absent", ["subject", dimension]
        )
