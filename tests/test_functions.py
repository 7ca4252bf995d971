"""Test that the fast paths in the column functions match their reference implementations.

All input strings are synthetic, and most are deliberately corrupted.
"""

import json
import random

import pytest
from pyspark.sql.functions import col, size

from rollbook.functions.payloads import may_have_undeclared_keys, undeclared_keys
from rollbook.functions.text import WHITE_SPACE, is_not_blank, trim_to_null
from rollbook.jobs.staging import to_landed_files
from rollbook.session import create_local_df
from rollbook.sources import records
from tests.support import builders
from tests.support import plain_files as plain
from tests.support.builders import ATTENDANCE_FILE
from tests.support.compare import assert_rows_equal, collect_sorted_rows

_EDITS = [
    *'"\\,:{}[] _*.-0eE\t\u212a',
    "",
    "null",
    '\\"',
    ',"x":1',
    '"x":1,',
    "\\u0041",
]


@pytest.fixture(scope="module")
def near_plain_lines() -> list[str]:
    """Generate attendance JSON lines in the expected layout, each with up to two random edits."""
    rng = random.Random(5)
    [record] = builders.build_school_records("North", 1, days=1)[ATTENDANCE_FILE]
    recorded_at = record.pop("recorded_at")
    lines = []
    for _ in range(6000):
        reason = rng.choice(
            [{}, *({"reason_code": value} for value in ("ill", None, -1.50, True))]
        )
        format_key = rng.choice(
            [str, str.upper, lambda name: f" {name.replace('_', ' - ')}*"]
        )
        items = (record | reason | {"recorded_at": recorded_at}).items()
        line = json.dumps(
            {format_key(name): value for name, value in items}, default=str
        )
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset] + rng.choice(_EDITS) + line[offset + rng.randrange(2) :]
            )
        lines.append(line)
    return lines


def test_fuzzed_json_parsing_matches_python_reference(spark, near_plain_lines):
    deliveries = {1: {ATTENDANCE_FILE: "\n".join(near_plain_lines).encode()}}
    [(_, feed, expected)] = plain.parse_inbox(builders.build_inbox_rows(deliveries))
    parsed_df = records.parse_files(
        to_landed_files(builders.inbox(spark, deliveries)), feed
    )
    assert min(len(expected.rows), len(expected.rejects)) > 1000
    assert_rows_equal(
        records.filter_accepted_records(parsed_df).select(
            "source_row_number", "fields.*"
        ),
        [(row_number, *values) for row_number, values in expected.rows.items()],
    )
    assert_rows_equal(
        records.rejected(parsed_df).select("source_row_number", "reason", "field_name"),
        [
            (row_number, *rejection)
            for row_number, rejection in expected.rejects.items()
        ],
    )


def test_undeclared_key_prefilter_has_no_false_negatives(
    spark, config, near_plain_lines
):
    fields = config.feed("attendance").field_names
    payload_col = col("payload")
    payloads_df = create_local_df(spark, zip(near_plain_lines), "payload string")
    drifted_df = payloads_df.filter(size(undeclared_keys(payload_col, fields)) > 0)
    assert set(
        collect_sorted_rows(
            drifted_df.select(may_have_undeclared_keys(payload_col, fields))
        )
    ) == {(True,)}


def test_trim_strips_all_whitespace_characters_and_no_others(spark):
    affixes = [
        "",
        *WHITE_SPACE,
        "!",
        "~",
        "\x7f",
        "\x1f",
        "\xe9",
        "\u200b",
        "\U0001f600",
    ]
    texts = [
        prefix + body + suffix
        for prefix in affixes
        for body in ("", "a b")
        for suffix in affixes
    ]
    df = create_local_df(spark, zip([None, *texts]), "text string")
    expected = {None: None} | {text: text.strip(WHITE_SPACE) or None for text in texts}
    actual_df = df.distinct().select(
        "text", trim_to_null(col("text")), is_not_blank("text")
    )
    assert_rows_equal(
        actual_df,
        [(text, trimmed, trimmed is not None) for text, trimmed in expected.items()],
    )
