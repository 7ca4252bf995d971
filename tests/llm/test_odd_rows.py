"""Test all operators and stages on nulls, duplicates, long texts, column conflicts and empty input."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from rollbook.llm import queries
from rollbook.session import run_concurrently
from tests.llm.support import generate_text
from tests.support.compare import assert_rows_equal, collect_sorted_rows

QUERIES = [
    queries.piece_segmentations,
    queries.repeated_passages,
    queries.stored_tokens,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.languages,
]
COLUMN_TYPES = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "n_chars": "int64",
}
CONFLICTING_COLUMN_NAMES = [
    "count",
    "rank",
    "score",
    "row",
    "spans",
    "clean",
    "ambiguous",
    "_rank",
    "_word",
    "a.b",
]

_rng = random.Random(1)
ROWS_WITHOUT_NULL_TEXT = [
    (-1, generate_text(_rng, 30_000), "aa", 1),
    (0, "x" * 20_000 + " " + "語" * 20_000, "aa", None),
    (1, "", None, 0),
    (2, "", "bb", 0),
    (3, " \t\n", "bb", 3),
    (5, "z " + generate_text(_rng, 40, "bb"), "bb", 1),
    (6, generate_text(_rng, 40, "bb"), None, 1),
    ((1 << 63) - 1, generate_text(_rng, 40, "bb"), "bb", 1),
]
# The same documents with one empty text replaced by null, plus a duplicate row,
# a duplicate ID whose text sorts lower, and a row with a null ID.
ROWS_WITH_NULL_TEXT = [
    *ROWS_WITHOUT_NULL_TEXT[:2],
    (1, None, None, 0),
    *ROWS_WITHOUT_NULL_TEXT[3:],
]
ROWS_WITH_NULL_TEXT += [
    ROWS_WITHOUT_NULL_TEXT[5],
    (5, "a", "aa", 1),
    (None, "b", "aa", 1),
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    def write_corpus(rows: list[tuple], extra_columns: list[str]) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        table = pa.Table.from_pylist(
            [dict(zip(COLUMN_TYPES, row)) for row in rows], pa.schema(COLUMN_TYPES)
        )
        for name in extra_columns:
            table = table.append_column(
                name, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, corpus_dir / "documents.parquet")
        pq.write_table(
            pa.table({"item_id": [1], "text": ["unseen"]}),
            corpus_dir / "benchmark.parquet",
        )
        return str(corpus_dir)

    return {
        "tidy": write_corpus(ROWS_WITHOUT_NULL_TEXT, []),
        "untidy": write_corpus(ROWS_WITH_NULL_TEXT, CONFLICTING_COLUMN_NAMES),
        "empty": write_corpus([], []),
    }


@pytest.mark.parametrize("query", QUERIES)
def test_dirty_and_clean_inputs_give_same_results(spark, folders, query):
    clean_result, dirty_result, empty_result = run_concurrently(
        spark, lambda path: query(spark, path).toArrow(), folders.values()
    )
    assert set(clean_result["doc_id"].to_pylist()) == {
        row[0] for row in ROWS_WITHOUT_NULL_TEXT
    }
    assert_rows_equal(dirty_result, clean_result)
    assert (
        len(empty_result) == 0
        and empty_result.column_names == clean_result.column_names
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_edge_case_rows_and_all_columns(spark, folders, name, stage):
    def run_stage(corpus_dir: str) -> pa.Table:
        docs_df = queries.read_table(spark, corpus_dir).withColumn(
            "tags", expr("map('k', 1)")
        )
        return stage(spark, docs_df, corpus_dir).drop("tags").toArrow()

    dirty_result, empty_result = run_concurrently(
        spark, run_stage, [folders["untidy"], folders["empty"]]
    )
    assert len(empty_result) == 0
    expected = [
        row + ("extra",) * len(CONFLICTING_COLUMN_NAMES)
        for row in ROWS_WITH_NULL_TEXT[: len(ROWS_WITHOUT_NULL_TEXT)]
    ]
    if name == "language_id":
        rows_with_letters = [row for row in expected if row[0] not in (1, 2, 3)]
        assert collect_sorted_rows(dirty_result) == [
            (*row[:2], row[2] or "bb", *row[3:]) for row in rows_with_letters
        ]
    elif name == "piece_encoding":
        segmentation_counts = {1: 1, 2: 1, 3: 2}
        expected_ranks = [
            (row[0], n + 1, True)
            for row in ROWS_WITHOUT_NULL_TEXT
            for n in range(segmentation_counts.get(row[0], 4))
        ]
        assert (
            collect_sorted_rows(dirty_result.select(["doc_id", "rank", "round_trip"]))
            == expected_ranks
        )
    else:
        assert collect_sorted_rows(dirty_result) == expected
