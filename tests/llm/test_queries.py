"""Test the queries and the pipeline on the sample corpus."""

import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import pieces, queries, query_sql
from rollbook.llm.identifiers import IdentifierDetector
from tests.llm.support import replace_random_words
from tests.support.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.support.sessions import running_ahead

REFERENCE_SQL_BY_QUERY = {
    queries.repeated_passages: query_sql.REPEATED_PASSAGES_SQL,
    queries.benchmark_overlap: query_sql.BENCHMARK_OVERLAP_SQL,
    queries.nearest_vectors: query_sql.NEAREST_VECTORS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.language_model_scores,
    queries.stored_tokens,
    queries.languages,
]


@pytest.fixture(scope="module")
def result_of(spark, sample):
    with running_ahead(
        spark,
        sample,
        [*REFERENCE_SQL_BY_QUERY, *QUERIES_WITHOUT_SQL, queries.personal_data],
    ) as results:
        yield results


@pytest.fixture(scope="module")
def corpus(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(result_of, sample, query):
    actual = result_of(query)
    expected = run_sql(sample, REFERENCE_SQL_BY_QUERY[query])
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)


def test_reports_benchmark_text_with_inserted_words_as_near_match(spark, tmp_path):
    words = [f"w{n}" for n in range(13)]
    texts = [
        " ".join(["a", *words[:6], *["x"] * gap, *words[6:], "z"]) for gap in range(4)
    ]
    benchmark = pa.table({"item_id": [1], "text": [" ".join(words)]})
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    actual = queries.benchmark_overlap(spark, str(tmp_path)).toArrow()
    assert collect_sorted_rows(
        actual.select(["doc_id", "n_hit", "n_items", "contaminated", "n_near"])
    ) == [
        (0, 13, 1, True, 13),
        (1, 0, 0, False, 14),
        (2, 0, 0, False, 15),
        (3, 0, 0, False, 0),
    ]
    assert_rows_equal(actual, run_sql(str(tmp_path), query_sql.BENCHMARK_OVERLAP_SQL))


def test_suffix_tree_outperforms_exact_unigram_baseline_on_held_out_text(
    result_of, sample, corpus, tmp_path
):
    ids = [doc["doc_id"] for doc in corpus]
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "held_out": held_out}), tmp_path / "folds.parquet"
    )
    shutil.copy(f"{sample}/documents.parquet", tmp_path)
    scores = result_of(queries.language_model_scores)
    assert_rows_equal(
        scores.drop_columns("score"),
        run_sql(str(tmp_path), query_sql.UNIGRAM_SCORES_SQL),
    )
    held_out_scores = scores.filter(scores["held_out"]).to_pandas()
    assert held_out_scores.score.sum() > held_out_scores.base_score.sum()


def test_stored_tokens_match_tokenizer_output(result_of, corpus):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    expected, offset = [], 0
    for doc in corpus:
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))
        expected.append((doc["doc_id"], offset, len(ids), checksum))
        offset += len(ids)
    assert_rows_equal(result_of(queries.stored_tokens), expected)


def test_identifies_languages_of_held_out_documents(result_of, corpus):
    predictions = zip(
        collect_sorted_rows(result_of(queries.languages)), corpus, strict=True
    )
    is_correct = [
        language == doc["lang"]
        for (_, held_out, language, *_), doc in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_reported_spans_include_every_identifier(result_of, corpus):
    for row, doc in zip(
        collect_sorted_rows(result_of(queries.personal_data)), corpus, strict=True
    ):
        mentions = [
            f"{m.kind}:{m.start}:{m.end}"
            for m in IdentifierDetector().mentions(doc["text"])
        ]
        spans = row[-1].split(",") if row[-1] else []
        assert [span for span in spans if not span.startswith("term")] == mentions
        assert sum(row[1:5]) == len(mentions) and bool(spans) == bool(mentions)


def test_pipeline_keeps_top_four_segmentations(spark):
    text = "Several ways to spell these words"
    docs_df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    rows = (
        corpus_pipeline.encode_pieces(spark, docs_df, "unused")
        .orderBy("rank")
        .collect()
    )
    assert [(row.rank, row.round_trip) for row in rows] == [
        (n, True) for n in (1, 2, 3, 4)
    ]
    assert len({tuple(row.ids) for row in rows}) == 4
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )


def test_pipeline_applies_every_stage(spark, sample, corpus, tmp_path):
    rng = random.Random(1)
    english_tokens = " ".join(
        doc["text"] for doc in corpus[:200] if doc["lang"] == "en"
    ).split()
    words = [word for word in english_tokens if word.isalpha()]
    clean_text, contaminated_prefix, pii_prefix = (
        " ".join(rng.choices(words, k=300)) for _ in range(3)
    )
    benchmark_text = pq.read_table(f"{sample}/benchmark.parquet")["text"][0].as_py()
    # The email address is synthetic.
    injected_texts = [
        clean_text,
        clean_text,
        replace_random_words(rng, clean_text, 3),
        "1234 5678 !",
        f"{contaminated_prefix} {benchmark_text}",
    ]
    injected_texts.append(f"{pii_prefix} write.to@example.org")
    injected_docs = [
        {"doc_id": 10**6 + n, "text": text, "lang": "en"}
        for n, text in enumerate(injected_texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(corpus + injected_docs), tmp_path / "documents.parquet"
    )
    shutil.copy(f"{sample}/benchmark.parquet", tmp_path)

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    texts = dict(
        collect_sorted_rows(
            pieces.decode(encoded_df, queries.load_piece_model()).select(
                "doc_id", "text"
            )
        )
    )
    assert [doc_id - 10**6 for doc_id in texts if doc_id >= 10**6] == [0, 5]
    assert texts[10**6] == clean_text and texts[10**6 + 5].endswith(" [EMAIL]")
    assert len(set(texts.values())) == len(texts) > 0.8 * len(corpus)
    assert not any(map(IdentifierDetector().mentions, texts.values()))
