"""Preprocess raw documents into token ids for model training. Part of ``rollbook.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``benchmark.parquet``. Every stage except the last preserves its input columns, regardless of
their names. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``,
keeping the row whose text sorts last. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, to_json

from rollbook.llm import contamination, language_id, pieces
from rollbook.llm.corpus import deduplicate_by_id, clean_text
from rollbook.llm.near_duplicates import cluster_near_duplicates
from rollbook.llm.queries import load_piece_model, read_table
from rollbook.llm.sanitisation import sanitise
from rollbook.llm.tasks import release_memory
from rollbook.operators.sieve import prefiltered_join
from rollbook.session import trim_native_heap
from rollbook.storage.scratch import (
    materialize_for_session,
    release_shuffles,
    session_path,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and impute null ``lang`` values.

    The classifier is trained on the documents' own labels. If no document is labelled, language
    filtering is skipped.
    """
    classifier = language_id.fit(docs)
    _release_driver_memory(spark)
    if not classifier.languages:
        return _pack_rows(docs).select("row.*")
    predictions = language_id.identify_languages(docs, classifier)
    unlabelled = (
        docs.filter("lang IS NULL")
        .selectExpr("doc_id", "true AS unlabelled")
        .distinct()
    )
    decisions = predictions.join(unlabelled, "doc_id", "left").filter(
        "ambiguous OR unlabelled"
    )
    filtered_docs = _join_decisions(docs, decisions, "left").filter(
        "ambiguous IS NOT TRUE"
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return filtered_docs.select(labelled_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    duplicates = cluster_near_duplicates(docs).filter("doc_id != class_id")
    return _join_decisions(docs, duplicates, "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    index = contamination.write_index(docs, session_path(spark))
    matches = contamination.find_matches(index, read_table(spark, sf_dir, "benchmark"))
    contaminated = contamination.compute_contamination(index, matches).filter(
        "contaminated"
    )
    return _join_decisions(docs, contaminated.select("doc_id"), "left_anti").select(
        "row.*"
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise texts containing PII and recompute their ``n_chars``; other rows are unchanged."""
    sanitised = (
        sanitise(docs).filter("size(spans) > 0").selectExpr("doc_id", "text AS clean")
    )
    row = col("row").withField("text", coalesce("clean", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", coalesce(length("clean"), "row.n_chars"))
    return (
        _join_decisions(docs, sanitised, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each text's 4-best SentencePiece ``ids`` by ``rank``, with a round-trip check."""
    return pieces.encode(docs, load_piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize_for_session(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and pack all columns into ``row`` to avoid name collisions."""
    packed = docs.select("doc_id", clean_text(), struct("*").alias("row"))
    with_tiebreaker = packed.withColumn("rest", to_json("row"))
    return deduplicate_by_id(with_tiebreaker, "doc_id", ["text", "rest"]).select(
        "doc_id", "row"
    )


def _join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join a small set of decisions on ``doc_id`` without shuffling unmatched documents."""
    materialized = materialize_for_session(decisions)
    _release_driver_memory(docs.sparkSession)
    return prefiltered_join(_pack_rows(docs), materialized, ["doc_id"], how)


def _release_driver_memory(spark: SparkSession) -> None:
    """Free memory in the driver processes that would otherwise accumulate across stages."""
    release_shuffles(spark)
    release_memory()
    trim_native_heap(spark)
