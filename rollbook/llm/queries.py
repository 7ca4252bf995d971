"""Entry points that run each operator on ``<table>.parquet`` files with production settings.

Text, span and file outputs are reported as digests so that runs are easy to compare. Tokenizer
files are loaded from ``TOKENIZER_DIR`` unless a folder is given.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from rollbook.llm import (
    contamination,
    identifiers,
    language_id,
    language_model,
    pieces,
    token_files,
)
from rollbook.llm.arrays import flatten_lists
from rollbook.llm.near_duplicates import cluster_near_duplicates
from rollbook.llm.neighbours import nearest_neighbours
from rollbook.llm.piece_model import PieceModel
from rollbook.llm.repeats import remove_repeats
from rollbook.llm.sanitisation import sanitise
from rollbook.storage.scratch import materialize_for_session, session_path

END_OF_DOCUMENT = 2


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. The file is only opened on the driver."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def load_piece_model(folder: str | None = None) -> PieceModel:
    """Load the SentencePiece model used to encode corpora."""
    return PieceModel(get_tokenizer_path("piece_bpe_32k.model", folder))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document belongs to ``fold``, one of ``num_folds`` deterministic splits."""
    return (F.crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def piece_segmentations(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, with a round-trip check."""
    return pieces.encode(read_table(spark, folder), load_piece_model(tokenizers))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and report each document's removed word count and remaining text hash."""
    normalised_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return remove_repeats(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the corpus to ORC as token ids, then read it back and summarise each document."""

    @arrow_udf("long")
    def crc32(ids: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(ids)
        uint32_ids = values.astype("<u4")
        return pa.array(
            [zlib.crc32(uint32_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    output_path = session_path(spark)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizers)
    token_files.write_token_files(
        read_table(spark, folder), output_path, tokenizer_path, END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clusters_df = cluster_near_duplicates(read_table(spark, folder))
    return clusters_df.withColumn("kept", col("doc_id") == col("class_id"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a suffix tree language model trained on 90% of them."""
    docs = read_table(spark, folder)
    held_out = in_fold(10, 0)
    model = language_model.fit(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the items it matches.

    All columns are based on exact phrase matches except ``n_near``, which counts the words covered
    by any match with up to two intervening words, including exact matches.
    """
    index = contamination.write_index(read_table(spark, folder), session_path(spark))
    benchmark_df = read_table(spark, folder, "benchmark")
    matches_df = materialize_for_session(
        contamination.find_matches(index, benchmark_df, slop=2)
    )
    exact_df = contamination.compute_contamination(index, matches_df.filter("exact"))
    near_df = contamination.compute_contamination(index, matches_df).selectExpr(
        "doc_id", "n_hit AS n_near"
    )
    return exact_df.join(near_df, "doc_id").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(array_sort(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII identifier counts by type and all redacted spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(read_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_TYPE_NAMES
        ),
        sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_TYPE_NAMES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the documents."""
    docs = read_table(spark, folder)
    held_out = in_fold(4, 2)
    predictions_df = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "ambiguous")
