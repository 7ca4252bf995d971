"""Input cleaning and deduplication shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from rollbook.operators.relations import latest_per_key
from rollbook.operators.sieve import split_by_candidate_keys


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each non-null id.

    Only ids are shuffled to detect duplicates; rows with a unique id are not shuffled.
    """
    df = df.dropna(subset=[id_column])
    duplicate_ids = df.groupBy(id_column).count().filter("count > 1")
    candidates_df, unique_df = split_by_candidate_keys(df, duplicate_ids, [id_column])
    return unique_df.unionByName(latest_per_key(candidates_df, [id_column], order_by))


def clean_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def prepare_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_columns``, deduplicated by ``doc_id``."""
    cleaned_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), clean_text(), *extra_columns
    )
    return deduplicate_by_id(cleaned_df, "doc_id", ["text", *extra_columns])
