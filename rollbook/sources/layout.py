"""Encoding and header validation shared by all file formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    size,
    transform,
    when,
)

from rollbook.config.feeds import Feed
from rollbook.functions.text import normalize_name, text_array

# Metadata columns that identify a split's source file and its position in that file.
SPLIT_COLUMNS = ("source_file_id", "run_id", "records_before", "fetch_fault")


def with_text(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``text``, stripping any byte-order mark, and add ``text_fault``."""
    text_sql = "CAST(if(startswith(content, X'EFBBBF'), substr(content, 4), content) AS string)"
    return files.selectExpr(*SPLIT_COLUMNS, f"{text_sql} AS text").selectExpr(
        "*",
        """CASE WHEN text = '' THEN 'empty'
                WHEN NOT is_valid_utf8(text) THEN 'bad_encoding' END AS text_fault""",
    )


def normalized(names: Column, feed: Feed) -> Column:
    """Normalize source column names. Names that already match a declared field skip the regex."""
    declared_names = text_array(feed.field_names)
    return transform(
        names,
        lambda name: when(array_contains(declared_names, name), name).otherwise(
            normalize_name(name)
        ),
    )


def get_header_error(columns: Column, feed: Feed) -> Column:
    """Return the error code for normalized column names, or null if they are valid for the feed."""
    distinct_columns = array_distinct(array_remove(columns, ""))
    missing_columns = array_except(text_array(feed.required_columns), columns)
    return when(size(distinct_columns) < size(columns), "bad_header").when(
        size(missing_columns) > 0, "missing_columns"
    )
