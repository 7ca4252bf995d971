"""CSV reader that resolves columns from each file's own header.

Spark's CSV reader matches columns by position, drops blank lines and repairs broken quoting,
which would hide the errors that must be reported. Records are split with regexes instead.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from rollbook.config.feeds import Feed
from rollbook.functions.text import matches_fully, text_array
from rollbook.sources.layout import (
    SPLIT_COLUMNS,
    get_header_error,
    normalized,
    with_text,
)
from rollbook.sources.pieces import RecordSplitter

FIRST_ROW_NUMBER = 2

# RFC 4180, except that any line break ends a record and a quote inside an unquoted value is
# literal. Every quantifier is possessive, so matching takes linear time and constant stack space.
_VALUE_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"(?!\z)({_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+)(?:\r\n|\n|\r|\z)"

CUTTER = RecordSplitter(
    re.compile(rf"{_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+(?:\r\n|\n|\r)".encode()),
    has_header=True,
)


def split(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its ``fault``, header and array of records."""
    text, lines = col("text"), col("lines")
    is_malformed = text.contains('"') & ~matches_fully(text, f"(?:{_RECORD_PATTERN})*+")
    return (
        with_text(files)
        .withColumn("names", _values(regexp_extract(text, rf"\A{_RECORD_PATTERN}", 1)))
        .withColumn("header", normalized(col("names"), feed))
        .withColumn("lines", regexp_extract_all(text, lit(rf"\G{_RECORD_PATTERN}"), 1))
        .select(
            *SPLIT_COLUMNS,
            coalesce(
                "text_fault",
                when(is_malformed, "malformed"),
                get_header_error(col("header"), feed),
            ).alias("fault"),
            "names",
            "header",
            F.slice(lines, 2, size(lines)).alias("records"),
        )
    )


def decode(records: DataFrame, feed: Feed) -> DataFrame:
    """Add each record's ``columns``, ``values``, ``record_fault`` and ``raw_payload``."""
    return records.withColumn("values", _values(col("record"))).selectExpr(
        "*",
        "header AS columns",
        "if(size(values) != size(names), 'wrong_count', NULL) AS record_fault",
        """if(size(values) = size(names),
              to_json(map_from_arrays(names, values)),
              to_json(struct(names AS _headers, values AS _values))) AS raw_payload""",
    )


def _values(record: Column) -> Column:
    """Split a record into unquoted values. A blank line returns an empty array."""

    def unquote(value: Column) -> Column:
        inner = substr(value, lit(2), length(value) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(value.startswith('"'), unescaped).otherwise(value)

    raw_values = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_VALUE_PATTERN}),"), 1
    )
    return (
        when(record == "", text_array([]))
        .when(record.contains('"'), transform(raw_values, unquote))
        .otherwise(F.split(record, ","))
    )
