"""JSON Lines reader. Column names come from each line's own keys."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    map_keys,
    map_values,
    regexp_replace,
    size,
    when,
    zip_with,
)

from rollbook.config.feeds import Feed
from rollbook.functions.payloads import (
    parse_json_object,
    build_simple_record_pattern,
    extract_raw_values,
)
from rollbook.functions.text import text_array
from rollbook.sources.layout import (
    SPLIT_COLUMNS,
    get_header_error,
    normalized,
    with_text,
)
from rollbook.sources.pieces import RecordSplitter

FIRST_ROW_NUMBER = 1

CUTTER = RecordSplitter(re.compile(rb"[^\r\n]*+(?:\r\n|\n|\r)"))

# The start of a value that parsing would reformat: a decimal, exponent, -0, array or object.
_RESERIALIZED_VALUE_PATTERN = r'"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE])'

# Normalize line endings to LF, and drop the empty line that follows a trailing newline.
_NORMALIZE_NEWLINES_EXPR = (
    r"if(contains(text, '\r'), replace(replace(text, '\r\n', '\n'), '\r', '\n'), text)"
)
_LINES_EXPR = "slice(lines, 1, size(lines) - if(element_at(lines, -1) = '', 1, 0))"


def split(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its ``fault`` and array of lines."""

    def has_valid_keys(line: Column) -> Column:
        wrapped_keys = array(normalized(map_keys(parse_json_object(line)), feed))
        return exists(
            wrapped_keys,
            lambda keys: keys.isNotNull() & get_header_error(keys, feed).isNull(),
        )

    # exists short-circuits at the first valid line, which in most files is the first line.
    missing_columns_error = when(~exists("lines", has_valid_keys), "missing_columns")
    return (
        with_text(files)
        .withColumn("lines", F.split(expr(_NORMALIZE_NEWLINES_EXPR), "\n"))
        .select(
            *SPLIT_COLUMNS,
            coalesce("text_fault", missing_columns_error).alias("fault"),
            expr("CAST(NULL AS array<string>) AS names"),
            expr("CAST(NULL AS array<string>) AS header"),
            expr(f"{_LINES_EXPR} AS records"),
        )
    )


def decode(records: DataFrame, feed: Feed) -> DataFrame:
    """Add each line's ``columns``, ``values``, ``record_fault`` and ``raw_payload``.

    Lines in the feed's declared layout take a regex fast path. Only the rest are parsed as JSON.
    """
    line = col("record")
    members = col("members")
    matches_layout = size("cut") > 1
    columns = when(matches_layout, text_array(feed.field_names)).otherwise(
        normalized(map_keys(members), feed)
    )
    values = when(matches_layout, col("cut")).otherwise(
        _extract_member_values(line, members)
    )
    record_error = (
        when(matches_layout, None)
        .when(members.isNull(), "not_object")
        .when(get_header_error(col("columns"), feed).isNotNull(), "bad_keys")
    )
    payload_sql = (
        "if(record_fault IS NULL, record, to_json(struct(record AS _raw_line)))"
    )
    return (
        records.withColumn("cut", _split_fields(line, feed))
        .withColumn("members", when(~matches_layout, parse_json_object(line)))
        .withColumns({"columns": columns, "values": values})
        .withColumn("record_fault", record_error)
        .withColumn("raw_payload", expr(payload_sql))
    )


def _split_fields(line: Column, feed: Feed) -> Column:
    """Split a line into field values plus a trailing empty string. Other layouts are not split."""
    pattern = build_simple_record_pattern(
        feed.field_names, [f.name for f in feed.fields if f.optional]
    )
    replacement = "".join(
        f"${2 * i + 1}${2 * i + 2}\n" for i in range(len(feed.fields))
    )
    return F.split(regexp_replace(line, pattern, replacement), "\n")


def _extract_member_values(line: Column, members: Column) -> Column:
    """Return the object's values, decoding strings and keeping the raw text of other types."""

    def choose_value(parsed: Column, raw: Column) -> Column:
        return when(parsed.isNull() | raw.startswith('"'), parsed).otherwise(raw)

    parsed_values = map_values(members)
    needs_raw_values = members.isNotNull() & line.rlike(_RESERIALIZED_VALUE_PATTERN)
    return when(
        needs_raw_values,
        zip_with(parsed_values, extract_raw_values(line), choose_value),
    ).otherwise(parsed_values)
