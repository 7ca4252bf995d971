"""Text cleaning and matching."""

import fnmatch
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    when,
)

# The characters with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    last_byte = substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = _starts_with_non_whitespace(text) & _starts_with_non_whitespace(
        last_byte
    )
    return when(is_trimmed, text).otherwise(
        nullif(btrim(text, lit(WHITE_SPACE)), lit(""))
    )


def is_not_blank(column: str) -> Column:
    """Return true unless the column's value is null, empty or only whitespace."""
    text = col(column).cast("string")
    return text.isNotNull() & (
        _starts_with_non_whitespace(text) | text.rlike(r"\P{IsWhite_Space}")
    )


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``; ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_glob(name: Column, pattern: str) -> Column:
    """Match a file name against a case-sensitive glob with ``*``, ``?`` and ``[...]``."""
    if not set(pattern) & set("*?["):
        return name == pattern
    return matches_fully(name, fnmatch.translate(pattern))


def normalize_name(name: Column) -> Column:
    """Convert a source column name to snake case: ``' Student - ID*'`` becomes ``student_id``."""
    return btrim(regexp_replace(lower(name), "[^a-z0-9]+", "_"), lit("_"))


def text_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal as a single Spark expression."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    items = ", ".join(f"'{value}'" for value in escaped)
    return expr(f"CAST(array({items}) AS array<string>)")


def _starts_with_non_whitespace(text: Column) -> Column:
    """Check the start of ``text`` by byte comparison, so most values skip the Unicode scan."""
    return text.between("!", "~")
