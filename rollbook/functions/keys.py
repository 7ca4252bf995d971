"""Warehouse keys and audit ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    md5,
    shiftrightunsigned,
    xxhash64,
)


def surrogate_key(*columns: str) -> Column:
    """Build an unsalted MD5 key for a non-sensitive entity, such as a school."""
    parts = [coalesce(col(name).cast("string"), lit("")) for name in columns]
    return md5(concat_ws("||", *parts))


def secret(secret: str) -> Column:
    """Return a constant whose value does not appear in query plans.

    A plain literal would leak through ``explain`` output, the event log and error messages.
    This uses a scalar subquery on a one-row inline table, whose rows Spark does not print.
    """
    return expr(f"string((SELECT col1 FROM VALUES (X'{secret.encode().hex()}')))")


def pseudonymise(salt: str, namespace: str, *columns: str) -> Column:
    """Hash a personal identifier with salted MD5. The result is null if any input is null."""
    parts = [part for name in columns for part in (lit("|"), col(name).cast("string"))]
    return md5(concat(secret(salt), lit(f"|{namespace}"), *parts))


def student_key(salt: str) -> Column:
    """Return the pseudonymised ``student_id``, consistent across all models."""
    return pseudonymise(salt, "student", "student_id")


def date_key(column: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def audit_id(*parts: Column | str) -> Column:
    """Hash ``parts`` into a deterministic, non-negative id that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*parts), 1)
