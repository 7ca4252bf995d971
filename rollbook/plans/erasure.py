"""Find all rows belonging to students who are the subject of an erasure request."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    regexp_extract_all,
    translate,
)

from rollbook.functions.text import is_not_blank, trim_to_null
from rollbook.operators.relations import union_all
from rollbook.operators.sieve import among, prefiltered_join
from rollbook.storage.tables import SOURCE_ROW_KEY

STAGED_ROW_KEY = ("staging_row_id", *SOURCE_ROW_KEY)

_LOCAL_NUMBER_KEY = ("district_id", "local_student_number")


def normalize_student_id(column: str = "student_id") -> Column:
    """Trim whitespace and lowercase ASCII letters so IDs can be matched against requests."""
    trimmed = trim_to_null(col(column))
    return translate(trimmed, string.ascii_uppercase, string.ascii_lowercase).alias(
        "child"
    )


def get_requested_students(requests: DataFrame) -> DataFrame:
    """Return the distinct normalized IDs in ``requests`` as ``child``, dropping nulls and blanks."""
    return requests.select(normalize_student_id()).dropna().distinct()


def filter_by_students(df: DataFrame, student_ids: DataFrame) -> DataFrame:
    """Return the rows whose normalized ``student_id`` is in ``student_ids``."""
    return prefiltered_join(
        df.select("*", normalize_student_id()), student_ids, ["child"], "left_semi"
    ).drop("child")


def get_local_numbers(roster: DataFrame, student_ids: DataFrame) -> DataFrame:
    """Return the distinct (district, local student number) pairs of the given students."""
    matched = filter_by_students(
        roster.filter(is_not_blank("local_student_number")), student_ids
    )
    return matched.select(*_LOCAL_NUMBER_KEY).distinct()


def find_staged_rows(
    staged: Mapping[str, DataFrame], student_ids: DataFrame, local_numbers: DataFrame
) -> DataFrame:
    """Return ``dataset``, ``student_id`` and ``STAGED_ROW_KEY`` for the students' staged rows.

    Roster rows with no student ID are matched on ``local_numbers`` instead.
    """
    rows_without_id = staged["students"].filter(~is_not_blank("student_id"))
    matches = [
        (dataset, filter_by_students(df, student_ids)) for dataset, df in staged.items()
    ]
    matches.append(
        (
            "students",
            prefiltered_join(
                rows_without_id, local_numbers, _LOCAL_NUMBER_KEY, "left_semi"
            ),
        )
    )
    return union_all(
        df.select(lit(dataset).alias("dataset"), "student_id", *STAGED_ROW_KEY)
        for dataset, df in matches
    )


def find_unstaged_entries(
    quarantine: DataFrame, staged: Mapping[str, DataFrame], student_ids: DataFrame
) -> DataFrame:
    """Return the IDs of the students' quarantined records that have no staged row.

    A record matches if its raw payload contains one of ``student_ids`` as a whole token.
    """
    tokens = array_distinct(regexp_extract_all("raw_payload", lit("[A-Za-z0-9-]+"), 0))
    tokenized = quarantine.withColumn("student_id", explode(tokens))
    matched = filter_by_students(tokenized, student_ids).select(
        "rejected_record_id", *SOURCE_ROW_KEY
    )
    staged_keys = union_all(df.select(*SOURCE_ROW_KEY) for df in staged.values())
    unstaged = matched.join(
        among(matched, *SOURCE_ROW_KEY)(staged_keys), list(SOURCE_ROW_KEY), "left_anti"
    )
    return unstaged.select("rejected_record_id")
