"""Student placement history and identity resolution across roster deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    lower,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)

from rollbook.functions.keys import secret, student_key
from rollbook.functions.text import is_not_blank
from rollbook.functions.times import utc_date
from rollbook.operators.components import find_connected_components
from rollbook.operators.relations import (
    join_summary,
    latest_per_key,
    with_preceding_aggregate,
)
from rollbook.plans import dimensions
from rollbook.storage.scratch import checkpoint
from rollbook.storage.tables import SOURCE_ROW_KEY

_TRACKED_COLUMNS = ("district_key", "school_key", "grade_level", "is_active")


def build_placement_history(trusted_roster: DataFrame, salt: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per student and period of unchanged placement.

    A placeholder ID can appear in every roster and cause skew, so each student's snapshots are
    ordered in daily buckets rather than in a single window.
    """
    started_col = "run_started_at"
    window_args = {
        "group": ["student_key"],
        "block": utc_date(started_col),
        "position": unix_micros(started_col),
    }
    identified = trusted_roster.filter("student_id IS NOT NULL")
    snapshots = checkpoint(
        dimensions.build_dim_student(
            latest_per_key(identified, ["student_id", started_col], SOURCE_ROW_KEY),
            salt,
        ).select("student_key", started_col, struct(*_TRACKED_COLUMNS).alias("state"))
    )
    changes = checkpoint(
        with_preceding_aggregate(
            snapshots, "previous", F.max, struct(started_col, "state"), **window_args
        )
        .filter("NOT state <=> previous.state")
        .drop("previous")
    )
    versions = with_preceding_aggregate(
        changes, "earlier", F.sum, lit(1), **window_args
    ).selectExpr(
        "student_key",
        "int(coalesce(earlier, 0) + 1) AS version_number",
        "state.*",
        f"{started_col} AS valid_from",
    )
    end_times = versions.selectExpr(
        "student_key", "version_number - 1 AS version_number", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["student_key", "version_number"], "left")


def link_identities(roster: DataFrame, salt: str) -> DataFrame:
    """Resolve student IDs to persons using connected components over shared match keys.

    Two IDs match if they share a district and local student number, or a birth date and name.
    IDs that share a match key are linked to the smallest of them rather than pairwise, so the
    edge count stays linear even when thousands share a key.
    """
    name_cols = ["first_name", "last_name"]
    match_keys = array(
        _hash_match_key(
            salt, ["local_student_number"], "district_id", "local_student_number"
        ),
        _hash_match_key(salt, name_cols, "birth_date", *map(lower, name_cols)),
    )
    node_keys = checkpoint(
        roster.filter(is_not_blank("student_id"))
        .select(student_key(salt).alias("node"), match_keys.alias("clues"))
        .select("node", explode("clues").alias("clue"))
        .distinct()
    )
    key_stats = node_keys.groupBy("clue").agg(
        F.min("node").alias("root"), count("*").alias("ids")
    )
    aliases = find_connected_components(
        join_summary(node_keys, key_stats.filter("ids > 1"), ["clue"])
    )
    alias_counts = aliases.groupBy(col("root").alias("person_key")).count()
    persons = (
        node_keys.select("node")
        .distinct()
        .join(aliases, "node", "left")
        .selectExpr("node AS student_key", "coalesce(root, node) AS person_key")
    )
    return join_summary(persons, alias_counts, ["person_key"], "left").selectExpr(
        "student_key", "person_key", "coalesce(count, 0) + 1 AS id_count"
    )


def _hash_match_key(
    salt: str, required_cols: list[str], *key_cols: Column | str
) -> Column:
    """Return a salted hash of ``key_cols``, or null if any of ``required_cols`` is blank.

    Hashing keeps student names out of checkpoints.
    """
    is_complete = lit(True)
    for name in required_cols:
        is_complete &= is_not_blank(name)
    return when(is_complete, sha2(to_json(struct(secret(salt), *key_cols)), 256))
