"""Point-in-time classification of captured URLs against blocklists and allowlists.

Lists are stored as a change log. Changes are converted to validity intervals, and an as-of join
finds the entries that were active at each capture's fetch time. Everything runs in Spark SQL.

A pattern is a host, which also matches its subdomains, with an optional path prefix, which matches
whole segments: ``example.com/news`` matches ``www.example.com/news/1`` but not
``example.com/newsletter``. Hosts are case-insensitive and paths are case-sensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    lower,
    regexp_extract,
    rtrim,
    shiftright,
    struct,
    unix_micros,
)

from rollbook.llm.corpus import deduplicate_by_id
from rollbook.operators.relations import with_preceding_aggregate
from rollbook.operators.sieve import split_by_candidate_keys
from rollbook.storage.scratch import materialize_for_session

# Scheme, user, host (group 1), port and path (group 2). Only the host is required.
_URL_PATTERN = (
    r"\A\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/?#]++\]|[^\s/?#:@]++)(?::[0-9]*+)?+(?=[/?#]|\s*+\z)([^\s?#]*+)"
)

# Each scale n defines time bins of 2 ** n microseconds, from about a second to the full range.
_BIN_SCALES = (20, 26, 32, 38, 44, 50, 56, 62)
_MAX_TIMESTAMP_MICROS = (1 << 63) - 1
_ENTRY_KEY = ["list_name", "host", "path"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return ``list_name, host, path, verdict, valid_from, valid_until`` per validity interval.

    ``changes`` has ``list_name``, ``pattern``, ``changed_at``, ``action`` (``block``, ``allow`` or
    ``remove``) and ``expires_at``. An entry is valid from its change (inclusive) until its expiry
    or the next change to the same pattern and list (exclusive); ``valid_until`` is null if there
    is neither. Timestamp ties are broken by action (remove, then allow, then block), then by latest
    expiry. Changes without a list, host, timestamp or known action are ignored.
    """
    priority_expr = "array_position(array('block', 'allow', 'remove'), action)"
    deduped_changes = (
        changes.select(
            "list_name",
            *_parse_host_and_path("pattern"),
            _to_micros("changed_at").alias("since"),
            expr(priority_expr).alias("strength"),
            coalesce(_to_micros("expires_at"), lit(_MAX_TIMESTAMP_MICROS)).alias(
                "expiry"
            ),
            "action",
        )
        .filter(
            "list_name IS NOT NULL AND host != '' AND since IS NOT NULL AND strength > 0"
        )
        .groupBy(*_ENTRY_KEY, "since")
        .agg(F.max(struct("strength", "expiry", "action")).alias("change"))
    )
    # Reverse the time order to find the next change. Roughly daily blocks limit hot-pattern skew.
    with_next_change = with_preceding_aggregate(
        deduped_changes,
        "next_change",
        F.min,
        col("since"),
        group=_ENTRY_KEY,
        block=-shiftright("since", 36),
        position=-col("since"),
    )
    return (
        with_next_change.withColumn("until", least("change.expiry", "next_change"))
        .filter("change.action != 'remove' AND since < until")
        .selectExpr(
            *_ENTRY_KEY,
            "change.action AS verdict",
            "timestamp_micros(since) AS valid_from",
            f"timestamp_micros(nullif(until, {_MAX_TIMESTAMP_MICROS})) AS valid_until",
        )
    )


def classify_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``page_id, verdict, list_name, pattern, valid_from, n_entries`` for each capture.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. The ``n_entries`` active matches are
    ranked by longest host, then longest path, then allow over block, then list name descending.
    The verdict is ``bad_url`` if there is no host, otherwise ``undated`` if there is no fetch time,
    and ``unlisted`` if nothing matches. Rows with a null ID are dropped, and only the latest row
    per ID is kept. Other columns are ignored.

    The range join is binned: each interval uses the finest scale at which it spans at most two
    bins, and each capture probes one bin per scale. Captures of a hot host with a long history
    therefore join only nearby intervals, and adaptive query execution can split any remaining skew.
    """
    intervals = materialize_for_session(
        _bin_intervals(build_validity_intervals(changes))
    )
    interval_stats = intervals.selectExpr(
        "coalesce(max(size(split(host, '[.]'))), 1)",
        "coalesce(max(size(split(path, '/'))), 1)",
        "collect_set(scale)",
    )
    max_labels, max_segments, scales = interval_stats.first()

    version_cols = ["fetched_at", "url"]
    latest_captures = deduplicate_by_id(
        captures.select("page_id", *version_cols), "page_id", version_cols
    )
    parsed = latest_captures.select(
        "page_id", *_parse_host_and_path("url"), _to_micros("fetched_at").alias("at")
    )
    host_suffixes = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    path_prefixes = (
        f"transform(sequence(1, {max_segments}), n -> substring_index(path, '/', n))"
    )
    lookup_keys = (
        parsed.filter("host != '' AND at IS NOT NULL")
        .withColumn("host", expr(f"explode(array_distinct({host_suffixes}))"))
        .withColumn("path", expr(f"explode(array_distinct({path_prefixes}))"))
    )
    best_match_expr = """max(struct(
        length(host), length(path), verdict = 'allow', list_name,
        verdict, host || path AS pattern, valid_from))"""
    active_matches = (
        split_by_candidate_keys(lookup_keys, intervals, ["host", "path"])[0]
        .withColumn("scale", explode(lit(scales).cast("array<int>")))
        .withColumn("bin", expr("shiftright(at, scale)"))
        .join(intervals, ["host", "path", "scale", "bin"])
        .filter("at BETWEEN earliest AND latest")
        .groupBy("page_id")
        .agg(expr(best_match_expr).alias("entry"), count("*").alias("n_entries"))
    )
    return parsed.join(active_matches, "page_id", "left").selectExpr(
        "page_id",
        """CASE WHEN host = '' THEN 'bad_url' WHEN at IS NULL THEN 'undated'
                ELSE coalesce(entry.verdict, 'unlisted') END AS verdict""",
        "entry.list_name",
        "entry.pattern",
        "entry.valid_from",
        "coalesce(n_entries, 0) AS n_entries",
    )


def _parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the lowercase host (empty if missing) and the path without trailing slashes."""
    url = coalesce(col(url_col).cast("string"), lit(""))
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    return host.alias("host"), rtrim(
        regexp_extract(url, _URL_PATTERN, 2), lit("/")
    ).alias("path")


def _to_micros(timestamp_col: str) -> Column:
    return unix_micros(col(timestamp_col).cast("timestamp"))


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    """Add ``earliest`` and ``latest`` in microseconds and ``scale``, then explode into bins."""
    fits_two_bins = "shiftright(latest, n) - shiftright(earliest, n) <= 1"
    finest_scale_expr = f"coalesce(array_min(filter(array{_BIN_SCALES}, n -> {fits_two_bins})), {_BIN_SCALES[-1]})"
    bins_expr = (
        "explode(sequence(shiftright(earliest, scale), shiftright(latest, scale)))"
    )
    return (
        intervals.withColumn("earliest", _to_micros("valid_from"))
        .withColumn(
            "latest",
            coalesce(_to_micros("valid_until") - 1, lit(_MAX_TIMESTAMP_MICROS)),
        )
        .withColumn("scale", expr(finest_scale_expr))
        .withColumn("bin", expr(bins_expr))
    )
