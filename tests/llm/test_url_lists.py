"""Check the as-of join against a replay of each list's changes. Hosts and lists are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from rollbook.llm.url_lists import classify_captures, build_validity_intervals
from rollbook.session import create_local_df
from tests.support.compare import collect_sorted_rows

CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"
CHANGE_SCHEMA = """list_name string, pattern string, action string,
    changed_at timestamp, expires_at timestamp"""
ACTIONS = ["block", "allow", "remove"]


def hours_after_epoch(hours: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def replay_changes(
    changes: list[tuple], host: str, path: str, as_of: datetime
) -> tuple:
    state = {}
    sorted_changes = sorted(
        changes,
        key=lambda c: (c[3], ACTIONS.index(c[2]), c[4] or hours_after_epoch(10**7)),
    )
    for list_name, pattern, action, changed_at, expires_at in sorted_changes:
        if changed_at <= as_of:
            state[list_name, pattern] = (
                action if not expires_at or as_of < expires_at else "remove"
            )
    matches = [
        (len(domain), len(pattern), action == "allow", list_name, action, pattern)
        for (list_name, pattern), action in state.items()
        for domain, slash, path_prefix in [pattern.partition("/")]
        if action != "remove"
        and f".{host}".endswith(f".{domain}")
        and f"{path}/".startswith(f"{slash}{path_prefix}/")
    ]
    *_, list_name, action, pattern = max(matches, default=(None, "unlisted", None))
    return action, list_name, pattern, len(matches)


def test_captures_match_entries_valid_at_fetch_time(spark):
    rng = random.Random(1)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "c.example"]
    paths = ["", "/news", "/news/1", "/newsletter"]
    times = [
        hours_after_epoch(sign * step**3 / 50) for step in range(40) for sign in (-1, 1)
    ]
    changes = [
        (rng.choice("pq"), rng.choice(hosts[:2] + hosts[3:4]) + rng.choice(paths[:3]))
        + (
            rng.choice(ACTIONS),
            rng.choice(times),
            rng.choice([None, None, rng.choice(times)]),
        )
        for _ in range(250)
    ]
    pages = [
        (n, rng.choice(hosts), rng.choice(paths), rng.choice(times)) for n in range(600)
    ]
    captures = [
        (n, f"https://{host}{path}?q=/news", fetched_at)
        for n, host, path, fetched_at in pages
    ]
    classified_df = classify_captures(
        create_local_df(spark, captures, CAPTURE_SCHEMA),
        create_local_df(spark, changes * 2, CHANGE_SCHEMA),
    )
    expected = [(n, *replay_changes(changes, *page)) for n, *page in pages]
    assert collect_sorted_rows(classified_df.drop("valid_from")) == expected
    assert {row[1] for row in expected} == {"block", "allow", "unlisted"}


def test_handles_edge_case_urls_and_invalid_changes(spark):
    valid_change = ("spam", "HTTP://Bad.Example/", "block", hours_after_epoch(1), None)
    incomplete_changes = [
        tuple(None if n == null_index else v for n, v in enumerate(valid_change))
        for null_index in range(4)
    ]
    later_changes = [
        ("spam", "bad.example", "remove", hours_after_epoch(9), None),
        (*valid_change[:2], "eh", hours_after_epoch(2), None),
    ]
    changes_df = create_local_df(
        spark, [valid_change, *incomplete_changes, *later_changes], CHANGE_SCHEMA
    ).selectExpr("*", "1 AS host")
    expected_interval = (
        "spam",
        "bad.example",
        "",
        "block",
        hours_after_epoch(1),
        hours_after_epoch(9),
    )
    assert collect_sorted_rows(build_validity_intervals(changes_df)) == [
        expected_interval
    ]

    expected = {
        (
            "ftp://good.example:secret@WWW.bad.example.:21",
            hours_after_epoch(1),
        ): "block",
        (" bad.example/" + "deep/" * 50_000, hours_after_epoch(2)): "block",
        ("http://good.example/@bad.example", hours_after_epoch(2)): "unlisted",
        ("http://[::1]:80/", hours_after_epoch(2)): "unlisted",
        ("http://bad.example", hours_after_epoch(9)): "unlisted",
        ("http://bad.example", None): "undated",
        ("http:///bad.example", hours_after_epoch(2)): "bad_url",
        ("not a url", hours_after_epoch(2)): "bad_url",
        ("", hours_after_epoch(2)): "bad_url",
        (None, None): "bad_url",
    }
    rows = [(n, *capture) for n, capture in enumerate(expected)]
    rows += [
        rows[1],
        (0, "http://older.example", hours_after_epoch(0)),
        (None, "bad.example", hours_after_epoch(2)),
    ]
    captures_df = create_local_df(spark, rows, CAPTURE_SCHEMA).selectExpr(
        "*", "1 AS verdict", "2 AS host"
    )
    verdicts_df = classify_captures(captures_df, changes_df).select(
        "page_id", "verdict"
    )
    assert collect_sorted_rows(verdicts_df) == list(enumerate(expected.values()))
    assert classify_captures(captures_df.limit(0), changes_df).isEmpty()
    without_lists_df = classify_captures(captures_df, changes_df.limit(0))
    assert without_lists_df.filter("n_entries = 0").count() == len(expected)
