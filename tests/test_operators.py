"""Test generic operators against brute-force results on inputs with skewed keys, ties and nulls."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.operators.assertions import (
    ForeignKeyConstraint,
    UniqueConstraint,
    between,
    evaluate,
    not_null,
)
from rollbook.operators.components import find_connected_components
from rollbook.operators.periods import compute_coverage, merge_periods
from rollbook.operators.relations import with_preceding_aggregate
from rollbook.operators.repeats import find_duplicate_candidates, find_duplicate_keys
from rollbook.operators.sieve import among, prefiltered_join
from rollbook.session import create_local_df
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize(("aggregate", "plain"), [(F.max, max), (F.sum, sum)])
def test_preceding_aggregate_matches_brute_force(spark, aggregate, plain):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 4 + ["a", None]), rng.randrange(9), rng.randrange(-5, 5))
        + (rng.choice([None, rng.randrange(1000)]),)
        for _ in range(400)
    ]

    def aggregate_preceding(row: tuple) -> int | None:
        values = [
            v
            for g, b, p, v in rows
            if g == row[0] and (b, p) < row[1:3] and v is not None
        ]
        return plain(values) if values else None

    df = create_local_df(spark, rows, "g string, b int, p bigint, v bigint")
    window_kwargs = {"group": ["g"], "block": col("b"), "position": col("p")}
    actual = with_preceding_aggregate(
        df, "before", aggregate, col("v"), **window_kwargs
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        [(*row, aggregate_preceding(row)) for row in rows]
    )


def test_coverage_counts_active_periods_per_day(spark):
    rng = random.Random(2)
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(40)] + [
        date.min,
        date.max,
    ]
    periods = [
        (
            rng.choice(["hot"] * 9 + ["a", None]),
            rng.choice(days),
            rng.choice([None, *days]),
        )
        for _ in range(300)
    ]
    expected = Counter(
        (key, day)
        for key, start, end in periods
        for day in days
        if start <= day <= (end or day)
    )
    spans = compute_coverage(
        create_local_df(spark, periods, "k string, s date, e date"), ["k"], "s", "e"
    )
    actual = [
        (key, day, count)
        for key, start, end, count in collect_sorted_rows(spans)
        for day in days
        if start <= day <= end
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        [(*key_day, count) for key_day, count in expected.items()]
    )


def test_periods_merge_across_overlaps_but_not_across_gaps(spark):
    def to_date(day: int | None) -> date | None:
        return day and date(2025, 1, day)

    bounds = [(1, 3), (2, 2), (4, 6), (4, 6), (8, 9), (15, 12), (20, None), (25, 26)]
    rows = [("a", to_date(start), to_date(end)) for start, end in bounds]
    spans = merge_periods(
        create_local_df(spark, rows, "k string, s date, e date"), ["k"], "s", "e"
    )
    assert collect_sorted_rows(spans.drop("k")) == [
        (to_date(1), to_date(6)),
        (to_date(8), to_date(9)),
        (to_date(20), date.max),
    ]


def test_duplicate_keys_match_brute_force(spark):
    rng = random.Random(4)
    days = [None, *(date(1969, 10, 1) + timedelta(days=n) for n in range(200))]
    rows = [
        (rng.choice([None, *"abcdefghij"]), rng.choice(days), n) for n in range(300)
    ]
    rows += [
        ("z", None, 300),
        ("z", None, 301),
        ("z", days[1], 302),
        ("z", days[65], 303),
    ]
    row_numbers_by_key = {
        row[:2]: [other[2] for other in rows if other[:2] == row[:2]] for row in rows
    }
    expected = [
        (*key, min(ns), max(ns), len(ns) - 1)
        for key, ns in row_numbers_by_key.items()
        if ns[1:]
    ]
    df = create_local_df(spark, rows, "who string, day date, source_row_number bigint")
    candidates = find_duplicate_candidates(df, ["who", "day"])
    assert collect_sorted_rows(
        find_duplicate_keys(candidates, ["who", "day"])
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("count", [0, 3, 900])
def test_id_filter_keeps_selected_ids_for_any_set_size(spark, count):
    filter_by_id = among(spark.range(-1, count - 1), "id")
    assert collect_sorted_rows(filter_by_id(spark.range(-5, 1000))) == list(
        zip(range(-1, count - 1))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_is_exact_with_saturated_filter(spark, monkeypatch, how):
    monkeypatch.setattr("rollbook.operators.sieve._WORDS", 4)
    large_df = spark.range(600).selectExpr("nullif(id % 500, 7) AS k", "id")
    small_df = spark.range(0, 900, 7).selectExpr("int(nullif(id, 14)) AS k", "-id AS v")
    assert collect_sorted_rows(
        prefiltered_join(large_df, small_df, ["k"], how)
    ) == collect_sorted_rows(large_df.join(small_df, "k", how))


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(3).sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:890]
    ring = nodes[890:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(ring, ring[1:] + ring[:1])] * 2
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    actual = find_connected_components(
        create_local_df(spark, edges, "node int, root int")
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_assertions_count_and_list_violations(spark):
    rows = [
        (1, "a", 0.5),
        (1, "a", 1.5),
        (1, "b", None),
        (2, None, 1.0),
        (2, None, 0.0),
    ]
    tables = {
        "child": create_local_df(
            spark, [*rows, (None, "a", -1.0)], "id int, tag string, rate double"
        ),
        "parent": create_local_df(spark, [(2,), (2,), (None,)], "parent_id int"),
    }
    # Each case is (assertion, checked count, violation count, number of violating rows).
    cases = {
        "single": (UniqueConstraint("child", ("id",)), 5, 2, 5),
        "combined": (UniqueConstraint("child", ("id", "tag")), 3, 1, 2),
        "filled": (not_null("child", "tag"), 6, 2, 2),
        "bounded": (between("child", "rate", 0, 1), 5, 2, 2),
        "linked": (ForeignKeyConstraint("child", "id", "parent", "parent_id"), 5, 3, 3),
    }
    results = evaluate(
        {name: [case[0]] for name, case in cases.items()}, tables
    ).collect()
    assert len(results) == len(cases)
    for result in results:
        assertion, *expected = cases[result.suite]
        violating_row_count = assertion.violations(tables).count()
        assert [
            result.checked_count,
            result.violation_count,
            violating_row_count,
        ] == expected
