"""Data quality assertions on tables.

Each assertion can return its violating rows. :func:`evaluate` counts violations for many
assertions at once, with one scan per table and constraint type and one shuffle per type.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from rollbook.operators.relations import union_all
from rollbook.operators.sieve import among
from rollbook.session import create_local_df

type Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class CheckConstraint:
    """Requires every row to satisfy a SQL condition. As with SQL CHECK, a null result passes."""

    table: str
    label: str
    condition: str

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(f"NOT ({self.condition})")


@dataclass(frozen=True)
class UniqueConstraint:
    """Requires the columns to form a unique key. Rows with a null key column are ignored."""

    table: str
    columns: tuple[str, ...]

    @property
    def label(self) -> str:
        return ",".join(self.columns)

    def violations(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        duplicate_keys = df.groupBy(*self.columns).count().filter("count > 1")
        return df.join(duplicate_keys, list(self.columns), "left_semi")


@dataclass(frozen=True)
class ForeignKeyConstraint:
    """Requires every non-null value of a column to exist in the referenced parent column."""

    table: str
    column: str
    parent: str
    parent_column: str
    name: str | None = None

    @property
    def label(self) -> str:
        return self.name or self.column

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys = tables[self.parent].select(
            col(self.parent_column).alias(self.column)
        )
        non_null_rows = tables[self.table].filter(col(self.column).isNotNull())
        return non_null_rows.join(parent_keys, self.column, "left_anti")


type Assertion = CheckConstraint | UniqueConstraint | ForeignKeyConstraint


def not_null(table: str, column: str) -> CheckConstraint:
    return CheckConstraint(table, column, f"{column} IS NOT NULL")


def between(table: str, column: str, low: float, high: float) -> CheckConstraint:
    return CheckConstraint(table, column, f"{column} >= {low} AND {column} <= {high}")


def get_referenced_tables(suite: Sequence[Assertion]) -> set[str]:
    """Return the names of all tables referenced by the assertions."""
    return {a.table for a in suite} | {
        a.parent for a in suite if isinstance(a, ForeignKeyConstraint)
    }


def evaluate(
    suites: Mapping[str, Sequence[Assertion]], tables: Tables, stored: bool = False
) -> DataFrame:
    """Return ``suite``, ``table_name``, ``label``, ``parent`` and three counts per assertion.

    ``row_count`` is the table's total row count; ``checked_count`` excludes rows skipped for nulls.
    ``violation_count`` counts violating rows, or duplicate keys for :class:`UniqueConstraint`.
    Set ``stored`` if the tables are cheap to rescan, so uniqueness checks can shuffle hashes
    instead of every full key.
    """
    all_assertions = [
        (suite, assertion)
        for suite, assertions in suites.items()
        for assertion in assertions
    ]
    count_duplicates = partial(_count_duplicates, hashes_first=stored)
    count_fns = {
        CheckConstraint: _count_check_violations,
        UniqueConstraint: count_duplicates,
        ForeignKeyConstraint: _count_orphans,
    }
    partial_counts = []
    for constraint_type, count_fn in count_fns.items():
        if constraints := {
            n: a
            for n, (_, a) in enumerate(all_assertions)
            if isinstance(a, constraint_type)
        }:
            partial_counts.append(count_fn(constraints, tables))
    count_cols = ["row_count", "checked_count", "violation_count"]
    totals = (
        union_all(partial_counts)
        .groupBy("n")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    labels = create_local_df(
        totals.sparkSession,
        [
            (n, s, a.table, a.label, getattr(a, "parent", None))
            for n, (s, a) in enumerate(all_assertions)
        ],
        "n int, suite string, table_name string, label string, parent string",
    )
    return labels.join(totals, "n", "left").fillna(0, count_cols).drop("n")


def describe_violations(
    assertion: Assertion,
    tables: Tables,
    key_cols: Sequence[str],
    position_cols: Sequence[str],
) -> DataFrame:
    """Return one row per violation counted by :func:`evaluate`, identified by ``row_key``.

    ``row_key`` holds the pipe-delimited values of ``key_cols``, or the duplicate key for unique
    constraints. Foreign key violations add ``missing_key`` and check violations add ``bad_number``
    (the out-of-range value). Both also include any ``position_cols`` present in the table.
    """

    def build_row_key_expr(columns: Sequence[str]) -> str:
        parts = ", ".join(f"coalesce(string({name}), '')" for name in columns)
        return f"concat_ws('|', {parts}) AS row_key"

    if isinstance(assertion, UniqueConstraint):
        key_counts = (
            tables[assertion.table].groupBy(*assertion.columns).count().dropna()
        )
        return key_counts.filter("count > 1").selectExpr(
            build_row_key_expr(assertion.columns)
        )
    violations = assertion.violations(tables)
    if isinstance(assertion, ForeignKeyConstraint):
        value_expr = f"string({assertion.column}) AS missing_key"
    else:
        value_expr = f"try_cast(string({assertion.label}) AS double) AS bad_number"
    return violations.selectExpr(
        build_row_key_expr(key_cols),
        value_expr,
        *(c for c in position_cols if c in violations.columns),
    )


def _group_by_table[A: Assertion](
    numbered: Mapping[int, A],
) -> Iterator[tuple[str, dict[int, A]]]:
    for table in dict.fromkeys(assertion.table for assertion in numbered.values()):
        yield table, {n: a for n, a in numbered.items() if a.table == table}


def _unpivot(df: DataFrame, row_exprs: Sequence[str], names: str) -> DataFrame:
    return df.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({names})"
    )


def _count_check_violations(
    numbered: Mapping[int, CheckConstraint], tables: Tables
) -> DataFrame:
    def build_count_exprs(n: int, assertion: CheckConstraint) -> str:
        return f"{n}, count(*), count({assertion.condition}), count_if(NOT ({assertion.condition}))"

    names = "n, row_count, checked_count, violation_count"
    return union_all(
        _unpivot(
            tables[table],
            [build_count_exprs(n, a) for n, a in constraints.items()],
            names,
        )
        for table, constraints in _group_by_table(numbered)
    )


def _count_duplicates(
    numbered: Mapping[int, UniqueConstraint], tables: Tables, hashes_first: bool
) -> DataFrame:
    """Count duplicate keys. With ``hashes_first``, compare only keys that share a hash."""

    def build_key_expr(columns: Sequence[str]) -> str:
        if len(columns) == 1:
            return f"string({columns[0]})"
        all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        return f"if({all_non_null}, to_json(struct({', '.join(columns)})), NULL)"

    keys = union_all(
        _unpivot(
            tables[table],
            [f"{n}, {build_key_expr(a.columns)}" for n, a in constraints.items()],
            "n, value",
        )
        for table, constraints in _group_by_table(numbered)
    )
    if not hashes_first:
        return _to_assertion_counts(
            keys.groupBy("n", "value").count(), "if(count > 1, 1, 0)"
        )
    hashed_keys = keys.dropna().withColumn("hash", xxhash64("n", "value"))
    candidates = among(hashed_keys.groupBy("hash").count().filter("count > 1"), "hash")(
        hashed_keys
    )
    duplicate_keys = candidates.groupBy("n", "value").count().filter("count > 1")
    row_counts = keys.selectExpr(
        "n", "1L AS row_count", "bigint(value IS NOT NULL) AS checked_count"
    )
    return union_all(
        [row_counts, duplicate_keys.selectExpr("n", "1L AS violation_count")]
    )


def _count_orphans(
    numbered: Mapping[int, ForeignKeyConstraint], tables: Tables
) -> DataFrame:
    """Count orphaned rows, aggregating by key before the join to avoid skew from hot keys."""
    targets = list(
        dict.fromkeys((a.parent, a.parent_column) for a in numbered.values())
    )

    def build_foreign_key_exprs(n: int, a: ForeignKeyConstraint) -> str:
        return f"{n}, {targets.index((a.parent, a.parent_column))}, string({a.column})"

    child_keys = union_all(
        _unpivot(
            tables[table],
            [build_foreign_key_exprs(n, a) for n, a in constraints.items()],
            "n, target, value",
        )
        for table, constraints in _group_by_table(numbered)
    )
    parent_keys = union_all(
        tables[parent].selectExpr(
            f"{n} AS target", f"string({column}) AS value", "true AS found"
        )
        for n, (parent, column) in enumerate(targets)
    )
    key_counts = child_keys.groupBy("n", "target", "value").count()
    joined = key_counts.join(parent_keys.distinct(), ["target", "value"], "left")
    return _to_assertion_counts(joined, "if(found, 0, count)")


def _to_assertion_counts(key_counts: DataFrame, violation_expr: str) -> DataFrame:
    return key_counts.selectExpr(
        "n",
        "count AS row_count",
        "if(value IS NULL, 0, count) AS checked_count",
        f"bigint(if(value IS NULL, 0, {violation_expr})) AS violation_count",
    )
