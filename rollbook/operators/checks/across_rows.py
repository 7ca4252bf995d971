"""Checks that compare a row with other rows in the same run.

Placeholder IDs can cause heavy key skew, so none of these checks sorts or collects all rows for
a key in a single task.

Cross-dataset checks first aggregate both sides by key, then join only the rows that may fail.
The other dataset is never broadcast: Spark would estimate its size from the compressed files,
which are many times smaller than the data in memory.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    expr,
    format_string,
    isnull,
    lit,
    struct,
)

from rollbook.functions.text import is_not_blank
from rollbook.functions.times import coalesce_end_date
from rollbook.operators.checks.base import FieldsRead, SetCheck
from rollbook.operators.periods import join_covering_spans, merge_periods
from rollbook.operators.relations import (
    null_safe_join,
    join_summary,
    union_all,
    with_preceding_aggregate,
)
from rollbook.operators.repeats import find_duplicate_candidates, find_duplicate_keys
from rollbook.operators.sieve import among

# Maximum number of rows from one file that the overlap check sorts in a single task.
_ROWS_PER_BLOCK = 250_000


@dataclass(frozen=True)
class Unique(SetCheck):
    """Flags all but the first row for each key within a file. Incomplete keys are ignored."""

    fields: tuple[str, ...]

    compares_own_rows = True

    def reads(self, dataset: str) -> FieldsRead:
        return [(dataset, self.fields)]

    def failing(self, df: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
        key_cols = ["run_id", "source_file_id", *self.fields]
        df = find_duplicate_candidates(df, key_cols)
        duplicate_keys = find_duplicate_keys(df, key_cols).select(
            *key_cols, "first_row_number"
        )
        for name in self.fields:
            if dict(df.dtypes)[name] == "string":
                duplicate_keys = duplicate_keys.filter(is_not_blank(name))
        duplicate_rows = join_summary(df, duplicate_keys.hint("merge"), key_cols)
        return duplicate_rows.filter("source_row_number > first_row_number")

    def message(self) -> Column:
        return format_string(
            f"same {' and '.join(self.fields)} as row %d", "first_row_number"
        )


@dataclass(frozen=True)
class ExistsIn(SetCheck):
    """Requires the value to exist in the run's parent dataset. Null and blank values fail."""

    field: str
    parent: str
    parent_field: str

    def reads(self, dataset: str) -> FieldsRead:
        return [(dataset, [self.field]), (self.parent, [self.parent_field])]

    def failing(self, df: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
        key_cols = ["run_id", self.field]
        non_blank_parents = datasets[self.parent].filter(
            is_not_blank(self.parent_field)
        )
        parent_keys = non_blank_parents.select(
            "run_id", col(self.parent_field).alias(self.field)
        ).dropna()
        all_keys = union_all(
            [df.select(key_cols), parent_keys.withColumn("_known", lit(True))]
        )
        missing_keys = (
            all_keys.groupBy(key_cols)
            .agg(bool_or("_known").alias("_known"))
            .filter("_known IS NULL")
        )
        missing_keys = missing_keys.select(key_cols)
        return null_safe_join(
            among(missing_keys, *key_cols)(df),
            missing_keys.hint("merge"),
            key_cols,
            "left_semi",
        )

    def message(self) -> Column:
        return lit(f"{self.field} is not among the run's {self.parent}")


@dataclass(frozen=True)
class NoOverlap(SetCheck):
    """Requires each period to start after all earlier periods for the same entity have ended."""

    entity: str
    start: str
    end: str

    compares_own_rows = True

    def reads(self, dataset: str) -> FieldsRead:
        return [(dataset, [self.entity, self.start, self.end])]

    def failing(self, df: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
        block_index = expr(f"source_row_number DIV {_ROWS_PER_BLOCK}")
        periods = with_preceding_aggregate(
            df.filter(col(self.start).isNotNull()),
            "earlier_end_date",
            F.max,
            coalesce_end_date(self.end),
            group=["run_id", self.entity],
            block=struct(self.start, "source_file_id", block_index),
            position=col("source_row_number"),
        )
        return periods.filter(col(self.start) <= col("earlier_end_date"))

    def message(self) -> Column:
        overlap_text = lit("while an earlier period lasts until")
        return concat_ws(
            " ", lit("begins on"), self.start, overlap_text, "earlier_end_date"
        )


@dataclass(frozen=True)
class WithinPeriod(SetCheck):
    """Requires the date to fall within a period for its entity in another dataset of the run."""

    entity: str
    day: str
    periods: str
    period_entity: str
    start: str
    end: str

    def reads(self, dataset: str) -> FieldsRead:
        return [
            (dataset, [self.entity, self.day]),
            (self.periods, [self.period_entity, self.start, self.end]),
        ]

    def failing(self, df: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
        key_cols = ["run_id", self.entity]
        periods = datasets[self.periods].withColumn(
            self.entity, col(self.period_entity)
        )
        filter_candidates = among(self._doubtful(df, periods, key_cols), *key_cols)
        merged_periods = merge_periods(periods, key_cols, self.start, self.end)
        return join_covering_spans(
            filter_candidates(df),
            merged_periods.hint("merge"),
            key_cols,
            self.day,
            "left_anti",
        )

    def _doubtful(
        self, df: DataFrame, periods: DataFrame, key_cols: list[str]
    ) -> DataFrame:
        """Return keys that may fail, skipping those whose periods each cover all their dates."""
        dates = df.select(
            *key_cols, col(self.day).alias("_day"), isnull(self.day).alias("_blank")
        )
        periods_with_start = periods.filter(col(self.start).isNotNull())
        bound_cols = col(self.start).alias("_from"), coalesce_end_date(self.end).alias(
            "_to"
        )
        all_covered = (
            "NOT bool_or(_blank) AND min(_day) >= max(_from) AND max(_day) <= min(_to)"
        )
        return (
            union_all([dates, periods_with_start.select(*key_cols, *bound_cols)])
            .groupBy(key_cols)
            .agg(
                expr(f"count(_blank) > 0 AND ({all_covered}) IS NOT TRUE AS _doubtful")
            )
            .filter("_doubtful")
        )

    def message(self) -> Column:
        return concat_ws(
            " ", lit(f"no period in the run's {self.periods} holds"), self.day
        )
