"""Data quality filtering of staged rows before they are loaded into the warehouse."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rollbook.operators.relations import join_summary, latest_per_key
from rollbook.operators.sieve import prefiltered_join

# Quarantine lookups use one bitmap per 64-row block of a file, with one bit per row.
_BITMAP_BLOCK_EXPR = "shiftright(source_row_number, 6) AS block"
_BIT_MASK_EXPR = "shiftleft(1L, int(source_row_number & 63))"
_IS_QUARANTINED_EXPR = f"(coalesce(held_rows, 0) & {_BIT_MASK_EXPR}) != 0"

# Broadcast threshold for the combined number of files and quarantine bitmap blocks.
_BROADCAST_LOOKUPS = 1_000_000


def get_latest_validations(quality_runs: DataFrame) -> DataFrame:
    """Return the most recent validation for each run."""
    return latest_per_key(quality_runs, ["run_id"], ["started_at", "quality_run_id"])


@dataclass(frozen=True)
class TrustedRowFilter:
    """Keeps staged rows whose run passed its latest validation and that are not quarantined.

    The quarantine is a historical log: an entry excludes its row as long as its rule is blocking,
    regardless of its resolution status or later validation results.

    Audit tables grow with the data, so they are never broadcast without a size check. Each join
    matches at most once per row, which lets adaptive query execution split a skewed run or file.
    """

    passed_runs: DataFrame
    files: DataFrame
    held_blocks: DataFrame

    @classmethod
    def from_audit(
        cls,
        source_files: DataFrame,
        load_runs: DataFrame,
        quality_runs: DataFrame,
        quarantine: DataFrame,
        registry: DataFrame,
    ) -> Self:
        passed_validations = get_latest_validations(quality_runs).filter(
            "status = 'passed'"
        )
        runs = load_runs.selectExpr("run_id", "started_at AS run_started_at")
        bitmaps = (
            quarantine.filter("source_file_id IS NOT NULL")
            .join(registry.filter("blocking"), "rule_id", "left_semi")
            .groupBy("source_file_id", expr(_BITMAP_BLOCK_EXPR))
            .agg(expr(f"bit_or({_BIT_MASK_EXPR}) AS held_rows"))
        )
        files = source_files.select("source_file_id", "source_system")
        return cls(runs.join(passed_validations, "run_id", "left_semi"), files, bitmaps)

    def admit(self, df: DataFrame) -> DataFrame:
        """Return the trusted rows, with their ``source_system`` and ``run_started_at``."""
        trusted = self._look_up(df, "inner").filter(f"NOT {_IS_QUARANTINED_EXPR}")
        return trusted.drop("block", "held_rows")

    def admit_in_place(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the same rows as :meth:`admit`, along with an estimated row count.

        Optimised for many rows from few files. Eagerly counts the files and bitmap blocks, and
        broadcasts them if they are within the threshold, which avoids shuffling the rows.
        """
        files = self.in_passed_runs(df.groupBy("run_id", "source_file_id").count())
        bitmaps = self.held_blocks.join(files, "source_file_id", "left_semi")
        counts = files.select("count").union(bitmaps.selectExpr("0L"))
        lookup_count, row_count = counts.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        if lookup_count > _BROADCAST_LOOKUPS:
            return self.admit(df), row_count
        joined = (
            df.selectExpr("*", _BITMAP_BLOCK_EXPR)
            .join(broadcast(files.drop("count")), ["run_id", "source_file_id"])
            .join(broadcast(bitmaps), ["source_file_id", "block"], "left")
        )
        return (
            joined.filter(f"NOT {_IS_QUARANTINED_EXPR}").drop("block", "held_rows"),
            row_count,
        )

    def not_quarantined(self, df: DataFrame) -> DataFrame:
        """Apply just the row-level quarantine filter. Only candidate matches are shuffled."""
        set_bits = "filter(sequence(0, 63), bit -> getbit(held_rows, bit) = 1)"
        quarantined = self.held_blocks.selectExpr(
            "*", f"explode({set_bits}) AS bit"
        ).selectExpr("source_file_id", "shiftleft(block, 6) + bit AS source_row_number")
        numbered_rows = df.filter("source_row_number IS NOT NULL")
        return prefiltered_join(
            numbered_rows, quarantined, quarantined.columns, "left_anti"
        )

    def in_passed_runs(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Apply just the run- and file-level filters, which also work on aggregated rows."""
        with_runs = join_summary(df, self.passed_runs, ["run_id"], how)
        return with_runs.join(self.files, "source_file_id", how)

    def classify(self, df: DataFrame) -> DataFrame:
        """Label each row's ``trust`` as ``run_blocked``, ``quarantined`` or ``trusted``."""
        trust = f"""CASE WHEN run_started_at IS NULL OR source_system IS NULL THEN 'run_blocked'
                         WHEN {_IS_QUARANTINED_EXPR} THEN 'quarantined' ELSE 'trusted' END AS trust"""
        return self._look_up(df, "left").selectExpr(*df.columns, trust)

    def _look_up(self, df: DataFrame, how: str) -> DataFrame:
        """Add the audit metadata for each row's run, file and block.

        Joining the three lookups directly would shuffle all rows each time. They are joined to the
        distinct blocks instead (three narrow columns), so the rows are shuffled once, on a key that
        a hot run or file cannot skew. A shuffle hash join on the few blocks avoids sorting rows.
        """
        bucketed = df.selectExpr("*", _BITMAP_BLOCK_EXPR)
        blocks = bucketed.select("run_id", "source_file_id", "block").distinct()
        block_metadata = self._with_held_rows(self.in_passed_runs(blocks, how))
        return bucketed.join(block_metadata.hint("shuffle_hash"), blocks.columns)

    def _with_held_rows(self, blocks: DataFrame) -> DataFrame:
        return blocks.join(self.held_blocks, ["source_file_id", "block"], "left")
