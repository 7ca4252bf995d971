"""Evaluate data quality rules across any number of runs at once."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, when

from rollbook.config.feeds import Feed
from rollbook.config.rules import Rule
from rollbook.operators.checks import RowCheck, RunCheck, SetCheck
from rollbook.operators.relations import join_summary, union_all, with_computed
from rollbook.operators.sieve import among

# Columns that identify a staged row after its payload has been dropped.
ROW_KEY = ("run_id", "source_file_id", "source_row_number", "staging_row_id")


@dataclass(frozen=True)
class StagedRuns:
    """Validation input: runs, their loaded files, and their staged rows by dataset.

    ``history`` is the unfiltered set of runs, which file checks use as a baseline.
    """

    feeds: Sequence[Feed]
    runs: DataFrame
    loaded_files: DataFrame
    datasets: Mapping[str, DataFrame]
    history: "StagedRuns | None" = None

    def only(self, runs: DataFrame) -> "StagedRuns":
        """Filter to the given runs by ``run_id``, without shuffling their rows.

        Bloom filter false positives from other runs are excluded by :func:`summarize_validation`.
        """
        prefilter = among(runs, "run_id")
        datasets = {name: prefilter(df) for name, df in self.datasets.items()}
        selected = self.runs.join(runs, "run_id", "left_semi")
        files = prefilter(self.loaded_files)
        return StagedRuns(self.feeds, selected, files, datasets, self.history or self)


def find_failing_rows(staged: StagedRuns, rule: Rule) -> DataFrame:
    """Return the rows or files failing a rule, with all their columns and the check's evidence."""
    check = rule.check

    def find_feed_failures(feed: Feed) -> DataFrame:
        df = staged.datasets[feed.dataset]
        if isinstance(check, SetCheck):
            df = check.failing(df, staged.datasets)
        else:
            df = df.filter(check.may_fail(feed))
            if evidence := check.evidence(feed):
                df = with_computed(df, **evidence).filter(check.fails())
        return df.withColumn("target", lit(feed.dataset))

    if isinstance(check, RunCheck):
        failures = _find_failing_files(staged, check)
    else:
        failures = union_all(
            find_feed_failures(feed)
            for feed in staged.feeds
            if rule.applies_to(feed.dataset)
        )
    return failures.withColumns(
        {"rule_code": lit(rule.code), "message": check.message()}
    )


def _find_failing_files(staged: StagedRuns, check: RunCheck) -> DataFrame:
    history = staged.history or staged
    failures = check.failing(history.runs, history.loaded_files)
    if staged.history:
        failures = failures.join(staged.runs, "run_id", "left_semi")
    return failures.selectExpr(
        "*",
        "original_filename AS target",
        "0L AS source_row_number",
        "CAST(NULL AS bigint) AS staging_row_id",
    )


def find_failures(staged: StagedRuns, rules: Sequence[Rule]) -> DataFrame:
    """Return all failures with the ``ROW_KEY`` columns, ``target``, ``rule_code`` and ``message``.

    ``target`` is the dataset of a failing row, or the name of a failing file. Row-level rules also
    populate ``raw_payload``, from the same scan that detects the failure.
    """
    return union_all(iter_failure_queries(staged, rules))


def iter_failure_queries(
    staged: StagedRuns, rules: Sequence[Rule]
) -> Iterator[DataFrame]:
    """Yield the independent queries that :func:`find_failures` unions.

    All row-level rules for a dataset share one scan. Every other rule reads only the columns
    that it compares.
    """
    row_rules = [rule for rule in rules if isinstance(rule.check, RowCheck)]
    for feed in staged.feeds:
        if applicable_rules := [
            rule for rule in row_rules if rule.applies_to(feed.dataset)
        ]:
            yield _find_per_row_failures(
                staged.datasets[feed.dataset], feed, applicable_rules
            )
    for rule in rules:
        if rule not in row_rules:
            yield find_failing_rows(staged, rule).selectExpr(
                *ROW_KEY,
                "string(NULL) AS raw_payload",
                "target",
                "rule_code",
                "message",
            )


def _find_per_row_failures(
    df: DataFrame, feed: Feed, rules: Sequence[Rule]
) -> DataFrame:
    evidence, failure_exprs = {}, []
    for rule in rules:
        check = rule.check
        evidence |= check.evidence(feed)
        failure = struct(
            lit(rule.code).alias("rule_code"), check.message().alias("message")
        )
        failure_exprs.append(when(check.fails(), failure))
    target = lit(feed.dataset).alias("target")
    candidates = df.filter(reduce(or_, (rule.check.may_fail(feed) for rule in rules)))
    enriched = candidates.withColumns(evidence)
    results = enriched.select(
        *ROW_KEY, "raw_payload", target, inline(array(*failure_exprs))
    )
    return results.filter("rule_code IS NOT NULL")


def build_failure_log(
    failures: DataFrame, datasets: Mapping[str, DataFrame], definitions: DataFrame
) -> DataFrame:
    """Enrich failures with rule metadata and the failing row's payload.

    The payload is most of a staged row, so rules that shuffle drop it. It is joined back here for
    their failures, with other payloads filtered out before the shuffle. Failures are never
    broadcast: their files compress so well that Spark would mistake millions of rows for a few.
    """
    payloads = union_all(
        df.select(lit(dataset).alias("target"), *ROW_KEY, "raw_payload")
        for dataset, df in datasets.items()
    )
    is_payload_missing = F.expr("raw_payload IS NULL AND staging_row_id IS NOT NULL")
    incomplete = failures.filter(is_payload_missing).drop("raw_payload")
    key = ["target", *ROW_KEY]
    enriched = join_summary(
        among(incomplete, *key)(payloads), incomplete.hint("shuffle_hash"), key
    )
    rule_metadata = definitions.selectExpr(
        "rule_code", "severity", "blocking", "remediation_guidance AS remediation"
    )
    all_failures = union_all([enriched, failures.filter(~is_payload_missing)])
    return all_failures.join(broadcast(rule_metadata), "rule_code")


def summarize_validation(
    staged: StagedRuns, failures: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per run, with a ``results`` array containing one struct per rule.

    Rows, files and failures are counted in a single aggregation, which also includes runs that
    have none of them.
    """
    sources = [
        staged.runs.selectExpr("run_id", "'run' AS item"),
        staged.loaded_files.selectExpr("run_id", "'file' AS item"),
        failures.selectExpr("run_id", "rule_code AS item"),
        *(
            df.selectExpr("run_id", f"'{dataset} row' AS item")
            for dataset, df in staged.datasets.items()
        ),
    ]
    items = [
        "run",
        "file",
        *(f"{d} row" for d in staged.datasets),
        *(r.code for r in rules),
    ]
    counts = (
        union_all(sources)
        .groupBy("run_id", "item")
        .count()
        .groupBy("run_id")
        .agg(
            *(
                F.expr(f"sum(if(item = '{item}', count, 0)) AS `{item}`")
                for item in items
            )
        )
        .filter("run > 0")
    )

    def build_rule_result(rule: Rule) -> Column:
        if isinstance(rule.check, RunCheck):
            evaluated_count = rule.check.evaluated(col("file")).cast("bigint")
        else:
            datasets = filter(rule.applies_to, staged.datasets)
            evaluated_count = F.expr(
                " + ".join(f"`{dataset} row`" for dataset in datasets)
            )
        result = F.expr(
            f"""struct('{rule.code}' AS rule_code, '{rule.dataset}' AS dataset,
                '{rule.severity}' AS severity, {rule.blocking} AS blocking,
                `{rule.code}` AS failure_count,
                if(`{rule.code}` > 0, 'failed', 'passed') AS status)"""
        )
        return result.withField("evaluated_row_count", evaluated_count)

    return counts.select(
        "run_id", array(*map(build_rule_result, rules)).alias("results")
    )


def rule_results(summaries: DataFrame) -> DataFrame:
    """Explode validation summaries into one row per run and rule."""
    return summaries.select("*", inline("results")).drop("results")


def verdicts(summaries: DataFrame) -> DataFrame:
    """Return each run's totals and status. Blocking failures fail a run; warnings do not."""

    def sum_over_results(expr: str) -> str:
        return f"aggregate(results, 0L, (so_far, result) -> so_far + {expr})"

    return summaries.selectExpr(
        "* EXCEPT (results)",
        "size(results) AS enabled_rule_count",
        f"{sum_over_results('result.evaluated_row_count')} AS evaluated_row_count",
        f"{sum_over_results('result.failure_count')} AS failure_count",
        f"{sum_over_results('if(result.blocking, result.failure_count, 0)')} AS blocking_failure_count",
    ).withColumn("status", F.expr("if(blocking_failure_count > 0, 'failed', 'passed')"))
