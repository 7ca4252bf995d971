"""Build rows for the rule registry and quarantine tables."""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from rollbook.config.rules import RUN_SCOPE, Rule
from rollbook.functions.keys import audit_id
from rollbook.session import create_local_df
from rollbook.storage.tables import SOURCE_ROW_KEY

# Rule code used to quarantine records that cannot be parsed.
PARSE_RULE = "source_contract_parse_error"

# Source system for run-level entries, which have no source file.
_DEFAULT_SOURCE_SYSTEM = "pipeline"

_PARSE_REMEDIATION = "Repair the record in the source system and deliver it again."
_DEFINITION_COLUMNS = """rule_code string, name string, dataset string, rule_type string,
    severity string, blocking boolean, remediation_guidance string, configuration string"""


def build_rule_definitions(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Convert the configured rules to a DataFrame of registry definitions."""
    rows = [
        (
            r.code,
            r.name,
            r.dataset,
            r.type,
            r.severity,
            r.blocking,
            r.remediation,
            config_json,
        )
        for r, config_json in ((rule, json.dumps(rule.parameters)) for rule in rules)
    ]
    return create_local_df(spark, rows, _DEFINITION_COLUMNS)


def build_parse_rule_definition(spark: SparkSession) -> DataFrame:
    """Return the registry definition of the built-in rule for unparsable records."""
    name = "Records can be read as their feed declares"
    row = (
        PARSE_RULE,
        name,
        RUN_SCOPE,
        "parse",
        "error",
        True,
        _PARSE_REMEDIATION,
        "{}",
    )
    return create_local_df(spark, [row], _DEFINITION_COLUMNS)


def build_registry_rows(definitions: DataFrame, registry: DataFrame) -> DataFrame:
    """Build registry rows, reusing existing rule IDs so older quarantine entries stay linked."""
    joined = definitions.join(
        registry.select("rule_code", "rule_id"), "rule_code", "left"
    )
    return joined.withColumns(
        {"rule_id": coalesce("rule_id", audit_id("rule_code")), "is_active": lit(True)}
    )


def with_rule_id(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up ``rule_id`` by ``rule_code``, defaulting to the ID that registration would assign."""
    rule_ids = registry.groupBy("rule_code").agg(F.min("rule_id").alias("rule_id"))
    joined = df.join(rule_ids, "rule_code", "left")
    return joined.withColumn("rule_id", coalesce("rule_id", audit_id("rule_code")))


def filter_by_rule(
    quarantine: DataFrame, registry: DataFrame, rule_code: str
) -> DataFrame:
    """Return the quarantine entries for the given rule."""
    return quarantine.join(
        registry.filter(col("rule_code") == rule_code), "rule_id", "left_semi"
    )


def to_parse_failures(rejects: DataFrame) -> DataFrame:
    """Convert rejected records to failures of the parse rule."""
    return rejects.selectExpr(
        "*",
        f"'{PARSE_RULE}' AS rule_code",
        "'record' AS target",
        "'error' AS severity",
        f"'{_PARSE_REMEDIATION}' AS remediation",
        """CASE reason
             WHEN 'wrong_count' THEN 'the record has more or fewer values than the header'
             WHEN 'not_object' THEN 'the line is not one JSON object'
             WHEN 'bad_keys' THEN 'the keys are blank, collide or lack a required field'
             ELSE field_name || ' is not a valid value of its type' END AS message""",
    )


def flag_already_quarantined(
    failures: DataFrame, quarantine: DataFrame, registry: DataFrame
) -> DataFrame:
    """Deduplicate blocking failures and flag those already quarantined as ``held``.

    Failures without a source file are never flagged, because each validation reports them again.
    """
    entry_key = [*SOURCE_ROW_KEY, "rule_code"]
    existing = quarantine.join(
        registry.select("rule_id", "rule_code"), "rule_id"
    ).select(*entry_key)
    missing_file_name = expr("if(source_file_id IS NULL, target, NULL)")
    return (
        failures.filter("blocking")
        .withColumn("_missing", missing_file_name)
        .dropDuplicates(["run_id", *entry_key, "_missing"])
        .join(existing.distinct().withColumn("held", lit(True)), entry_key, "left")
        .withColumn("held", col("held").isNotNull())
        .drop("_missing")
    )


def with_source_system(failures: DataFrame, source_files: DataFrame) -> DataFrame:
    """Add the ``source_system`` of each failure's file, or null if there is no matching file."""
    systems = source_files.select("source_file_id", "source_system")
    return failures.join(systems, "source_file_id", "left")


def build_quarantine_entries(
    failures: DataFrame, registry: DataFrame, now: datetime
) -> DataFrame:
    """Build unresolved quarantine entries. ``failures`` must include ``source_system``."""
    optional_cols = (
        "reason",
        "field_name",
        "resolved_at",
        "correcting_file_id",
        "correcting_row_number",
    )
    null_defaults = {
        name: lit(None) for name in optional_cols if name not in failures.columns
    }
    return with_rule_id(failures, registry).withColumns(
        {
            "rejected_record_id": audit_id(
                "run_id", *SOURCE_ROW_KEY, "rule_code", "target", lit(now)
            ),
            "source_system": coalesce("source_system", lit(_DEFAULT_SOURCE_SYSTEM)),
            "error_message": col("message"),
            "detected_at": lit(now),
            "resolution_status": lit("unresolved"),
            **null_defaults,
        }
    )
