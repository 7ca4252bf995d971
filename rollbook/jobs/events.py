"""Job event log: run-level and file-level events, written as JSON Lines under ``<store>/logs``.

Jobs log after their writes are committed, and the executors write the log files. Events identify
only runs and files, and never include a student, a payload or the salt.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.config.strict import require_known
from rollbook.operators.relations import union_all
from rollbook.storage.scratch import folder_writer
from rollbook.storage.store import Store

# The session config key for the minimum log level, and the levels in order of increasing severity.
LOG_LEVEL_KEY = "spark.rollbook.log.level"
LOG_LEVELS = ("INFO", "ERROR")

FILE_COUNT_COLUMNS = (
    "discovered_files",
    "uploaded_files",
    "skipped_files",
    "failed_files",
)

_SUCCESS_STATUSES = ("started", "loaded", "skipped", "finished", "matched", "passed")
_LOG_SCHEMA = f"""time timestamp, job string, event string, run_id bigint, inbox_file_id bigint,
    source_system string, file_name string, level string,
    {", ".join(f"{name} bigint" for name in FILE_COUNT_COLUMNS)}, message string"""


def read_log(store: Store) -> DataFrame:
    """Read all events logged in the store."""
    reader = store.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", True)
    return reader.json(f"{store.root}/logs")


def log_intake(store: Store, runs: DataFrame, files: DataFrame) -> None:
    """Log each delivery's start and end, and each file's outcome, from the recorded attempts."""
    run_id_expr = "delivery_id AS run_id"
    is_refused = "discovered_files = 0 AND failed_files > 0"
    summary = "format_string('%s: landed %d of %d files', status, uploaded_files, discovered_files)"
    event_dfs = [
        runs.selectExpr(run_id_expr, "'started' AS event", "'intake began' AS message"),
        files.selectExpr(
            *(
                run_id_expr,
                "inbox_file_id",
                "source_system",
                "file_name",
                "outcome AS event",
            ),
            "coalesce(error_message, file_name || ' was ' || outcome) AS message",
        ),
        runs.filter(is_refused).selectExpr(
            run_id_expr, "'refused' AS event", "error_message AS message"
        ),
        runs.filter(f"NOT ({is_refused})").selectExpr(
            run_id_expr,
            *FILE_COUNT_COLUMNS,
            "'finished' AS event",
            f"{summary} AS message",
        ),
    ]
    _write_events(store, "intake", union_all(event_dfs))


def log_staging(store: Store, files: DataFrame) -> None:
    """Log the status of each file that staging attempted."""
    message = """if(status = 'matched',
        format_string('%s: staged %d of %d records', file_name, parsed_rows, discovered_rows),
        format_string('%s was refused: %s', file_name, if(structure = 'ok', status, structure)))"""
    context_columns = [
        "run_id",
        "source_file_id AS inbox_file_id",
        "source_system",
        "file_name",
    ]
    _write_events(
        store,
        "staging",
        files.selectExpr(*context_columns, "status AS event", f"{message} AS message"),
    )


def log_validation(store: Store, verdicts: DataFrame) -> None:
    """Log each run's validation result."""
    message = "format_string('%d failures, %d blocking', failure_count, blocking_failure_count)"
    events = verdicts.selectExpr("run_id", "status AS event", f"{message} AS message")
    _write_events(store, "validation", events)


def log_build(store: Store) -> None:
    """Log that the warehouse was published."""
    events = store.spark.sql(
        "SELECT 'finished' AS event, 'the warehouse is up to date' AS message"
    )
    _write_events(store, "build", events)


def _write_events(store: Store, job: str, events: DataFrame) -> None:
    min_level = store.spark.conf.get(LOG_LEVEL_KEY, LOG_LEVELS[0])
    require_known(
        [min_level], LOG_LEVELS, f"{LOG_LEVEL_KEY} is not one of {LOG_LEVELS}"
    )
    now = datetime.now(UTC)
    records = events.selectExpr(
        f"'{now.isoformat()}' AS time",
        f"if(event IN {_SUCCESS_STATUSES}, 'INFO', 'ERROR') AS level",
        f"'{job}' AS job",
        "*",
    )
    filtered = records.filter(
        col("level").isin(*LOG_LEVELS[LOG_LEVELS.index(min_level) :])
    )
    folder_writer(filtered).json(
        f"{store.root}/logs/{now:%Y-%m-%d}/{job}-{uuid.uuid4().hex}"
    )
