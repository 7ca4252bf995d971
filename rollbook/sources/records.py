"""Parse a feed's files into typed records with row numbers.

Input files have ``source_file_id``, ``run_id`` and a non-null ``content``. Types always come from
the feed's declared schema and are never inferred.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, expr, get, transform

from rollbook.config.feeds import Feed
from rollbook.functions.casts import strict_cast
from rollbook.functions.text import text_array, trim_to_null
from rollbook.operators.relations import with_computed
from rollbook.sources import csv_files, jsonl_files, xlsx_files
from rollbook.sources.folders import RawZone
from rollbook.sources.layout import SPLIT_COLUMNS

_FORMATS = {"csv": csv_files, "jsonl": jsonl_files, "xlsx": xlsx_files}

RECORDS_PER_BLOCK = 2_000

_RECORD_COLUMNS = (
    "source_file_id",
    "run_id",
    "structure",
    "source_row_number",
    "raw_payload",
)


def inspect_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's ``structure`` status and, if it is ``ok``, the normalized ``header``.

    The error codes, in order of precedence, are ``empty``, ``bad_encoding``, ``malformed``,
    ``bad_header`` and ``missing_columns``.
    """
    split_files = _FORMATS[feed.file_format].split(_files_as_chunks(files), feed)
    return split_files.selectExpr(
        "source_file_id",
        "coalesce(fault, 'ok') AS structure",
        "if(fault IS NULL, header, NULL) AS header",
    )


def parse_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record, with its row number, ``raw_payload`` and ``fields`` struct.

    ``reason`` is null for a valid record. Otherwise it is ``wrong_count``, ``not_object``,
    ``bad_keys`` or ``bad_value``; for ``bad_value``, ``field_name`` is the first invalid field.
    A file with no records, or whose ``structure`` isn't ``ok``, produces one row with a null
    ``source_row_number``, so that every file is accounted for in a single pass.
    """
    split_files = _FORMATS[feed.file_format].split(_files_as_chunks(files), feed)
    return _decode_records(_split_into_blocks(split_files), feed)


def parse_landed(raw: RawZone, files: DataFrame, feed: Feed) -> DataFrame:
    """Like :func:`parse_files`, but read files of any size by ``object_path`` and checksum.

    Each split is parsed separately with its own ``structure``; see :func:`aggregate_file_structure`.
    """
    reader = _FORMATS[feed.file_format]
    splits = reader.split(raw.fetch(files, reader.CUTTER), feed)
    # Keep a split whose lines all lack a column: they may be rejected records of a valid file.
    parsable_records = expr(
        "if(fault IS NULL OR fault = 'missing_columns', records, NULL)"
    )
    return _decode_records(splits.withColumn("records", parsable_records), feed)


def aggregate_file_structure() -> Column:
    """Return an aggregate expression that derives a file's ``structure`` from its splits."""
    precedence = [
        "unreadable",
        "bad_encoding",
        "malformed",
        "bad_header",
        "ok",
        "missing_columns",
    ]
    statuses = text_array([*precedence, "empty"])
    return element_at(
        statuses, F.min(array_position(statuses, col("structure"))).cast("int")
    )


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Return the records from :func:`parse_files` that parsed successfully."""
    return records.filter("source_row_number IS NOT NULL AND reason IS NULL")


def rejected(records: DataFrame) -> DataFrame:
    """Return the records from :func:`parse_files` that failed to parse."""
    return records.filter("reason IS NOT NULL").drop("fields")


def _files_as_chunks(files: DataFrame) -> DataFrame:
    return files.selectExpr("*", "0L AS records_before", "string(NULL) AS fetch_fault")


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Group records into blocks and repartition, so that a large file is decoded in parallel."""
    block_size = RECORDS_PER_BLOCK
    blocks_sql = f"""if(fault IS NULL AND size(records) > 0,
        transform(sequence(1, size(records), {block_size}), start -> slice(records, start, {block_size})),
        NULL)"""
    file_columns = [*SPLIT_COLUMNS, "fault", "names", "header"]
    return (
        files.selectExpr(
            *file_columns, f"posexplode_outer({blocks_sql}) AS (block, records)"
        )
        .repartition("source_file_id", "block")
        .withColumn("records_before", expr(f"block * {block_size}L"))
    )


def _decode_records(splits: DataFrame, feed: Feed) -> DataFrame:
    """Decode records, numbering them by array position, which needs no sort and is retry-safe."""
    reader = _FORMATS[feed.file_format]
    records = splits.selectExpr(
        "*", "posexplode_outer(records) AS (index, record)"
    ).selectExpr(
        "source_file_id",
        "run_id",
        "coalesce(fetch_fault, fault, 'ok') AS structure",
        f"records_before + index + {reader.FIRST_ROW_NUMBER} AS source_row_number",
        "if(record IS NULL, NULL, names) AS names",
        "header",
        "record",
    )
    return _validate_records(_convert_fields(reader.decode(records, feed), feed), feed)


def _convert_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Look up fields by name, trim them into the ``texts`` array and cast them to ``value_<name>``.

    The lookup uses an array transform instead of one column per field. Unrolling it generates a
    method too large for the JVM to JIT-compile, which doubles the total parse time.
    """
    field_values = transform(
        text_array(feed.field_names),
        lambda name: get("values", array_position("columns", name).cast("int") - 1),
    )
    trimmed_values = transform(field_values, trim_to_null).alias("texts")
    typed_columns = {
        f"value_{field.name}": strict_cast(get("texts", i), field.type)
        for i, field in enumerate(feed.fields)
    }
    return records.select(*_RECORD_COLUMNS, "record_fault", trimmed_values).withColumns(
        typed_columns
    )


def _validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Add each record's rejection reason, if any, and pack its values into a ``fields`` struct."""
    cast_failure_clauses = " ".join(
        f"WHEN get(texts, {i}) IS NOT NULL AND value_{field.name} IS NULL THEN '{field.name}'"
        for i, field in enumerate(feed.fields)
        if field.type != "string"
    )
    invalid_field_sql = f"CASE WHEN record_fault IS NOT NULL THEN string(NULL) {cast_failure_clauses} END"
    reason_sql = f"""CASE WHEN source_row_number IS NULL THEN NULL
                      WHEN {invalid_field_sql} IS NOT NULL THEN 'bad_value' ELSE record_fault END"""
    validated = with_computed(
        records, reason=expr(reason_sql), field_name=expr(invalid_field_sql)
    )
    fields_sql = ", ".join(f"value_{name} AS `{name}`" for name in feed.field_names)
    return validated.selectExpr(
        *_RECORD_COLUMNS, "reason", "field_name", f"struct({fields_sql}) AS fields"
    )
