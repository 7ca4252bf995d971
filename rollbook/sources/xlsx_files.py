"""XLSX reader. Python only extracts the cells; headers and values use the shared validation."""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    lit,
    substring_index,
    when,
    zip_with,
)

from rollbook.config.feeds import Feed
from rollbook.functions.text import text_array
from rollbook.operators.relations import repartition_for_parallelism
from rollbook.session import limit_arrow_batches
from rollbook.sources import workbook
from rollbook.sources.layout import SPLIT_COLUMNS, get_header_error, normalized
from rollbook.sources.pieces import RecordSplitter

FIRST_ROW_NUMBER = 2

# ZIP archives are not splittable, but a sheet is limited to about a million rows.
CUTTER = RecordSplitter(None)

# Pickle the workbook parser by value so that executors do not need Rollbook installed.
cloudpickle.register_pickle_by_value(workbook)

# Serialize a row as a JSON object, preserving the types of number and boolean cells.
_PAYLOAD_SQL = """to_json(map_from_arrays(names, transform(cells, cell -> coalesce(
    if(cell.kind IN ('number', 'boolean'), try_parse_json(lower(cell.text)), NULL),
    CAST(cell.text AS variant)))))"""


def split(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its ``fault``, header and array of sheet rows."""
    sheet_error_sql = (
        "CASE WHEN sheet IS NULL THEN 'malformed' WHEN size(sheet) = 0 THEN 'empty' END"
    )
    schema_ddl = (
        f"{files.select(*SPLIT_COLUMNS).schema.toDDL()}, {workbook.SHEET_COLUMN}"
    )
    limit_arrow_batches(files.sparkSession)
    return (
        repartition_for_parallelism(
            files.select(*SPLIT_COLUMNS, "content"), "source_file_id"
        )
        .mapInArrow(workbook.unpack, schema_ddl)
        .withColumn(
            "names", expr("transform(get(sheet, 0), cell -> coalesce(cell.text, ''))")
        )
        .withColumn("header", normalized(col("names"), feed))
        .select(
            *SPLIT_COLUMNS,
            coalesce(
                expr(sheet_error_sql), get_header_error(col("header"), feed)
            ).alias("fault"),
            "names",
            "header",
            expr("slice(sheet, 2, size(sheet)) AS records"),
        )
    )


def decode(records: DataFrame, feed: Feed) -> DataFrame:
    """Add each row's ``columns``, ``values``, ``record_fault`` and ``raw_payload``."""
    date_fields = text_array(
        field.name for field in feed.fields if field.type == "date"
    )

    def get_cell_value(column_name: Column, cell: Column) -> Column:
        drop_time = (cell.kind == "date") & array_contains(date_fields, column_name)
        return when(drop_time, substring_index(cell.text, "T", 1)).otherwise(cell.text)

    aligned_cells = expr("transform(names, (name, index) -> get(record, index))")
    return records.withColumn("cells", aligned_cells).withColumns(
        {
            "columns": col("header"),
            "values": zip_with("header", "cells", get_cell_value),
            "record_fault": lit(None).cast("string"),
            "raw_payload": expr(_PAYLOAD_SQL),
        }
    )
