"""Parsing and validation of the JSON manifest that describes a delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_valid_utf8, map_keys, map_values, when

from rollbook.functions.payloads import (
    is_json,
    parse_json_object,
    get_last_value,
    extract_raw_values,
)


def read_manifests(files: DataFrame) -> DataFrame:
    """Replace each row's ``manifest`` bytes with ``manifest_status`` and ``school_year``.

    The statuses, in order of precedence, are ``missing``, ``not_json``, ``not_object``,
    ``no_arguments``, ``bad_year``, ``not_synthetic`` and ``ok``. The year is set only for ``ok``.
    """
    text = col("_text")
    root_object = col("_top")
    arguments = col("_arguments")

    def get_raw_value(key: str) -> Column:
        return get_last_value(map_keys(root_object), col("_written"), key)

    argument_names = map_keys("_inner")
    year_is_string = get_last_value(
        argument_names, extract_raw_values(arguments), "school_year"
    ).startswith('"')
    status = (
        when(text.isNull(), "missing")
        .when(
            ~is_valid_utf8(text) | (root_object.isNull() & ~is_json(text)), "not_json"
        )
        .when(root_object.isNull(), "not_object")
        .when(col("_inner").isNull(), "no_arguments")
        .when(~col("_year").like("____-____").eqNullSafe(True), "bad_year")
        .when(~get_raw_value("synthetic_data").eqNullSafe("true"), "not_synthetic")
        .otherwise("ok")
    )
    return (
        files.withColumn("_text", col("manifest").cast("string"))
        .withColumn("_top", parse_json_object(text))
        .withColumn("_written", when(root_object.isNotNull(), extract_raw_values(text)))
        .withColumn("_arguments", get_raw_value("arguments"))
        .withColumn("_inner", parse_json_object(arguments))
        .withColumn(
            "_year",
            when(
                year_is_string,
                get_last_value(argument_names, map_values("_inner"), "school_year"),
            ),
        )
        .withColumn("manifest_status", status)
        .selectExpr(
            *files.drop("manifest").columns,
            "manifest_status",
            "if(manifest_status = 'ok', _year, NULL) AS school_year",
        )
    )
