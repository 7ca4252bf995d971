-- uses: warehouse_rows, linked_columns
WITH links AS (
    SELECT *, if(column_name LIKE '%date_key', 'date_key', column_name) AS parent_column,
        'dim_' || parent_column[:-5] AS parent_model
    FROM linked_columns
), parents AS (
    SELECT DISTINCT parent_model, json_extract_string(fields, parent_column) AS link, true AS found
    FROM links JOIN warehouse_rows w ON w.model_name = parent_model
), children AS (
    SELECT model_name, column_name, parent_model, json_extract_string(fields, column_name) AS link
    FROM links LEFT JOIN warehouse_rows USING (model_name)
)
SELECT model_name, column_name, parent_model, count(link) AS checked_count,
    count(link) - count(found) AS violation_count
FROM children LEFT JOIN parents USING (parent_model, link) GROUP BY ALL
