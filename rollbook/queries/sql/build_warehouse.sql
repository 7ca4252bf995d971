-- uses: warehouse_rows, unique_columns
SELECT model_name, replace(split_part(model_name, '_', 1), 'dim', 'dimension') AS layer,
    count(fields) AS row_count
FROM (SELECT DISTINCT model_name FROM unique_columns) LEFT JOIN warehouse_rows USING (model_name)
GROUP BY ALL
