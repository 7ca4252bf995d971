-- uses: warehouse_rows, unique_columns
WITH counted AS (
    SELECT model_name, column_name,
        list_transform(string_split(column_name, ','), lambda c: json_extract_string(fields, c))
            AS parts,
        count(*) AS copies
    FROM unique_columns JOIN warehouse_rows USING (model_name) GROUP BY ALL
)
SELECT model_name, column_name, coalesce(sum(copies), 0)::BIGINT AS checked_count,
    count(*) FILTER (copies > 1) AS violation_count
FROM unique_columns
NATURAL LEFT JOIN (SELECT * FROM counted WHERE list_count(parts) = len(parts))
GROUP BY ALL
