-- uses: warehouse_rows, assert_unique_keys, assert_not_null, assert_relationships
-- uses: assert_value_ranges
WITH keyed AS (
    SELECT *, CASE
        WHEN json_exists(fields, 'school_year') THEN concat_ws('|',
            coalesce(fields ->> 'school_year', ''), coalesce(fields ->> 'district_key', ''),
            coalesce(fields ->> 'school_key', ''), coalesce(fields ->> 'grade_level', ''))
        ELSE coalesce(fields ->> json_keys(fields)[1], '') END AS row_key
    FROM warehouse_rows
), failed AS (
    SELECT 'assert_not_null' AS suite, * FROM assert_not_null
    UNION ALL BY NAME SELECT 'assert_relationships' AS suite, * FROM assert_relationships
    UNION ALL BY NAME SELECT 'assert_value_ranges' AS suite, * FROM assert_value_ranges
), tested AS (
    SELECT *, fields ->> column_name AS tested
    FROM failed JOIN keyed USING (model_name) WHERE violation_count > 0
)
SELECT suite, model_name, column_name, row_key,
    if(suite = 'assert_relationships', tested, NULL) AS missing_key,
    if(suite = 'assert_value_ranges', tested, NULL)::DOUBLE AS bad_number,
    (fields ->> 'source_file_id')::BIGINT AS source_file_id,
    (fields ->> 'source_row_number')::BIGINT AS source_row_number
FROM tested
WHERE CASE suite
    WHEN 'assert_not_null' THEN tested IS NULL
    WHEN 'assert_value_ranges' THEN bad_number NOT BETWEEN 0 AND if(column_name LIKE '%score', 100, 1)
    ELSE tested IS NOT NULL AND (parent_model, tested) NOT IN (SELECT (model_name, row_key) FROM keyed)
    END
UNION ALL BY NAME
SELECT 'assert_unique_keys' AS suite, model_name, column_name, array_to_string(parts, '|') AS row_key
FROM (
    SELECT *, list_transform(string_split(column_name, ','), lambda c: fields ->> c) AS parts
    FROM assert_unique_keys JOIN keyed USING (model_name) WHERE violation_count > 0)
WHERE list_count(parts) = len(parts) GROUP BY ALL HAVING count(*) > 1
