-- uses: staged_rows, feed_fields
WITH parsed AS (
    SELECT *, TRY_CAST(raw_payload AS JSON) AS payload FROM staged_rows NATURAL JOIN feed_fields
), keyed AS (
    SELECT *, list_filter(
        list_transform(
            if(json_type(payload) = 'OBJECT', json_keys(payload), []),
            lambda k: trim(regexp_replace(lower(k), '[^a-z0-9]+', '_', 'g'), '_')),
        lambda k: NOT list_contains(fields, k)) AS undeclared
    FROM parsed
)
SELECT dataset, run_id, source_file_id, source_row_number, 'PIPE-003' AS rule_code,
    source_schema_version != '1.0.0' AS wrong_version,
    coalesce(array_to_string(list_sort(list_distinct(undeclared)), ','), '') AS unknown_fields
FROM keyed WHERE wrong_version OR len(undeclared) > 0
