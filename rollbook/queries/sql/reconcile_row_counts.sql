-- uses: staged_rows
SELECT source_file_id, run_id, row_count AS expected_rows,
    coalesce(staged, 0) AS loaded_rows,
    coalesce(unparsed, 0) AS rejected_rows,
    expected_rows - loaded_rows - rejected_rows AS difference,
    CASE WHEN row_count IS NULL THEN 'not_staged' WHEN difference = 0 THEN 'matched'
        ELSE 'mismatched' END AS status
FROM source_files f
LEFT JOIN (SELECT source_file_id, count(*) AS staged FROM staged_rows GROUP BY ALL)
    USING (source_file_id)
LEFT JOIN (
    SELECT source_file_id, count(*) AS unparsed
    FROM rejected_records JOIN quality_rules USING (rule_id)
    WHERE rule_code = 'source_contract_parse_error' GROUP BY ALL
) USING (source_file_id)
WHERE f.status = 'loaded'
