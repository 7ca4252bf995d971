-- uses: staged_rows, all_failures, rule_terms
-- The failure log without its free wording.
SELECT run_id, rule_code, target, source_file_id, source_row_number, severity, blocking, raw_payload
FROM all_failures
JOIN rule_terms USING (rule_code)
LEFT JOIN (SELECT *, dataset AS target FROM staged_rows)
    USING (target, run_id, source_file_id, source_row_number)
