-- uses: staged_rows, all_failures, rule_terms
-- The trusted positions once every run has been judged by today's rules.
SELECT DISTINCT s.run_id, s.source_file_id, s.source_row_number, f.source_system,
    r.started_at AS run_started_at
FROM staged_rows s
JOIN load_runs r ON r.run_id = s.run_id
JOIN source_files f ON f.source_file_id = s.source_file_id
WHERE s.run_id NOT IN (SELECT run_id FROM all_failures NATURAL JOIN rule_terms WHERE blocking)
    AND NOT EXISTS (
        SELECT 1 FROM rejected_records q
        JOIN quality_rules registry USING (rule_id)
        LEFT JOIN rule_terms today USING (rule_code)
        WHERE coalesce(today.blocking, registry.blocking)
            AND q.source_file_id = s.source_file_id AND q.source_row_number = s.source_row_number
    )
