-- uses: staged_rows, latest_validations
-- Each staged position with the two things that the trust gate asks about it.
SELECT DISTINCT s.run_id, s.source_file_id, s.source_row_number, f.source_system,
    r.started_at AS run_started_at,
    f.source_file_id IS NOT NULL AND r.run_id IS NOT NULL
        AND v.status IS NOT DISTINCT FROM 'passed' AS run_passed,
    EXISTS (
        SELECT 1 FROM rejected_records q JOIN quality_rules USING (rule_id)
        WHERE blocking AND q.source_file_id = s.source_file_id
            AND q.source_row_number = s.source_row_number
    ) AS quarantined
FROM staged_rows s
LEFT JOIN source_files f ON f.source_file_id = s.source_file_id
LEFT JOIN load_runs r ON r.run_id = s.run_id
LEFT JOIN latest_validations v ON v.run_id = s.run_id
