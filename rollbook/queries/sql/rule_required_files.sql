SELECT run_id, 'PIPE-002' AS rule_code,
    unnest(['students.csv', 'enrollments.csv', 'attendance_events.jsonl', 'assessments.xlsx'])
        AS missing_filename
FROM load_runs
EXCEPT
SELECT run_id, 'PIPE-002', original_filename FROM source_files WHERE status = 'loaded'
