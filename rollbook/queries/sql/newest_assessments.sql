-- uses: trusted_positions
SELECT *, performance_level IN ('meets_standard', 'exceeds_standard') AS is_proficient
FROM staged_assessments NATURAL JOIN trusted_positions
QUALIFY 1 = row_number() OVER (PARTITION BY assessment_event_id
    ORDER BY run_started_at DESC, source_file_id DESC, source_row_number DESC)
