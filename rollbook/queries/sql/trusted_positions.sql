-- uses: row_trust
SELECT run_id, source_file_id, source_row_number, source_system, run_started_at
FROM row_trust WHERE run_passed AND NOT quarantined
