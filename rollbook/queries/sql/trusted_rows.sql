-- uses: staged_rows, trusted_positions
SELECT dataset, source_file_id, source_row_number, run_id, source_system, run_started_at
FROM staged_rows NATURAL JOIN trusted_positions
