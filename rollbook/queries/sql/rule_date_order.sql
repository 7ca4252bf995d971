SELECT run_id, source_file_id, source_row_number, 'ENR-001' AS rule_code, entry_date, exit_date
FROM staged_enrollments WHERE entry_date > exit_date
