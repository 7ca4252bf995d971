SELECT run_id, source_file_id, source_row_number, 'ATT-007' AS rule_code, minutes_attended
FROM staged_attendance WHERE minutes_attended > 420
