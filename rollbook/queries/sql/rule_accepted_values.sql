SELECT run_id, source_file_id, source_row_number, 'ENR-002' AS rule_code, grade_level AS bad_value
FROM staged_enrollments WHERE NOT regexp_full_match(grade_level, 'PK|K|0[1-9]|1[0-2]')
UNION ALL
SELECT run_id, source_file_id, source_row_number, 'ATT-004', attendance_status
FROM staged_attendance
WHERE attendance_status NOT IN ('present', 'absent_excused', 'absent_unexcused', 'tardy')
