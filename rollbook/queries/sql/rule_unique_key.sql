SELECT run_id, source_file_id, source_row_number, rule_code,
    min(source_row_number) OVER (PARTITION BY rule_code, run_id, source_file_id, student_id,
        instructional_date) AS first_row_number
FROM (
    SELECT 'STU-002' AS rule_code, * FROM staged_students
    UNION ALL BY NAME SELECT 'ATT-005' AS rule_code, * FROM staged_attendance
)
WHERE regexp_matches(student_id, '[^\pZ\t-\r\x85]')
QUALIFY source_row_number > first_row_number
