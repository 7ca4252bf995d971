SELECT run_id, source_file_id, source_row_number, 'STU-001' AS rule_code, school_id
FROM staged_students
WHERE student_id IS NULL OR NOT regexp_matches(student_id, '[^\pZ\t-\r\x85]')
