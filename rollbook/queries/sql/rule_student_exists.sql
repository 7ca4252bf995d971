-- uses: staged_rows
SELECT run_id, source_file_id, source_row_number,
    if(dataset = 'attendance', 'ATT-001', 'ASM-001') AS rule_code, student_id
FROM staged_rows r
WHERE dataset IN ('attendance', 'assessments') AND NOT EXISTS (
    SELECT 1 FROM staged_students s
    WHERE s.run_id = r.run_id AND s.student_id = r.student_id
        AND regexp_matches(s.student_id, '[^\pZ\t-\r\x85]')
)
