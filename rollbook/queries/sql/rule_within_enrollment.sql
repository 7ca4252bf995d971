SELECT run_id, source_file_id, source_row_number, 'ATT-003' AS rule_code, instructional_date
FROM staged_attendance a
WHERE NOT EXISTS (
    SELECT 1 FROM staged_enrollments e
    WHERE e.run_id = a.run_id AND e.student_id = a.student_id
        AND entry_date <= instructional_date
        AND (exit_date IS NULL OR exit_date >= instructional_date)
)
