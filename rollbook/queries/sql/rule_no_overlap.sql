SELECT run_id, source_file_id, source_row_number, 'ENR-003' AS rule_code, entry_date,
    max(coalesce(exit_date, DATE '9999-12-31')) OVER (
        PARTITION BY run_id, student_id ORDER BY entry_date, source_file_id, source_row_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_end_date
FROM staged_enrollments
QUALIFY entry_date <= earlier_end_date
