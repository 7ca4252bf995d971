SELECT run_id, source_file_id, student_id, instructional_date,
    min(source_row_number) AS first_row_number, max(source_row_number) AS last_row_number,
    count(*) - 1 AS duplicate_count
FROM staged_attendance WHERE regexp_matches(student_id, '[^\pZ\t-\r\x85]')
GROUP BY ALL HAVING count(*) > 1
