-- uses: staged_rows
SELECT run_id, source_file_id, source_row_number,
    if(dataset = 'students', 'STU-003', 'ATT-002') AS rule_code, school_id
FROM staged_rows
WHERE dataset IN ('students', 'attendance')
    AND NOT regexp_full_match(school_id, 'SYN-D[0-9]{2}-[EMH][0-9]{2}')
