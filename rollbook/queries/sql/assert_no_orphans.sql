-- uses: fact_rows, dim_student, dim_school
SELECT fact_name, fact_key, 'student_key' AS column_name, student_key AS orphan_key,
    source_file_id, source_row_number
FROM fact_rows ANTI JOIN dim_student USING (student_key)
UNION ALL
SELECT fact_name, fact_key, 'school_key', school_key, source_file_id, source_row_number
FROM fact_rows ANTI JOIN dim_school USING (school_key)
