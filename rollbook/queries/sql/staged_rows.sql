-- The four staging tables, with the columns that they share.
SELECT dataset, run_id, source_file_id, source_row_number, source_schema_version, ingested_at,
    raw_payload, student_id, district_id, school_id
FROM (
    SELECT 'students' AS dataset, * FROM staged_students
    UNION ALL BY NAME SELECT 'enrollments' AS dataset, * FROM staged_enrollments
    UNION ALL BY NAME SELECT 'attendance' AS dataset, * FROM staged_attendance
    UNION ALL BY NAME SELECT 'assessments' AS dataset, * FROM staged_assessments
)
