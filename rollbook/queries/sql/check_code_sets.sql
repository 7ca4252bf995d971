WITH coded(dataset, field_name, source_file_id, bad_value, codes) AS (
    SELECT 'students', 'gender', source_file_id, gender, 'female|male|nonbinary|not_reported'
    FROM staged_students
    UNION ALL SELECT 'students', 'grade_level', source_file_id, grade_level, 'PK|K|0[1-9]|1[0-2]'
    FROM staged_students
    UNION ALL SELECT 'enrollments', 'grade_level', source_file_id, grade_level, 'PK|K|0[1-9]|1[0-2]'
    FROM staged_enrollments
    UNION ALL SELECT 'enrollments', 'enrollment_status', source_file_id, enrollment_status,
        'active|exited|future'
    FROM staged_enrollments
    UNION ALL SELECT 'attendance', 'attendance_status', source_file_id, attendance_status,
        'present|absent_excused|absent_unexcused|tardy'
    FROM staged_attendance
    UNION ALL SELECT 'attendance', 'reason_code', source_file_id, reason_code,
        'illness|appointment|transportation|family|unknown|not_applicable'
    FROM staged_attendance
    UNION ALL SELECT 'assessments', 'subject', source_file_id, subject,
        'mathematics|reading|science|social_studies|writing'
    FROM staged_assessments
    UNION ALL SELECT 'assessments', 'performance_level', source_file_id, performance_level,
        'below_standard|approaching_standard|meets_standard|exceeds_standard'
    FROM staged_assessments
)
SELECT dataset, field_name, bad_value, count(*) AS row_count,
    count(DISTINCT source_file_id) AS file_count
FROM coded WHERE NOT regexp_full_match(bad_value, codes) GROUP BY ALL
