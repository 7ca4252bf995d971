WITH natural_keys(dataset, source_file_id, copies, variants) AS (
    SELECT 'students', source_file_id, count(*), count(DISTINCT (local_student_number, first_name,
        last_name, birth_date, gender, grade_level, district_id, school_id, active))
    FROM staged_students GROUP BY source_file_id, student_id
    UNION ALL
    SELECT 'enrollments', source_file_id, count(*), count(DISTINCT (student_id, district_id,
        school_id, academic_year, grade_level, entry_date, exit_date, enrollment_status))
    FROM staged_enrollments GROUP BY source_file_id, enrollment_id
    UNION ALL
    SELECT 'attendance', source_file_id, count(*),
        count(DISTINCT (district_id, attendance_status, minutes_attended, reason_code, recorded_at))
    FROM staged_attendance GROUP BY source_file_id, student_id, school_id, instructional_date
    UNION ALL
    SELECT 'assessments', source_file_id, count(*), count(DISTINCT (student_id, district_id,
        school_id, academic_year, assessment_name, subject, assessment_date, scale_score,
        performance_level))
    FROM staged_assessments GROUP BY source_file_id, assessment_event_id
)
SELECT dataset, source_file_id, sum(copies)::BIGINT AS row_count, count(*) AS key_count,
    count(*) FILTER (copies > 1) AS repeated_key_count,
    count(*) FILTER (variants > 1) AS conflicting_key_count
FROM natural_keys GROUP BY ALL
