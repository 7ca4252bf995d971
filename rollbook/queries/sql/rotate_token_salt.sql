-- uses: dim_student, fact_rows
WITH kept AS (
    SELECT 'dim_student' AS model_name, source_file_id, source_row_number FROM dim_student
    UNION ALL SELECT fact_name, source_file_id, source_row_number FROM fact_rows
), identified AS (
    SELECT 'dim_student' AS model_name, 'student|' || student_id AS id, * FROM staged_students
    UNION ALL BY NAME
    SELECT 'fact_enrollment' AS model_name, 'enrollment|' || enrollment_id AS id, *
    FROM staged_enrollments
    UNION ALL BY NAME
    SELECT 'fact_daily_attendance' AS model_name,
        concat_ws('|', 'attendance', student_id, school_id, instructional_date) AS id, *
    FROM staged_attendance
    UNION ALL BY NAME
    SELECT 'fact_assessment' AS model_name, 'assessment|' || assessment_event_id AS id, *
    FROM staged_assessments
), rebuilt AS (
    SELECT * FROM kept NATURAL JOIN identified
)
SELECT model_name, count(source_file_id) AS row_count, count(DISTINCT student_id) AS student_count,
    count(*) FILTER (student_id IN (SELECT student_id FROM rebuilt WHERE model_name = 'dim_student'))
        AS linked_row_count,
    0::BIGINT AS old_key_count, min(md5('next-salt|' || id)) AS least_key
FROM unnest(['dim_student', 'fact_enrollment', 'fact_daily_attendance', 'fact_assessment'])
    AS models(model_name)
LEFT JOIN rebuilt USING (model_name) GROUP BY model_name
