-- uses: dim_student, fact_enrollment, fact_daily_attendance, fact_assessment, dim_academic_year
SELECT metric_name, actual::DOUBLE AS actual_value,
    round(stated::DECIMAL(30, 12), 6)::DOUBLE AS expected_value,
    NULL::VARCHAR AS actual_year, NULL::VARCHAR AS expected_year,
    coalesce(abs(actual_value - expected_value) <= 0.000001, true) AS passed
FROM (VALUES
    ('student_count', (SELECT count(*) FROM dim_student),
        (SELECT count(DISTINCT student_id) FROM staged_students)),
    ('enrollment_count', (SELECT count(*) FROM fact_enrollment),
        (SELECT count(DISTINCT enrollment_id) FROM staged_enrollments)),
    ('assessment_event_count', (SELECT count(*) FROM fact_assessment),
        (SELECT count(DISTINCT assessment_event_id) FROM staged_assessments)),
    ('attendance_rate', (SELECT avg(minutes_attended) / 420 FROM fact_daily_attendance),
        (SELECT avg(minutes_attended) / 420 FROM staged_attendance)),
    ('chronic_absence_rate',
        (SELECT avg(chronic::INT) FROM (
            SELECT sum(minutes_attended) <= 378 * count(*) AS chronic
            FROM fact_daily_attendance GROUP BY student_key)),
        (SELECT avg(chronic::INT) FROM (
            SELECT sum(minutes_attended) <= 378 * count(*) AS chronic
            FROM staged_attendance GROUP BY student_id))),
    ('instructional_days', (SELECT count(DISTINCT instructional_date) FROM fact_daily_attendance),
        (SELECT count(DISTINCT instructional_date) FROM staged_attendance)),
    ('assessment_proficiency_rate', (SELECT avg(is_proficient::INT) FROM fact_assessment),
        (SELECT avg((performance_level IN ('meets_standard', 'exceeds_standard'))::INT)
            FROM staged_assessments))
) AS figures(metric_name, actual, stated)
UNION ALL
SELECT 'school_year', NULL, NULL, actual, stated, coalesce(actual = stated, true)
FROM (SELECT min(academic_year) AS actual FROM dim_academic_year), (
    SELECT min(academic_year) AS stated
    FROM (FROM staged_enrollments UNION ALL BY NAME FROM staged_assessments))
