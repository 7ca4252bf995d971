-- uses: assert_core_totals, mart_enrollment_trends, mart_attendance_summary
-- uses: mart_chronic_absenteeism
SELECT figures.metric_name, actual::DOUBLE AS actual_value, expected_value,
    coalesce(abs(actual - expected_value) <= 0.000001, false) AS passed
FROM (VALUES
    ('enrolled_student_count', 'student_count',
        (SELECT sum(enrolled_student_count) FROM mart_enrollment_trends)),
    ('attendance_rate', 'attendance_rate',
        (SELECT sum(attended_days) / sum(possible_attendance_days) FROM mart_attendance_summary)),
    ('chronic_absenteeism_rate', 'chronic_absence_rate',
        (SELECT sum(chronically_absent_student_count) / sum(enrolled_student_count)
            FROM mart_chronic_absenteeism)),
    ('instructional_days', 'instructional_days',
        (SELECT count(DISTINCT instructional_date) FROM fact_daily_attendance))
) AS figures(metric_name, stated_as, actual)
JOIN assert_core_totals core ON core.metric_name = stated_as
