-- uses: fact_enrollment, fact_daily_attendance, fact_assessment
SELECT 'fact_enrollment' AS fact_name, enrollment_key AS fact_key, * FROM fact_enrollment
UNION ALL BY NAME
SELECT 'fact_daily_attendance' AS fact_name, daily_attendance_key AS fact_key, *
FROM fact_daily_attendance
UNION ALL BY NAME
SELECT 'fact_assessment' AS fact_name, assessment_key AS fact_key, * FROM fact_assessment
