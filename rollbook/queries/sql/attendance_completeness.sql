-- uses: instructional_calendar, enrollment_periods, fact_daily_attendance
WITH expected AS (
    SELECT DISTINCT student_key, school_key, instructional_date
    FROM enrollment_periods JOIN instructional_calendar ON academic_year = school_year
    WHERE instructional_date BETWEEN entry_date AND coalesce(exit_date, instructional_date)
)
SELECT school_key, instructional_date, count(*) AS enrolled_students,
    count(daily_attendance_key) AS recorded_students,
    enrolled_students - recorded_students AS missing_students,
    recorded_students / enrolled_students AS completeness_rate
FROM expected NATURAL LEFT JOIN fact_daily_attendance GROUP BY school_key, instructional_date
