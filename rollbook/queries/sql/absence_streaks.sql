-- uses: fact_daily_attendance, enrollment_periods, instructional_calendar
WITH absences AS (
    SELECT student_key, school_key, academic_year AS school_year, instructional_date,
        attendance_status, day_number,
        lag(day_number) OVER stay IS DISTINCT FROM day_number - 1 AS begins
    FROM fact_daily_attendance JOIN instructional_calendar USING (instructional_date)
    WHERE attendance_status IN ('absent_excused', 'absent_unexcused')
        AND academic_year IN (SELECT school_year FROM enrollment_periods)
    WINDOW stay AS (PARTITION BY student_key, school_key, academic_year ORDER BY day_number)
), streaks AS (
    SELECT *, max(if(begins, instructional_date, NULL)) OVER (
        PARTITION BY student_key, school_key, school_year ORDER BY day_number) AS first_day
    FROM absences
)
SELECT student_key, school_key, school_year, first_day, max(instructional_date) AS last_day,
    count(*) AS day_count, count(*) FILTER (attendance_status = 'absent_unexcused') AS unexcused_days
FROM streaks GROUP BY ALL HAVING day_count >= 3
