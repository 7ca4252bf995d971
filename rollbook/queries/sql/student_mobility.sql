-- uses: enrollment_periods, instructional_calendar
-- Every period is unrolled into its days between the first and the last day of school.
WITH years AS (
    SELECT academic_year AS school_year, min(instructional_date) AS opens,
        max(instructional_date) - opens AS last_day
    FROM instructional_calendar GROUP BY academic_year
), days AS (
    SELECT school_year, school_key, student_key, last_day, unnest(generate_series(
        greatest(entry_date - opens, 0), least(exit_date - opens, last_day))) AS day
    FROM enrollment_periods JOIN years USING (school_year)
), students AS (
    SELECT school_year, school_key, min(day) > 0 AS came_late, max(day) < last_day AS left_early,
        count(DISTINCT day) = last_day + 1 AS stayed
    FROM days GROUP BY school_year, school_key, student_key, last_day
)
SELECT school_year, school_key, count(*) AS student_count,
    count(*) FILTER (came_late) AS late_entries, count(*) FILTER (left_early) AS early_exits,
    count(*) FILTER (stayed) AS stable_students, avg(stayed::INT) AS stability_rate
FROM students GROUP BY ALL
