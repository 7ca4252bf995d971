-- uses: fact_daily_attendance, enrollment_periods
-- Each mark once for every period of its student and school that holds its day.
SELECT m.*, p.school_year, p.grade_level
FROM fact_daily_attendance m JOIN enrollment_periods p USING (student_key, school_key)
WHERE instructional_date >= entry_date AND (exit_date IS NULL OR instructional_date <= exit_date)
