-- uses: mark_period_pairs
SELECT school_year, district_key, school_key, grade_level, count(*) AS possible_attendance_days,
    sum(minutes_attended) / 420 AS attended_days, avg(minutes_attended) / 420 AS attendance_rate
FROM mark_period_pairs
GROUP BY CUBE (school_year, district_key, school_key, grade_level) HAVING count(*) > 0
