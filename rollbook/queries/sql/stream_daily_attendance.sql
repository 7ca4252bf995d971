-- uses: fact_daily_attendance
SELECT school_key, instructional_date, count(*) AS student_count,
    count(*) FILTER (attendance_status IN ('absent_excused', 'absent_unexcused')) AS absent_count,
    sum(f.minutes_attended)::BIGINT AS minutes_attended,
    avg(f.minutes_attended) / 420 AS attendance_rate
FROM fact_daily_attendance f GROUP BY ALL
