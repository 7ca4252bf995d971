-- uses: mark_period_pairs
SELECT school_year, district_key, school_key, grade_level,
    count(DISTINCT student_key) AS enrolled_student_count,
    count(*) AS possible_attendance_days,
    sum(minutes_attended) / 420 AS attended_days,
    sum(minutes_attended) / 420 / count(*) AS attendance_rate,
    max(ingested_at) AS source_data_updated_at,
    (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(max(ingested_at))) / 3.6e9
        AS data_freshness_hours,
    TIMESTAMPTZ '2026-06-01 00:00:00+00' AS mart_refreshed_at
FROM mark_period_pairs GROUP BY school_year, district_key, school_key, grade_level
