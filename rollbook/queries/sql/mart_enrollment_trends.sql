-- uses: enrollment_periods
SELECT school_year, district_key, school_key, grade_level,
    count(DISTINCT student_key) AS enrolled_student_count,
    min(entry_date) AS first_entry_date,
    max(exit_date) AS latest_exit_date,
    max(ingested_at) AS source_data_updated_at,
    (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(max(ingested_at))) / 3.6e9
        AS data_freshness_hours,
    TIMESTAMPTZ '2026-06-01 00:00:00+00' AS mart_refreshed_at
FROM enrollment_periods GROUP BY school_year, district_key, school_key, grade_level
