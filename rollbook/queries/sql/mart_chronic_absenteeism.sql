-- uses: student_absence
SELECT school_year, district_key, school_key, grade_level,
    count(*) AS enrolled_student_count,
    count(*) FILTER (chronic) AS chronically_absent_student_count,
    count(*) FILTER (chronic) / count(*) AS chronic_absenteeism_rate,
    0.1::DOUBLE AS chronic_absence_threshold,
    max(ingested_at) AS source_data_updated_at,
    (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(max(ingested_at))) / 3.6e9
        AS data_freshness_hours,
    TIMESTAMPTZ '2026-06-01 00:00:00+00' AS mart_refreshed_at
FROM student_absence GROUP BY school_year, district_key, school_key, grade_level
