-- uses: mark_period_pairs
SELECT school_year, district_key, school_key, grade_level, student_key,
    10 * sum(420::BIGINT - minutes_attended) >= 420 * count(*) AS chronic,
    max(ingested_at) AS ingested_at
FROM mark_period_pairs GROUP BY ALL
