-- uses: mark_period_pairs, fact_assessment
WITH students AS (
    SELECT student_key, school_year AS academic_year,
        10 * sum(420::BIGINT - minutes_attended) >= 420 * count(*) AS chronically_absent
    FROM mark_period_pairs GROUP BY ALL
)
SELECT academic_year AS school_year, district_key, subject, chronically_absent,
    count(DISTINCT student_key) < 10 AS suppressed,
    if(suppressed, NULL, count(DISTINCT student_key)) AS student_count,
    if(suppressed, NULL, count(*)) AS event_count,
    if(suppressed, NULL, avg(is_proficient::INT)) AS proficiency_rate
FROM fact_assessment JOIN students USING (student_key, academic_year)
GROUP BY academic_year, district_key, subject, chronically_absent
