-- uses: fact_assessment
SELECT academic_year AS school_year, count(*) AS assessment_event_count,
    avg(is_proficient::INT) AS assessment_proficiency_rate
FROM fact_assessment GROUP BY CUBE (academic_year) HAVING count(*) > 0
