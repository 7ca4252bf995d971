-- uses: newest_assessments
SELECT academic_year, district_id, subject,
    count(DISTINCT student_id) < 10 AS suppressed,
    if(suppressed, NULL, count(DISTINCT student_id)) AS student_count,
    if(suppressed, NULL, count(*)) AS event_count,
    if(suppressed, NULL, avg(scale_score)) AS mean_score,
    if(suppressed, NULL, avg(is_proficient::INT)) AS proficiency_rate
FROM newest_assessments GROUP BY academic_year, district_id, subject
