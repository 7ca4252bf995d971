-- uses: enrollment_periods
SELECT school_year, district_key, school_key, grade_level,
    count(DISTINCT student_key) AS enrolled_student_count
FROM enrollment_periods
GROUP BY CUBE (school_year, district_key, school_key, grade_level) HAVING count(*) > 0
