-- uses: student_absence
SELECT school_year, district_key, school_key, grade_level, count(*) AS enrolled_student_count,
    count(*) FILTER (chronic) AS chronically_absent_student_count,
    avg(chronic::INT) AS chronic_absenteeism_rate
FROM student_absence
GROUP BY CUBE (school_year, district_key, school_key, grade_level) HAVING count(*) > 0
