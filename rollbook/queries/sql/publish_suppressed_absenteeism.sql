-- uses: student_absence
SELECT school_year, district_key, school_key, grade_level,
    count(DISTINCT student_key) < 10 AS suppressed,
    if(suppressed, NULL, count(*)) AS enrolled_student_count,
    if(suppressed, NULL, count(*) FILTER (chronic)) AS chronically_absent_student_count,
    if(suppressed, NULL, avg(chronic::INT)) AS chronic_absenteeism_rate
FROM student_absence GROUP BY school_year, ROLLUP (district_key, school_key, grade_level)
