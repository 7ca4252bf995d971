-- uses: revalidated_positions as trusted_positions, mart_chronic_absenteeism
SELECT school_year, district_key, school_key, grade_level, enrolled_student_count,
    chronically_absent_student_count, chronic_absenteeism_rate
FROM mart_chronic_absenteeism
