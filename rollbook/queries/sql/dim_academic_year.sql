-- uses: trusted_positions
WITH used AS (
    SELECT academic_year FROM staged_enrollments NATURAL JOIN trusted_positions
    UNION SELECT academic_year FROM staged_assessments NATURAL JOIN trusted_positions
), judged AS (
    SELECT *, if(regexp_full_match(academic_year, '[0-9]{4}-[0-9]{4}')
        AND NOT contains(academic_year, '0000'), academic_year, NULL) AS well_formed
    FROM used
)
SELECT md5(academic_year) AS academic_year_key, academic_year,
    well_formed[1:4]::INT AS start_year, well_formed[6:9]::INT AS end_year,
    make_date(start_year, 7, 1) AS start_date, make_date(end_year, 6, 30) AS end_date
FROM judged
