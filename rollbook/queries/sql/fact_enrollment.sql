-- uses: enrollment_periods
SELECT * EXCLUDE (school_year) FROM enrollment_periods
