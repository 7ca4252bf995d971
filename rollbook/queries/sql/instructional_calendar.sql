WITH used AS (
    SELECT DISTINCT academic_year, TRY_CAST(academic_year[1:4] AS INT) AS autumn
    FROM staged_enrollments
    WHERE regexp_full_match(academic_year, '[1-9][0-9]{3}-[0-9]{4}')
        AND TRY_CAST(academic_year[6:9] AS INT) = autumn + 1
), candidates AS (
    SELECT academic_year, unnest(generate_series(date_trunc('week', make_date(autumn, 8, 31)),
        make_date(autumn + 1, 7, 31), INTERVAL 1 DAY))::DATE AS d
    FROM used
)
SELECT academic_year, (row_number() OVER (PARTITION BY academic_year ORDER BY d))::INT
    AS day_number, d AS instructional_date
FROM candidates
WHERE isodow(d) <= 5
    AND NOT (month(d) = 9 AND isodow(d) = 1 AND day(d) <= 7)
    AND NOT (month(d) = 11 AND isodow(d) = 4 AND day(d) BETWEEN 22 AND 28)
    AND NOT (month(d) = 11 AND isodow(d) = 5 AND day(d) BETWEEN 23 AND 29)
    AND NOT (month(d) = 12 AND day(d) >= 22)
    AND NOT (month(d) = 1 AND day(d) <= 2)
    AND NOT (month(d) = 1 AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21)
    AND NOT (month(d) = 4 AND day(d) - isodow(d) BETWEEN 0 AND 6)
QUALIFY day_number <= 180
