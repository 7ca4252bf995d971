-- uses: trusted_positions
WITH event_days(event_day) AS (
    SELECT instructional_date FROM staged_attendance NATURAL JOIN trusted_positions
    UNION SELECT assessment_date FROM staged_assessments NATURAL JOIN trusted_positions
    UNION SELECT entry_date FROM staged_enrollments NATURAL JOIN trusted_positions
    UNION SELECT exit_date FROM staged_enrollments NATURAL JOIN trusted_positions
), spine AS (
    SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS d
    FROM event_days
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS calendar_year,
    quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month,
    monthname(d) AS month_name, day(d)::INT AS day_of_month, isodow(d)::INT AS iso_day_of_week,
    dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM spine
