-- uses: fact_enrollment, fact_daily_attendance
WITH marks AS (
    SELECT m.school_key, count(p.enrollment_key) AS covering,
        count(*) FILTER (p.school_key = m.school_key) AS matching
    FROM fact_daily_attendance m
    LEFT JOIN fact_enrollment p ON p.student_key = m.student_key
        AND instructional_date BETWEEN entry_date AND coalesce(exit_date, DATE '9999-12-31')
    GROUP BY m.school_key, m.student_key, instructional_date
)
SELECT school_key, count(*) AS fact_rows,
    count(*) FILTER (matching = 1) AS matched_once,
    count(*) FILTER (matching > 1) AS matched_many,
    count(*) FILTER (matching = 0 AND covering > 0) AS enrolled_elsewhere,
    count(*) FILTER (covering = 0) AS not_enrolled,
    sum(matching)::BIGINT AS mart_rows
FROM marks GROUP BY ALL
