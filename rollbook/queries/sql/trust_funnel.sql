-- uses: staged_rows, row_trust, dim_student, fact_rows
WITH published AS (
    SELECT source_file_id, source_row_number, true AS kept FROM dim_student
    UNION SELECT source_file_id, source_row_number, true FROM fact_rows
)
SELECT dataset, run_id, count(*) AS staged_rows,
    count(*) FILTER (NOT run_passed) AS run_blocked_rows,
    count(*) FILTER (run_passed AND quarantined) AS quarantined_rows,
    count(*) FILTER (run_passed AND NOT quarantined AND kept IS NULL) AS superseded_rows,
    count(kept) AS published_rows
FROM staged_rows NATURAL JOIN row_trust NATURAL LEFT JOIN published GROUP BY ALL
