WITH volumes AS (
    SELECT run_id, started_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS training,
        (sum(row_count) FILTER (original_filename = 'students.csv'))::BIGINT AS roster_rows,
        (sum(row_count) FILTER (original_filename = 'attendance_events.jsonl'))::BIGINT
            AS attendance_rows
    FROM source_files f JOIN load_runs USING (run_id) WHERE f.status = 'loaded'
    GROUP BY ALL HAVING roster_rows IS NOT NULL AND attendance_rows IS NOT NULL
), fitted AS (
    SELECT *, sum(roster_rows * attendance_rows) FILTER (training) OVER ()
        / nullif(sum(roster_rows * roster_rows) FILTER (training) OVER (), 0) AS rows_per_student
    FROM volumes
)
SELECT run_id, roster_rows, attendance_rows, rows_per_student,
    rows_per_student * roster_rows AS expected_rows,
    abs(attendance_rows - expected_rows) > expected_rows / 4 AS unusual
FROM fitted WHERE NOT training
