WITH files AS (
    SELECT f.*, r.job_name, r.started_at
    FROM source_files f JOIN load_runs r USING (run_id) WHERE f.status = 'loaded'
), compared AS (
    SELECT run_id, source_file_id, 'PIPE-001' AS rule_code, original_filename,
        coalesce(f.row_count, 0) AS row_count,
        (
            SELECT p.row_count FROM files p
            WHERE p.row_count IS NOT NULL AND p.source_system = f.source_system
                AND p.original_filename = f.original_filename AND p.job_name = f.job_name
                AND p.started_at < f.started_at
            ORDER BY p.started_at DESC, p.source_file_id DESC LIMIT 1
        ) AS previous_row_count
    FROM files f
)
SELECT *, 100 * abs(row_count - previous_row_count) / nullif(previous_row_count, 0)
    AS change_percent
FROM compared WHERE 4 * abs(row_count - previous_row_count) > previous_row_count
