-- uses: reconcile_row_counts
SELECT run_id, job_name, totals.* EXCLUDE (run_id),
    rejected_rows / nullif(discovered_rows, 0) AS rejection_rate
FROM load_runs LEFT JOIN (
    SELECT run_id, count(*) AS staged_files, sum(expected_rows)::BIGINT AS discovered_rows,
        sum(loaded_rows)::BIGINT AS loaded_rows, sum(rejected_rows)::BIGINT AS rejected_rows
    FROM reconcile_row_counts WHERE expected_rows IS NOT NULL GROUP BY run_id
) totals USING (run_id)
