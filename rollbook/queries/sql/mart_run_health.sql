SELECT run_id, job_name, status AS run_status,
    CASE WHEN files > 0 THEN records_loaded END AS records_processed,
    CASE WHEN files > 0 THEN records_rejected END AS records_rejected,
    if(status = 'completed', 1, 0)::DOUBLE AS run_success_rate,
    files AS source_file_count, latest AS latest_source_loaded_at,
    (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(latest)) / 3.6e9
        AS source_freshness_hours,
    started_at AS run_started_at, finished_at AS run_finished_at,
    TIMESTAMPTZ '2026-06-01 00:00:00+00' AS mart_refreshed_at
FROM load_runs
LEFT JOIN (
    SELECT run_id, count(*) AS files, max(loaded_at) FILTER (status = 'loaded') AS latest
    FROM source_files GROUP BY ALL
) USING (run_id)
