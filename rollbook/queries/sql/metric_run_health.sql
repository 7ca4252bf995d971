-- uses: mart_run_health
SELECT job_name, run_status, count(*) AS run_count,
    sum(records_processed)::BIGINT AS records_processed,
    sum(records_rejected)::BIGINT AS records_rejected,
    avg(run_success_rate) AS run_success_rate,
    min(source_freshness_hours) AS source_freshness_hours
FROM mart_run_health GROUP BY CUBE (job_name, run_status) HAVING count(*) > 0
