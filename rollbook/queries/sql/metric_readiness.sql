-- uses: mart_reporting_readiness
SELECT job_name, run_status, quality_status, count(*) AS run_count,
    count(reporting_readiness_score) AS scored_run_count,
    avg(reporting_readiness_score) AS reporting_readiness_score
FROM (
    SELECT * REPLACE (coalesce(quality_status, 'not_validated') AS quality_status)
    FROM mart_reporting_readiness
)
GROUP BY CUBE (job_name, run_status, quality_status) HAVING count(*) > 0
