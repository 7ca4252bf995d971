-- uses: mart_quality_scorecard
SELECT job_name, quality_status, count(*) AS run_count,
    sum(blocking_error_count)::BIGINT AS blocking_error_count,
    sum(warning_count)::BIGINT AS warning_count,
    sum(passed) FILTER (data_quality_pass_rate IS NOT NULL)
        / nullif(sum(enabled_rule_count) FILTER (data_quality_pass_rate IS NOT NULL), 0)
        AS data_quality_pass_rate
FROM mart_quality_scorecard
LEFT JOIN (
    SELECT quality_run_id, count(*) FILTER (status = 'passed') AS passed
    FROM rule_results GROUP BY ALL
) USING (quality_run_id)
GROUP BY CUBE (job_name, quality_status) HAVING count(*) > 0
