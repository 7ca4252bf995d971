-- uses: latest_validations
SELECT r.run_id, v.quality_run_id, job_name, r.status AS run_status, v.status AS quality_status,
    blocking_failure_count AS blocking_error_count, coalesce(warnings, 0)::BIGINT AS warning_count,
    passed / nullif(enabled_rule_count, 0) AS data_quality_pass_rate, enabled_rule_count,
    failure_count, v.started_at AS quality_started_at, v.finished_at AS quality_finished_at,
    (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(v.finished_at)) / 3.6e9
        AS data_freshness_hours,
    TIMESTAMPTZ '2026-06-01 00:00:00+00' AS mart_refreshed_at
FROM load_runs r
JOIN latest_validations v USING (run_id)
LEFT JOIN (
    SELECT quality_run_id, sum(failure_count) FILTER (severity = 'warning') AS warnings,
        count(*) FILTER (status = 'passed') AS passed
    FROM rule_results GROUP BY ALL
) USING (quality_run_id)
