SELECT job_name, rule_code, count(*) AS entry_count,
    count(*) FILTER (resolution_status = 'unresolved') AS open_count,
    max(epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(detected_at))
        FILTER (resolution_status = 'unresolved') / 3.6e9 AS oldest_open_hours,
    avg(epoch_us(resolved_at) - epoch_us(detected_at))
        FILTER (resolution_status != 'unresolved') / 3.6e9 AS mean_hours_to_close
FROM rejected_records JOIN load_runs USING (run_id) JOIN quality_rules USING (rule_id)
GROUP BY job_name, rule_code
