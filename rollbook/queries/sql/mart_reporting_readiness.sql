-- uses: mart_run_health, mart_quality_scorecard, fact_assessment
SELECT run_id, h.job_name, h.run_status, quality_status, records_processed, records_rejected,
    blocking_error_count, warning_count, data_quality_pass_rate, run_success_rate,
    source_freshness_hours, assessment_event_count, assessment_proficiency_rate,
    round((40 * run_success_rate + 40 * data_quality_pass_rate
        + 20 * (source_freshness_hours <= 24)::INT)::DECIMAL(18, 8), 2)::DOUBLE
        AS reporting_readiness_score,
    24::DOUBLE AS freshness_sla_hours,
    greatest(latest_source_loaded_at, quality_finished_at, ingested_at) AS source_data_updated_at,
    h.mart_refreshed_at
FROM mart_run_health h
LEFT JOIN mart_quality_scorecard USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) AS assessment_event_count,
        avg(is_proficient::INT) AS assessment_proficiency_rate, max(ingested_at) AS ingested_at
    FROM fact_assessment GROUP BY ALL
) USING (run_id)
