-- uses: validate_runs, validation_verdicts, latest_validations
SELECT run_id, stored.status AS stored_verdict, today.status AS new_verdict,
    CASE WHEN stored_verdict = 'passed' AND new_verdict = 'failed' THEN 'loses_trust'
        WHEN stored_verdict IS DISTINCT FROM 'passed' AND new_verdict = 'passed' THEN 'gains_trust'
        ELSE 'none' END AS effect,
    coalesce(codes, '') AS blocking_rules
FROM validation_verdicts today
LEFT JOIN latest_validations stored USING (run_id)
LEFT JOIN (
    SELECT run_id, string_agg(rule_code, ',' ORDER BY rule_code) AS codes
    FROM validate_runs WHERE blocking AND status = 'failed' GROUP BY run_id
) USING (run_id)
