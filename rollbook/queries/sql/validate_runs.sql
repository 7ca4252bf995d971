-- uses: staged_rows, all_failures, rule_terms
WITH counted AS (
    SELECT r.run_id, t.rule_code, t.severity, t.blocking,
        CASE t.rule_code
            WHEN 'PIPE-001' THEN (
                SELECT count(*) FROM source_files f
                WHERE f.run_id = r.run_id AND f.status = 'loaded')
            WHEN 'PIPE-002' THEN 4
            ELSE (
                SELECT count(*) FROM staged_rows s
                WHERE s.run_id = r.run_id AND t.rule_code[:3] IN (
                    'PIP', if(dataset = 'assessments', 'ASM', upper(dataset[:3]))))
        END AS evaluated_row_count,
        (SELECT count(*) FROM all_failures x WHERE x.run_id = r.run_id
            AND x.rule_code = t.rule_code) AS failure_count
    FROM load_runs r, rule_terms t
)
SELECT *, if(failure_count > 0, 'failed', 'passed') AS status FROM counted
