-- uses: validate_runs
SELECT run_id, if(bool_or(blocking AND status = 'failed'), 'failed', 'passed') AS status,
    count(*)::INT AS enabled_rule_count,
    sum(evaluated_row_count)::BIGINT AS evaluated_row_count,
    sum(failure_count)::BIGINT AS failure_count,
    sum(if(blocking, failure_count, 0))::BIGINT AS blocking_failure_count
FROM validate_runs GROUP BY run_id
