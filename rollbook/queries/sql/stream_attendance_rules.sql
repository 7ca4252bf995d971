-- uses: rule_student_exists, rule_school_code, rule_within_enrollment, rule_accepted_values
-- uses: rule_minutes_limits
SELECT run_id, source_file_id, source_row_number, rule_code
FROM (
    FROM rule_student_exists
    UNION ALL BY NAME FROM rule_school_code
    UNION ALL BY NAME FROM rule_within_enrollment
    UNION ALL BY NAME FROM rule_accepted_values
    UNION ALL BY NAME FROM rule_minutes_limits
)
WHERE rule_code LIKE 'ATT-%'
