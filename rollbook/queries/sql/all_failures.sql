-- uses: rule_required_value, rule_unique_key, rule_school_code, rule_student_exists
-- uses: rule_date_order, rule_accepted_values, rule_no_overlap, rule_within_enrollment
-- uses: rule_minutes_limits, rule_score_range, rule_row_count_change, rule_required_files
-- uses: rule_schema_drift
SELECT run_id, rule_code,
    CASE rule_code[:3]
        WHEN 'STU' THEN 'students' WHEN 'ENR' THEN 'enrollments'
        WHEN 'ATT' THEN 'attendance' WHEN 'ASM' THEN 'assessments'
        ELSE coalesce(dataset, original_filename, missing_filename)
    END AS target,
    source_file_id, coalesce(source_row_number, 0) AS source_row_number
FROM (
    FROM rule_required_value
    UNION ALL BY NAME FROM rule_unique_key
    UNION ALL BY NAME FROM rule_school_code
    UNION ALL BY NAME FROM rule_student_exists
    UNION ALL BY NAME FROM rule_date_order
    UNION ALL BY NAME FROM rule_accepted_values
    UNION ALL BY NAME FROM rule_no_overlap
    UNION ALL BY NAME FROM rule_within_enrollment
    UNION ALL BY NAME FROM rule_minutes_limits
    UNION ALL BY NAME FROM rule_score_range
    UNION ALL BY NAME FROM rule_row_count_change
    UNION ALL BY NAME FROM rule_required_files
    UNION ALL BY NAME FROM rule_schema_drift
)
WHERE run_id IN (SELECT run_id FROM load_runs)
