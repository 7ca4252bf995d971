-- uses: warehouse_rows
SELECT model_name, column_name, count(json_extract_string(fields, column_name)) AS checked_count,
    count(*) FILTER (json_extract_string(fields, column_name)::DOUBLE NOT BETWEEN 0 AND most)
        AS violation_count
FROM (VALUES
    ('mart_attendance_summary', 'attendance_rate', 1),
    ('mart_chronic_absenteeism', 'chronic_absenteeism_rate', 1),
    ('mart_chronic_absenteeism', 'chronic_absence_threshold', 1),
    ('mart_quality_scorecard', 'data_quality_pass_rate', 1),
    ('mart_run_health', 'run_success_rate', 1),
    ('mart_reporting_readiness', 'run_success_rate', 1),
    ('mart_reporting_readiness', 'data_quality_pass_rate', 1),
    ('mart_reporting_readiness', 'assessment_proficiency_rate', 1),
    ('mart_reporting_readiness', 'reporting_readiness_score', 100)
) AS bounded(model_name, column_name, most)
LEFT JOIN warehouse_rows USING (model_name) GROUP BY ALL
