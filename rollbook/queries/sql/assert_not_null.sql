-- uses: warehouse_rows, unique_columns, linked_columns
WITH mandatory AS (
    FROM unique_columns SELECT model_name, unnest(string_split(column_name, ',')) AS column_name
    UNION FROM linked_columns WHERE column_name != 'exit_date_key'
    UNION SELECT model_name, unnest(tested) FROM (VALUES
        ('dim_district', ['run_id', 'source_file_id']),
        ('dim_student', ['run_id', 'source_file_id', 'source_row_number']),
        ('fact_enrollment', ['run_id', 'source_file_id', 'source_row_number']),
        ('fact_daily_attendance', ['run_id', 'source_file_id', 'source_row_number']),
        ('fact_assessment', ['run_id', 'source_file_id', 'source_row_number']),
        ('mart_attendance_summary', ['enrolled_student_count', 'possible_attendance_days',
            'attended_days', 'source_data_updated_at']),
        ('mart_chronic_absenteeism', ['enrolled_student_count', 'chronically_absent_student_count',
            'chronic_absence_threshold']),
        ('mart_enrollment_trends', ['enrolled_student_count', 'source_data_updated_at']),
        ('mart_quality_scorecard', ['blocking_error_count', 'warning_count',
            'quality_finished_at']),
        ('mart_run_health', ['job_name', 'run_status', 'run_success_rate']),
        ('mart_reporting_readiness', ['job_name', 'run_success_rate'])
    ) AS listed(model_name, tested)
)
SELECT model_name, column_name, count(fields) AS checked_count,
    count(fields) - count(json_extract_string(fields, column_name)) AS violation_count
FROM mandatory LEFT JOIN warehouse_rows USING (model_name) GROUP BY ALL
