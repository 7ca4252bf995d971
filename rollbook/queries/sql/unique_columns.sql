-- The columns, or combinations, that must be unique in each model.
SELECT model_name, unnest(tested) AS column_name FROM (VALUES
    ('dim_academic_year', ['academic_year_key', 'academic_year']),
    ('dim_date', ['date_key', 'calendar_date']),
    ('dim_district', ['district_key', 'source_district_id']),
    ('dim_school', ['school_key', 'source_school_id']),
    ('dim_source_system', ['source_system_key', 'source_system_code']),
    ('dim_student', ['student_key']),
    ('fact_enrollment', ['enrollment_key']),
    ('fact_daily_attendance', ['daily_attendance_key']),
    ('fact_assessment', ['assessment_key']),
    ('mart_attendance_summary', ['school_year,district_key,school_key,grade_level']),
    ('mart_chronic_absenteeism', ['school_year,district_key,school_key,grade_level']),
    ('mart_enrollment_trends', ['school_year,district_key,school_key,grade_level']),
    ('mart_quality_scorecard', ['run_id', 'quality_run_id']),
    ('mart_run_health', ['run_id']),
    ('mart_reporting_readiness', ['run_id'])
) AS listed(model_name, tested)
