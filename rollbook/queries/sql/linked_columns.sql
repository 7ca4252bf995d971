-- The columns of each model that must lead to a dimension.
SELECT model_name, unnest(tested) AS column_name FROM (VALUES
    ('dim_school', ['district_key']),
    ('dim_student', ['district_key', 'school_key']),
    ('fact_enrollment', ['student_key', 'school_key', 'district_key', 'source_system_key',
        'academic_year_key', 'entry_date_key', 'exit_date_key']),
    ('fact_daily_attendance', ['student_key', 'school_key', 'district_key', 'source_system_key',
        'attendance_date_key']),
    ('fact_assessment', ['student_key', 'school_key', 'district_key', 'source_system_key',
        'academic_year_key', 'assessment_date_key'])
) AS listed(model_name, tested)
