-- The declared fields of each dataset.
SELECT * FROM (VALUES
    ('students', ['student_id', 'local_student_number', 'first_name', 'last_name', 'birth_date',
        'gender', 'grade_level', 'district_id', 'school_id', 'active']),
    ('enrollments', ['enrollment_id', 'student_id', 'district_id', 'school_id', 'academic_year',
        'grade_level', 'entry_date', 'exit_date', 'enrollment_status']),
    ('attendance', ['student_id', 'district_id', 'school_id', 'instructional_date',
        'attendance_status', 'minutes_attended', 'reason_code', 'recorded_at']),
    ('assessments', ['assessment_event_id', 'student_id', 'district_id', 'school_id',
        'academic_year', 'assessment_name', 'subject', 'assessment_date', 'scale_score',
        'performance_level'])
) AS declared(dataset, fields)
