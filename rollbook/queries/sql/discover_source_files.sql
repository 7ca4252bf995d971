SELECT selector, inbox_file_id, delivery_id, source_name, source_system, file_name,
    (row_number() OVER (PARTITION BY selector, delivery_id
        ORDER BY source_system, file_name, inbox_file_id))::INT AS intake_order
FROM (
    SELECT *, unnest(['all', source_name, source_system]) AS selector
    FROM inbox_files JOIN (VALUES
        ('sis_students', 'simulated_sis', 'students.csv'),
        ('sis_enrollment', 'simulated_sis', 'enrollments.csv'),
        ('attendance_events', 'simulated_attendance', 'attendance_events.jsonl'),
        ('assessments', 'simulated_assessments', 'assessments.xlsx')
    ) AS feeds(source_name, source_system, file_name) USING (file_name)
)
