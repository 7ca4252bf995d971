-- uses: trusted_positions
SELECT
    md5(concat_ws('|', 'demo-salt|attendance', student_id, school_id, instructional_date))
        AS daily_attendance_key,
    md5('demo-salt|student|' || student_id) AS student_key, md5(district_id) AS district_key,
    md5(school_id) AS school_key, md5(source_system) AS source_system_key,
    strftime(instructional_date, '%Y%m%d')::INT AS attendance_date_key, instructional_date,
    attendance_status, minutes_attended, 420 AS possible_minutes, reason_code, recorded_at,
    run_id, source_file_id, source_row_number, source_system, run_started_at,
    source_schema_version, ingested_at
FROM staged_attendance NATURAL JOIN trusted_positions
QUALIFY 1 = row_number() OVER (PARTITION BY student_id, school_id, instructional_date
    ORDER BY run_started_at DESC, recorded_at DESC, source_file_id DESC, source_row_number DESC)
