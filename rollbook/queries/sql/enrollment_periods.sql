-- uses: trusted_positions
SELECT md5('demo-salt|enrollment|' || enrollment_id) AS enrollment_key,
    md5('demo-salt|student|' || student_id) AS student_key, md5(district_id) AS district_key,
    md5(school_id) AS school_key, md5(academic_year) AS academic_year_key,
    md5(source_system) AS source_system_key, strftime(entry_date, '%Y%m%d')::INT AS entry_date_key,
    strftime(exit_date, '%Y%m%d')::INT AS exit_date_key, grade_level, entry_date, exit_date,
    enrollment_status,
    run_id, source_file_id, source_row_number, source_system, run_started_at,
    source_schema_version, ingested_at, academic_year AS school_year
FROM staged_enrollments NATURAL JOIN trusted_positions
QUALIFY 1 = row_number() OVER (PARTITION BY enrollment_id
    ORDER BY run_started_at DESC, source_file_id DESC, source_row_number DESC)
