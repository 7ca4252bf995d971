-- uses: trusted_positions
SELECT md5('demo-salt|student|' || student_id) AS student_key, md5(district_id) AS district_key,
    md5(school_id) AS school_key, year(birth_date)::INT AS birth_year, gender, grade_level,
    active AS is_active,
    run_id, source_file_id, source_row_number, source_system, run_started_at,
    source_schema_version, ingested_at
FROM staged_students NATURAL JOIN trusted_positions
QUALIFY 1 = row_number() OVER (PARTITION BY student_id
    ORDER BY run_started_at DESC, source_file_id DESC, source_row_number DESC)
